"""Test the dataset manifest against a pure-Python reference Merkle tree and its inclusion proofs."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rentroll.llm import queries
from rentroll.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    build_inclusion_proofs,
)
from tests.llm.corpus import write_corpus, documents, generate_text


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source) -> str:
    fields = (doc_id, source, lang, None if text is None else len(text), text)
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def compute_root_and_proofs(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's inclusion proof, as (left, right) sibling lists per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        chunks = [nodes[start : start + 8] for start in range(0, len(nodes), 8)]
        for proof, pos in zip(proofs, positions):
            proof.append((chunks[pos // 8][: pos % 8], chunks[pos // 8][pos % 8 + 1 :]))
        nodes, positions = [sha256_hex(*chunk) for chunk in chunks], [
            pos // 8 for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple]) -> list[tuple]:
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(*row))
    ):
        rows_by_lang[row[2]].append(row)
    languages = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        compute_root_and_proofs([compute_leaf_hash(*row) for row in rows_by_lang[lang]])
        for lang in languages
    ]
    root, subroot_proofs = compute_root_and_proofs([subroot for subroot, _ in subtrees])
    result = []
    for lang, (subroot, leaf_proofs), subroot_proof in zip(
        languages, subtrees, subroot_proofs
    ):
        for (doc_id, text, _, source), leaf_proof in zip(
            rows_by_lang[lang], leaf_proofs
        ):
            is_tampered = (
                text
                and doc_id is not None
                and zlib.crc32(str(doc_id).encode()) % 3 == 0
            )
            computed_root = compute_leaf_hash(
                doc_id,
                text.encode().lower().decode() if is_tampered else text,
                lang,
                source,
            )
            for left, right in leaf_proof + subroot_proof:
                computed_root = sha256_hex(*left, computed_root, *right)
            proof_hash = sha256_hex(
                *(
                    sibling
                    for left, right in leaf_proof + subroot_proof
                    for sibling in left + right
                )
            )
            result.append(
                (
                    doc_id,
                    compute_leaf_hash(doc_id, text, lang, source),
                    subroot,
                    root,
                    proof_hash,
                    computed_root,
                    computed_root == root,
                )
            )
    return result


def make_varied_rows() -> list[tuple]:
    sizes = {
        None: 9,
        "": 1,
        "en": 513,
        "de": 64,
        "é": 8,
        "😀": 2,
        "￿": 65,
        **{f"x{n}": 1 for n in range(5)},
    }
    ids = iter(random.Random(0).sample(range(-500, 5000), sum(sizes.values())))
    rows = [
        (next(ids), generate_text(i, 5).title(), lang, "web")
        for lang, size in sizes.items()
        for i in range(size)
    ]
    rows += [(6000, "Twice", "fr", "web")] * 70 + [
        (6000, "Same Id", "fr", None),
        (None, "No Id", "fr", "-"),
    ]
    rows += [
        (doc_id, text, "es", "")
        for doc_id in range(7000, 7006)
        for text in (None, "", "ÄÖ lower")
    ]
    return rows + [
        (8000 + i, generate_text(1, 100_000).upper(), "es", "long") for i in range(3)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_varied_rows(),
        [(5, "Alone", None, None)],
        [(i, "One Language", "en", "web") for i in range(9)],
    ],
    ids=["varied", "lone leaf", "lone group"],
)
def test_job_matches_reference_manifest(spark, tmp_path, rows):
    result_df = queries.dataset_manifest(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(reference_manifest(rows))


def test_versions_share_unchanged_records_and_support_proofs_against_either_root(spark):
    rows = [(i, f"text {i}") for i in range(27)]
    leaf_hash = leaf_digest([F.col("doc_id"), F.col("text")])
    old_manifest = build_manifest(documents(spark, rows), leaf_hash, fan_out=3)
    new_manifest = build_manifest(
        documents(spark, [*rows[:-1], (26, "changed")]), leaf_hash, fan_out=3
    )
    records_df = old_manifest.records.union(new_manifest.records).distinct()
    assert (old_manifest.records.count(), records_df.count()) == (13, 16)

    proofs_df = build_inclusion_proofs(
        records_df,
        new_manifest.root,
        old_manifest.leaves.filter("doc_id IN (4, 26)").withColumn(
            "children", F.lit("theirs")
        ),
    )
    is_valid = (
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == new_manifest.root
    )
    assert sorted(
        proofs_df.select("doc_id", "address", is_valid, "children").collect()
    ) == [
        (4, [0, 1, 1], True, "theirs"),
        (26, [2, 2, 2], False, "theirs"),
    ]
    invalid_addresses_df = spark.createDataFrame(
        [([0, 1, 3],), ([0, 1, 1, 0],), (None,)], "address array<int>"
    )
    assert [
        row.proof
        for row in build_inclusion_proofs(
            records_df, old_manifest.root, invalid_addresses_df
        ).collect()
    ] == [None] * 3


def test_empty_table(spark, tmp_path):
    assert (
        queries.dataset_manifest(
            spark, write_corpus(tmp_path, documents=documents(spark, []))
        ).count()
        == 0
    )
