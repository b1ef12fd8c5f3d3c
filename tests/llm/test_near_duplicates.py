"""Test BagMinHash and near-duplicate clustering against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentroll.llm import near_duplicates
from rentroll.llm.bag_minhash import (
    compute_paired_similarity,
    build_shingle_bags,
    compute_signatures,
    find_similar_pairs,
)
from rentroll.llm.components import connected_components, find_local_roots
from rentroll.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, replace_words, generate_text


def jaccard_similarity(left: str, right: str, shingle_size: int = 5) -> float:
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        )

    return (count_shingles(left) & count_shingles(right)).total() / max(
        (count_shingles(left) | count_shingles(right)).total(), 1
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 3, "a " * 7),
        ("a " * 100 + "b", "a " * 65 + "b " * 11),
        (generate_text(1, 300), generate_text(1, 200)),
        ("a b", "c d"),
    ],
    ids=["one_shingle", "weighted", "plain", "disjoint"],
)
def test_signature_collision_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array([one, other]), 1), 8192
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard_similarity(one, other, 1), abs=0.02
    )


def test_signature_is_independent_of_batch():
    text = generate_text(1, 40) + " again" * 30
    single_signatures = compute_signatures(build_shingle_bags(pa.array([text]), 5), 240)
    batch_signatures = compute_signatures(
        build_shingle_bags(pa.array([generate_text(2, 30_000), None, text, "word"]), 5),
        240,
    )
    assert (single_signatures[0] == batch_signatures[2]).all()


def test_similarity_counts_repeated_shingles():
    rng = random.Random(0)
    texts = [
        "",
        "One",
        "one",
        *(" ".join(rng.choices("ab", [9, 1], k=rng.randint(1, 40))) for _ in range(60)),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    similarities = compute_paired_similarity(
        bags, build_shingle_bags(pa.array(texts[::-1]), 5)
    )
    assert similarities.tolist() == [
        jaccard_similarity(*pair) for pair in zip(texts, texts[::-1])
    ]
    expected = {
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard_similarity(*(texts[i] for i in pair)) >= 0.8
    }
    assert set(zip(*find_similar_pairs(bags, 0.8))) == expected != set()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, spoke) for spoke in range(50, 99)),
        (100, 100),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = reference_connected_components(range(200), edges)
    assert dict(enumerate(find_local_roots(200, *np.array(edges).T))) == expected
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("crowd_blocks", [1, 99], ids=["split", "tiled"])
def test_clusters_match_brute_force_for_large_buckets_near_threshold(
    spark, crowd_blocks
):
    rng = random.Random(2)
    original = generate_text(0, 150)
    shared_prefix = generate_text(1, 60)
    texts = [
        replace_words(original, *rng.sample(range(0, 150, 10), rng.randint(1, 7)))
        for _ in range(70)
    ]
    texts += [f"{shared_prefix} {generate_text(seed, 12)}" for seed in range(10, 30)]
    texts += (
        [generate_text(seed) for seed in range(30, 40)]
        + [generate_text(30)] * 50
        + ["spam " * 100, "spam " * 90, "spam " * 40]
    )
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard_similarity(*(texts[i] for i in pair)) >= 0.8
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 2 < len({expected[i] for i in range(70)}) < 60

    settings = MinHashSettings(block_texts=8, crowd_blocks=crowd_blocks)
    result_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), settings
    )
    assert sorted(result_df.collect()) == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_tile_replication_is_bounded_when_shared_boilerplate_skews_buckets(
    spark, monkeypatch
):
    originals = [
        f"{generate_text(0, 70)} {generate_text(seed, 30)}" for seed in range(1, 1001)
    ]
    texts = originals + [replace_words(text, 99) for text in originals[:300]]
    check_in_tiles = near_duplicates._check_in_tiles
    replica_counts = []

    def spy_check_in_tiles(unresolved_df, *args):
        replica_counts.append(
            unresolved_df.selectExpr(
                "coalesce(sum(failed_blocks + passed_blocks), 0)"
            ).first()[0]
        )
        return check_in_tiles(unresolved_df, *args)

    monkeypatch.setattr(near_duplicates, "_check_in_tiles", spy_check_in_tiles)
    settings = MinHashSettings(block_texts=8, crowd_blocks=1)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), settings
    ).drop("kept")
    assert dict(clusters_df.collect()) == {
        doc_id: doc_id % 1000 for doc_id in range(len(texts))
    }
    assert replica_counts[0] < 2 * len(texts)


LONG_TEXT = generate_text(9, 200_000)
EDGE_CASE_ROWS = [
    *(
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, " "),
        (6, "Two words"),
        (7, "two  WORDS"),
        (8, "two", None, None),
    ),
    *(
        (9, LONG_TEXT),
        (10, replace_words(LONG_TEXT, 7)),
        (11, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ),
    *(
        (12, generate_text(1)),
        (12, generate_text(1)),
        (None, generate_text(1)),
        (None, generate_text(2)),
        (13, generate_text(3)),
        (13, generate_text(4)),
    ),
    *(
        (None, replace_words(generate_text(3), 0)),
        (13, replace_words(generate_text(4), 0)),
        (None, replace_words(generate_text(2), 0)),
    ),
    # These share 8 of 10 shingles, so their Jaccard similarity is exactly at the threshold.
    *((14, generate_text(5, 12)), (15, generate_text(5, 14))),
]


def test_edge_case_rows(spark):
    actual = Counter(
        row[:2]
        for row in cluster_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    )
    representatives = [
        (doc_id, doc_id) for doc_id in (1, 2, 3, 5, 6, 8, 9, 11, 12, None, 13, 13, 14)
    ]
    assert actual == Counter(
        [
            *representatives,
            (4, 3),
            (7, 6),
            (10, 9),
            (None, 12),
            (None, 13),
            (13, 13),
            (None, None),
            (15, 14),
        ]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    actual = Counter(deduplicated_df.select("doc_id", "kept").collect())
    assert actual == Counter(
        (doc_id, "theirs") for doc_id in (1, 2, 3, 5, 6, 8, 9, 11, 12, None, 13, 13, 14)
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
