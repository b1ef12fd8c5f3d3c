"""Tests for tokenizer parity, packing plan bounds and round-tripping documents through packed sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from rentroll.llm import queries
from rentroll.llm.linear_grouping import (
    pack_best_fit_decreasing,
    build_equal_size_groups,
    plan_packing,
)
from rentroll.llm.packing import assemble_sequences, pack_pieces
from rentroll.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import documents, generate_text


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoding_matches_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    reference = Tokenizer.from_file(tokenizer_path(name))
    parts = [
        *map(chr, range(256)),
        *" \n.,'" * 20,
        *"sStTJİΣ😀中\u030c\u0301\u2003\u212a" * 5,
    ]
    parts += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *generate_text(1, 100, "de").title().split(),
    ]
    encoder = CachingEncoder(Path(tokenizer_path(name)).read_text())
    assert encoder.by_word == by_word
    for batch_size in (1, 2000, 2000):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randint(0, 25)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 60), strategies.integers(1, 10**10)),
    strategies.integers(1, 12),
)
def test_plan_packs_each_piece_exactly_once(histogram, num_groups):
    packed_counts = Counter()
    for run in plan_packing(histogram, 60, num_groups):
        assert (
            0
            < sum(length * count for length, count in run.contents)
            == 60 - run.room
            <= 60
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.sequences
    assert packed_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_equal_size_groups({90: 1, 80: 5, 70: 2, 60: 1}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 3)],
        70: [(70, 2), (60, 1)],
    }


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    histogram = {44: 6000, 28: 12_000}
    assert sum(run.sequences for run in plan_packing(histogram, 100, 3)) == 6000
    assert (
        sum(run.sequences for run in pack_best_fit_decreasing([], histogram, 100))
        == 7000
    )


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count, using a bitmask DP over (sequences used, fill of the last sequence)."""
    best = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        previous = [
            (*best[mask ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if mask >> i & 1
        ]
        options = [
            (used, fill + size) if fill + size <= capacity else (used + 1, size)
            for used, fill, size in previous
        ]
        best.append(min(options))
    return best[-1][0]


def test_small_plans_are_within_one_sequence_of_optimal():
    rng = random.Random(0)
    cases = [rng.choices(range(10, 70), k=10) for _ in range(60)]
    planned_counts = [
        sum(run.sequences for run in plan_packing(Counter(lengths), 100, 256))
        for lengths in cases
    ]
    excess = [
        count - optimal_sequence_count(lengths, 100)
        for count, lengths in zip(planned_counts, cases)
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 6


def test_lanes_put_duplicate_pieces_in_separate_sequences_with_low_overhead(spark):
    rows = [(i, 0, 1 + i * i % 23) for i in range(400) for _ in range(1 + i % 3)]
    packed = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64, lanes=3
    ).collect()
    assert (
        len({(row.doc_id, row.sequence_id) for row in packed})
        == len(packed)
        == len(rows)
    )
    token_counts = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert (
        max(token_counts.values()) == 64
        and len(token_counts) <= 1.02 * token_counts.total() / 64 + 3
    )


def test_each_window_of_sequences_matches_overall_mixture(spark):
    books = [(i, 0, 64) for i in range(300)]
    posts = [(i, 0, 8) for i in range(1000, 6600)]
    packed = pack_pieces(
        spark.createDataFrame(books + posts, "doc_id long, piece int, length long"), 64
    ).collect()
    assert {row.sequence_id for row in packed} == set(range(1000))
    book_seq_ids = [row.sequence_id for row in packed if row.length == 64]
    assert all(
        12 <= sum(start <= seq_id < start + 50 for seq_id in book_seq_ids) <= 18
        for start in range(950)
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [(i, generate_text(i, i % 41)) for i in range(300)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_path(), 64, 1),
        64,
        groups=16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(packed_df.drop("ids").collect()):
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows}
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.02 * sum(map(len, restored.values())) / 64


def test_manifest_handles_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 4095),
        (4, "a " * 4096),
        (5, generate_text(5, 100_000)),
    ]
    rows += [(6, "b"), (6, "b"), (None, "b")]
    manifest = queries.packing_manifest(documents(spark, rows)).collect()
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc_id, ids in (
            (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text in rows
        )
        for start, piece in (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
    ]
    assert Counter(row[:5] for row in manifest) == Counter(expected)
    token_counts = Counter()
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) == 4096 and len(token_counts) == -(
        -token_counts.total() // 4096
    )


def test_accepts_empty_table_and_rejects_invalid_piece_lengths(spark):
    assert queries.packing_manifest(documents(spark, [])).count() == 0
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
