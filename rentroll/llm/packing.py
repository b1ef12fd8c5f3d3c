"""Best-fit packing of tokenized documents into training sequences, without splitting documents that fit."""

import math
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.documents import pack_document, unpack_document
from rentroll.llm.linear_grouping import plan_packing
from rentroll.operators.ranking import number_rows
from rentroll.sources.scratch import materialize

_SLOT_COLUMNS = (
    "lane",
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "times",
    "first_offset",
)
_GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, lanes: int = 1
) -> DataFrame:
    """Bin-pack rows of `doc_id`, `piece` and `length` into sequences, adding `sequence_id` and a gapless `offset`.

    `plan_packing` computes one plan for the whole corpus from the histogram of piece lengths. A distributed
    sort then ranks the pieces, regardless of skew in their lengths, and each is joined to its slot by rank.
    Ties in length are broken by `doc_id` and `piece`; duplicate rows and rows with a null id each get a
    slot. Other columns are preserved unless their names collide with an output column. Empty input gives an
    empty result, and a length that is null or outside 1 to `capacity` raises a ValueError.

    The ranked pieces are distributed round-robin across `lanes` that are packed independently. Duplicates of
    a piece have consecutive ranks, so up to `lanes` of them never share a sequence. Packing groups similar
    lengths together, so sequence ids are interleaved across the plan to make any contiguous range of ids
    representative of the corpus.
    """
    materialized = materialize(
        pack_document(pieces, length=F.col("length").cast("long"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {capacity}."
        )

    # A run splits at most a few times per length, so `capacity` and `lanes` bound the size of this table.
    slot_table, num_sequences = _plan_slots(
        _split_histogram_round_robin(histogram, lanes), capacity, groups
    )
    slots = pieces.sparkSession.createDataFrame(slot_table)
    ranked = number_rows(
        materialized,
        "rank",
        ["length", "document.doc_id", "document.piece", F.xxhash64("document")],
    )
    ranked = ranked.withColumns(
        {"lane": (F.col("rank") - 1) % lanes, "rank": F.expr(f"(rank - 1) div {lanes}")}
    )
    assigned = ranked.join(F.broadcast(slots), ["lane", "length"]).filter(
        "rank - first_rank BETWEEN 0 AND pieces - 1"
    )
    return unpack_document(
        assigned,
        sequence_id=_interleaved_index(
            F.expr("first_sequence + (rank - first_rank) div times"),
            max(num_sequences, 1),
        ),
        offset=F.expr("first_offset + (rank - first_rank) % times * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    assembled = sequences.select(
        "sequence_id", concatenated_ids, "parts.doc_id", "parts.length"
    )
    return assembled.toDF("sequence_id", "ids", "doc_ids", "lengths")


def _split_histogram_round_robin(
    histogram: Mapping[int, int], lanes: int
) -> list[dict[int, int]]:
    """Distribute pieces round-robin by ascending length and return each lane's histogram, sorted by length."""
    lane_histograms = [{} for _ in range(lanes)]
    first_rank = 0
    for length, count in sorted(histogram.items()):
        for rank in range(first_rank, first_rank + min(count, lanes)):
            lane_histograms[rank % lanes][length] = len(
                range(rank, first_rank + count, lanes)
            )
        first_rank += count
    return lane_histograms


def _plan_slots(
    histograms: list[dict[int, int]], capacity: int, groups: int
) -> tuple[pa.Table, int]:
    """Plan each lane and return a table mapping its rank ranges to slots, along with the total sequence count."""
    rows, next_sequence = [], 0
    for lane, histogram in enumerate(histograms):
        next_rank = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
        for run in plan_packing(histogram, capacity, groups):
            offset = 0
            for length, count in run.contents:
                rows.append(
                    (
                        lane,
                        length,
                        next_rank[length],
                        count * run.sequences,
                        next_sequence,
                        count,
                        offset,
                    )
                )
                next_rank[length] += count * run.sequences
                offset += length * count
            next_sequence += run.sequences
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(_SLOT_COLUMNS)
    }
    return pa.table(columns), next_sequence


def _interleaved_index(index: Column, count: int) -> Column:
    """Return the position of `index` in a golden-ratio stride permutation of 0 to `count` - 1."""
    stride = next(
        step
        for step in range(round(count * _GOLDEN_RATIO_CONJUGATE), count + 1)
        if math.gcd(step, count) == 1
    )
    return (index.cast("decimal(18)") * pow(stride, -1, count) % count).cast("long")
