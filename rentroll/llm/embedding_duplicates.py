"""Exact near-duplicate detection for embeddings using an epsilon grid order join (Boehm et al., 2001).

Unit vectors whose cosine similarity meets a threshold are within a distance epsilon of each other, and
projecting onto principal axes never increases that distance. Sorting the vectors by their cell in an
epsilon-wide grid over the leading axes gives a sequence whose intervals have tight bounding boxes.
Intervals are joined recursively, pruning any pair whose boxes are more than epsilon apart. The recursion
runs as Spark joins down to the block level, then continues within each task down to small leaves.

Each task processes a tile: a pair of stripes of consecutive blocks. A block is therefore shuffled once per
nearby stripe rather than once per nearby block. Within candidate leaf pairs, the leading quarter of the
axes gives an upper bound on each cosine, and only pairs that pass this filter are computed in full.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rentroll.llm.components import find_local_roots, with_component_minimum
from rentroll.llm.settings import prepare_session
from rentroll.llm.vectors import (
    TILE_COMPONENTS,
    Vectors,
    to_list_array,
    count_and_width,
    is_valid_embedding,
    residual_norms,
)
from rentroll.llm.words import positions_in_runs
from rentroll.operators.ranking import number_rows
from rentroll.sources.scratch import materialize

# Intervals have a fan-out of 2 ** 4 in the Spark joins; within a task they are bisected down to leaf size.
_FAN_OUT_BITS = 4
_LEAF_ROWS = 128
_LEAVES_PER_BATCH = 32
_FLOAT64_TOLERANCE = 1e-7
_FLOAT32_TOLERANCE = 1e-3


def cluster_duplicate_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = "label",
    grid_axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster vectors with the same `group_col` value whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision, and `threshold` must be below 1. Returns one row per input
    row with `vec_id`, `n_links` (the number of other rows it matches), `component_id` (the smallest id in
    its connected component) and `kept` (whether it has that id).

    A row matches nothing if its `group_col` is null, or if its vector is null, zero or contains a null or
    non-finite component. Shorter vectors are implicitly zero-padded, without storing the padding. Every row
    counts as a separate vector, even if it is repeated or its id is null or not unique. Other columns are
    ignored, and empty input gives an empty result.

    Exact duplicates are collapsed before comparison. Tasks return link counts and spanning forests, never
    the matching pairs.
    """
    prepare_session(embeddings_df.sparkSession)
    scope = F.col(group_col) if group_col else F.lit(0)
    rows_df = embeddings_df.select(
        F.col("vec_id").cast("long"), scope.alias("scope"), "embedding"
    )
    is_eligible = F.col("scope").isNotNull() & is_valid_embedding()
    hashes = [
        F.xxhash64(F.lit(salt), "scope", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    rows_df = rows_df.withColumn("key", F.when(is_eligible, F.struct(*hashes)))
    aggregations = [
        F.min("vec_id"),
        F.count("*"),
        F.first("scope"),
        F.first("embedding"),
    ]
    points_df = rows_df.filter("key IS NOT NULL").groupBy("key").agg(*aggregations)
    points_df = materialize(
        points_df.toDF("key", "vec_id", "copies", "scope", "embedding")
    )

    num_points, dim = count_and_width(points_df)
    epsilon = math.sqrt(2 - 2 * threshold) + _FLOAT64_TOLERANCE
    axes = compute_principal_axes(points_df, dim)[:, : max(grid_axes, dim // 4)]
    grid_axes = min(grid_axes, dim)
    ordered_df = assign_grid_order(points_df, axes[:, :grid_axes], epsilon, block_rows)
    pairs_df = find_candidate_block_pairs(
        ordered_df, grid_axes, epsilon, last_block=num_points // block_rows
    )
    # Use just enough stripes for one tile per shuffle partition, unless the tiles would be too large for a task.
    num_stripes = math.sqrt(
        2 * int(embeddings_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    tiles = _group_into_tiles(
        ordered_df,
        pairs_df,
        math.ceil(
            min((num_points + 1) / num_stripes, TILE_COMPONENTS / dim) / block_rows
        ),
    )
    matches_df = materialize(_join_tiles(tiles, axes, grid_axes, threshold, epsilon))

    nodes_df = ordered_df.select(
        F.col("position").alias("node"), "key", "vec_id", "copies"
    )
    components_df = with_component_minimum(
        nodes_df, matches_df.select("node", "root"), F.col("vec_id")
    ).drop("vec_id")
    components_df = components_df.join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return rows_df.join(components_df, "key", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(minimum, vec_id) AS component_id",
        "coalesce(minimum, vec_id) <=> vec_id AS kept",
    )


def compute_principal_axes(points_df: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, ordered by decreasing variance.

    Only the aggregated moments are collected to the driver.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [Vectors(batch["embedding"]).heads(dim), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            [flat_indices, moments.ravel()[flat_indices]], ["cell", "value"]
        )

    sums_df = (
        points_df.select("embedding")
        .mapInArrow(sum_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = sums_df.toArrow().columns
    moments = np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), (dim + 1) ** 2
    ).reshape(dim + 1, -1)
    moments = moments / max(moments[-1, -1], 1)
    return np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    ).eigenvectors[:, ::-1]


def assign_grid_order(
    points_df: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each point's `projected` coordinates, its `position` when sorted by scope and grid cell, and its `block`."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        return to_list_array(Vectors(batch).heads(len(axes)) @ axes)

    cells = F.transform("projected", lambda coordinate: F.floor(coordinate / epsilon))
    grid_df = points_df.withColumn("projected", project("embedding")).withColumn(
        "cells", cells
    )
    numbered_df = number_rows(grid_df, "position", ["scope", "cells", "key"])
    return numbered_df.withColumn("block", F.expr(f"position div {block_rows}"))


def find_candidate_block_pairs(
    ordered_df: DataFrame, dimensions: int, epsilon: float, last_block: int
) -> DataFrame:
    """Return the block pairs (`scope`, `first`, `second`) that remain after recursive bounding-box pruning."""

    def bounding_box(low_col: str, high_col: str) -> list[Column]:
        return [
            F.array(
                *(agg_fn(F.col(source_col)[axis]) for axis in range(dimensions))
            ).alias(name)
            for name, source_col, agg_fn in (
                ("low", low_col, F.min),
                ("high", high_col, F.max),
            )
        ]

    blocks_df = materialize(
        ordered_df.groupBy("scope", "block").agg(
            *bounding_box("projected", "projected")
        )
    )
    squared_distance_sql = " + ".join(
        f"pow(greatest(0, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}]), 2)"
        for axis in range(dimensions)
    )
    pairs_df = blocks_df.selectExpr("scope", "0L AS first", "0L AS second").distinct()
    for shift in reversed(range(0, max(last_block.bit_length(), 1), _FAN_OUT_BITS)):
        boxes_df = blocks_df.groupBy(
            "scope", F.shiftright("block", shift).alias("id")
        ).agg(*bounding_box("low", "high"))
        child_boxes = F.collect_list(F.struct("id", "low", "high"))
        children_df = boxes_df.groupBy("scope", F.shiftright("id", _FAN_OUT_BITS)).agg(
            child_boxes
        )
        for side, children_col in (("first", "a"), ("second", "b")):
            pairs_df = pairs_df.join(
                children_df.toDF("scope", side, children_col), ["scope", side]
            )
        pairs_df = pairs_df.withColumn("a", F.explode("a")).withColumn(
            "b", F.explode("b")
        )
        pairs_df = pairs_df.filter(
            (F.col("a.id") <= F.col("b.id"))
            & (F.expr(squared_distance_sql) <= epsilon**2)
        )
        pairs_df = pairs_df.selectExpr("scope", "a.id AS first", "b.id AS second")
    return pairs_df


def find_candidate_leaf_pairs(
    projected: np.ndarray, left_range: range, right_range: range, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect the sorted points level by level to find leaf pairs that may hold a match between the two ranges."""
    left_ids = right_ids = np.zeros(1, np.int64)
    for level in reversed(range(((len(projected) - 1) // _LEAF_ROWS).bit_length())):
        starts = np.arange(0, len(projected), size := _LEAF_ROWS << level)
        low = np.minimum.reduceat(projected, starts)
        high = np.maximum.reduceat(projected, starts)
        left_ids = (2 * left_ids[:, None] + [0, 0, 1, 1]).ravel()
        right_ids = (2 * right_ids[:, None] + [0, 1, 0, 1]).ravel()
        in_range = (
            (left_ids * size < left_range.stop)
            & (right_range.start // size <= right_ids)
            & (right_ids < len(starts))
        )
        is_valid = in_range & (left_ids <= right_ids)
        left_ids = left_ids[is_valid]
        right_ids = right_ids[is_valid]
        gaps = np.maximum(
            low[left_ids] - high[right_ids], low[right_ids] - high[left_ids]
        ).clip(min=0)
        within_epsilon = np.square(gaps).sum(axis=1) <= epsilon**2
        left_ids = left_ids[within_epsilon]
        right_ids = right_ids[within_epsilon]
    order = np.lexsort((right_ids, left_ids))
    return left_ids[order], right_ids[order]


def _group_into_tiles(
    ordered_df: DataFrame, pairs_df: DataFrame, blocks_per_stripe: int
) -> GroupedData:
    """Group points by stripe pair, including only blocks that have a candidate block in the other stripe."""
    stripe_exprs = [
        f"{side} div {blocks_per_stripe} AS {side}" for side in ("first", "second")
    ]
    tile_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array("first", "second"))
    ).selectExpr("scope", "block", *stripe_exprs)
    stripe = F.expr(f"block div {blocks_per_stripe} AS stripe")
    points_df = ordered_df.select(
        "scope", "block", stripe, "position", "copies", "embedding"
    )
    return points_df.join(tile_blocks_df.distinct(), ["scope", "block"]).groupBy(
        "scope", "first", "second"
    )


def _join_tiles(
    tiles: GroupedData,
    axes: np.ndarray,
    grid_axes: int,
    threshold: float,
    epsilon: float,
) -> DataFrame:
    """Run the similarity join per tile, returning each matched point's link count and local component root."""

    def iter_candidates(
        vectors: Vectors, left_range: range, right_range: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        projected = vectors.heads(len(axes)) @ axes
        # By Cauchy-Schwarz, the residuals add at most the product of their norms to the cosine.
        augmented = np.column_stack([projected, residual_norms(projected)]).astype(
            np.float32
        )
        left_ids, right_ids = find_candidate_leaf_pairs(
            augmented[:, :grid_axes],
            left_range,
            right_range,
            epsilon + _FLOAT32_TOLERANCE,
        )
        batch_starts = np.flatnonzero(
            positions_in_runs(np.bincount(left_ids)) % _LEAVES_PER_BATCH == 0
        )
        for leaf, candidate_leaves in zip(
            left_ids[batch_starts], np.split(right_ids, batch_starts[1:])
        ):
            left = np.arange(
                leaf * _LEAF_ROWS, min((leaf + 1) * _LEAF_ROWS, left_range.stop)
            )
            right = (
                candidate_leaves[:, None] * _LEAF_ROWS + np.arange(_LEAF_ROWS)
            ).ravel()
            right = right[(right >= right_range.start) & (right < right_range.stop)]
            is_candidate = (augmented[left] @ augmented[right].T).max(
                axis=0
            ) >= threshold - _FLOAT32_TOLERANCE
            if is_candidate.any():
                yield left, right[is_candidate]

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        vectors = Vectors(tile["embedding"])
        copies = tile["copies"].to_numpy()
        stripes = tile["stripe"].to_numpy()
        left_range = range(np.searchsorted(stripes, stripes[0], "right"))
        right_range = range(np.searchsorted(stripes, stripes[-1]), len(tile))

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in iter_candidates(vectors, left_range, right_range):
            is_match = (vectors.cosines(left, right) >= threshold) & (
                left[:, None] < right
            )
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            left_indices, right_indices = np.nonzero(
                is_match & (roots[left, None] != roots[right])
            )
            if len(left_indices):
                roots = find_local_roots(
                    len(tile), roots[left[left_indices]], roots[right[right_indices]]
                )[roots]
        nodes = tile["position"]
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
        ).filter(link_counts > 0)

    return tiles.applyInArrow(join_tile, "node long, links long, root long")
