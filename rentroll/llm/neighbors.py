"""Approximate nearest neighbor search by cosine similarity, using a k-means tree with distributed leaves.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. Calibration runs a bounded
sample of the queries against all vectors to measure how many leaves a query must probe to reach the target
recall. Adjacent leaves are packed into bins (the `shelf` column). A query is routed once to each bin in
which it probes a leaf, and is scored only against the vectors in the probed leaves.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from rentroll.llm.settings import prepare_session
from rentroll.llm.vectors import (
    TILE_COMPONENTS,
    Vectors,
    count_and_width,
    is_valid_embedding,
    residual_norms,
)
from rentroll.llm.words import positions_in_runs
from rentroll.operators.combine import literal_table
from rentroll.sources.scratch import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_LEAF_VISIT_GROWTH_FACTOR = 1.1
# Rounding in matrix products is not reproducible, so they only select candidates, within this tolerance.
_FLOAT64_TOLERANCE = 1e-12
_MIN_TILE_ROWS = 2048
_MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the materialized `vec_id`, `embedding` and `leaf` of every valid, nonzero vector."""

    tree: KMeansTree
    vectors: DataFrame


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


def build_index(
    embeddings: DataFrame, sample_size: int = 32_768, branching: int = 8, seed: int = 0
) -> TreeIndex:
    """Index all n vectors in a tree fitted on at most `sample_size` of them, with about sqrt(n) vectors per leaf.

    Rows with a null id are skipped, as are vectors that are null, zero or contain a null or non-finite
    component. Shorter vectors are treated as zero-padded, but the padding is not stored. Duplicate rows
    are indexed once, and other columns are ignored.
    """
    prepare_session(embeddings.sparkSession)
    vectors = _filter_valid_vectors(embeddings)
    count, dim = count_and_width(vectors)
    truncated = vectors.withColumn("embedding", F.slice("embedding", 1, dim)).filter(
        is_valid_embedding()
    )
    sample = Vectors(
        _sample_vectors(truncated, count, sample_size, seed)["embedding"]
    ).heads(dim)
    tree = fit_kmeans_tree(
        sample, max(len(sample) / math.sqrt(count or 1), branching), branching, seed
    )

    @F.arrow_udf("int")
    def assign_leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(Vectors(batch).heads(dim)))

    return TreeIndex(
        tree,
        materialize(vectors.distinct().withColumn("leaf", assign_leaf("embedding"))),
    )


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    sample_size: int = 256,
) -> Calibration:
    """Increase `leaf_visits` until recall against brute force, minus two standard errors, reaches the target."""
    tree = index.tree
    dim = index.tree.centers.shape[1]
    queries = _filter_valid_vectors(queries).distinct()
    sample = _sample_vectors(queries, queries.count(), sample_size, seed=1)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _top_k_matches(
                sample, batch, [(np.arange(len(sample)), np.arange(len(batch)))], k, dim
            )

    ground_truth = (
        _top_k(index.vectors.mapInArrow(brute_force_search, _SCORED_SCHEMA), k)
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
    )
    true_leaves = dict(ground_truth.collect())
    probe_ranks = []
    for query_id, point in zip(
        sample["vec_id"].to_pylist(), Vectors(sample["embedding"]).heads(dim)
    ):
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(tree.best_bins(point))}
        probe_ranks += [rank_by_leaf[leaf] for leaf in true_leaves.get(query_id, [])]

    leaf_visits = 1
    probe_ranks = np.array(probe_ranks or [0])
    while True:
        recall = float(np.mean(probe_ranks < leaf_visits))
        if recall - 2 * math.sqrt(recall * (1 - recall) / len(probe_ranks)) >= min(
            target_recall, 1
        ):
            return Calibration(min(leaf_visits, tree.count_leaves()), recall)
        leaf_visits = math.ceil(leaf_visits * _LEAF_VISIT_GROWTH_FACTOR)


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and the exact cosine as `score`.

    Queries are rows of `vec_id` and `embedding`, validated as in `build_index`. A query never matches
    its own id, and ties go to the smaller id. Different queries with the same id share one result list.
    The result is empty if there are no queries or no vectors.

    A query probes more than `leaf_visits` leaves if it has too few candidates to fill its list. A bin holds
    about `tile_rows` vectors: by default one shuffle partition's share, capped to fit in a task. An oversized
    or heavily queried bin is split into tiles of about `tile_rows` vectors by `tile_rows` queries.
    """
    spark = queries.sparkSession
    tree = index.tree
    dim = index.tree.centers.shape[1]
    # The tree has fewer leaves than its sample has vectors, which bounds the size of all per-leaf state.
    leaf_sizes = Counter(dict(index.vectors.groupBy("leaf").count().collect()))
    rows_per_partition = leaf_sizes.total() // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    tile_rows = tile_rows or max(
        min(rows_per_partition, TILE_COMPONENTS // dim), _MIN_TILE_ROWS
    )
    bin_by_leaf = _pack_leaves_into_bins(tree, leaf_sizes, tile_rows)

    def iter_probed_leaves(point: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for rank, leaf in enumerate(tree.best_bins(point)):
            if rank >= leaf_visits and num_candidates > k:
                return
            num_candidates += leaf_sizes[leaf]
            yield leaf

    def group_probes_by_bin(point: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_bin: dict[int, list[int]] = {}
        for leaf in iter_probed_leaves(point):
            leaves_by_bin.setdefault(bin_by_leaf[leaf], []).append(leaf)
        return list(leaves_by_bin.items())

    @F.arrow_udf("map<int, array<int>>")
    def route_queries(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(group_probes_by_bin, Vectors(batch).heads(dim)),
            pa.map_(pa.int32(), pa.list_(pa.int32())),
        )

    routed = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("stops", route_queries("embedding"))
    )
    binned_queries = routed.select(
        "vec_id", "embedding", F.explode("stops").alias("shelf", "leaf")
    )
    binned_vectors = index.vectors.join(
        F.broadcast(literal_table(spark, "leaf int, shelf int", bin_by_leaf.items())),
        "leaf",
    )
    num_blocks = F.ceil(F.count("*") / tile_rows)
    grid_shapes = binned_vectors.groupBy("shelf").agg(num_blocks.alias("rows"))
    grid_shapes = F.broadcast(
        materialize(
            grid_shapes.join(
                binned_queries.groupBy("shelf").agg(num_blocks.alias("columns")),
                "shelf",
            )
        )
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        """Hash each row to one block along `hash_axis` and replicate it to every block along `replicate_axis`."""
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        block_by_axis = {
            hash_axis: F.pmod(F.xxhash64("vec_id", "embedding"), hash_axis),
            replicate_axis: all_blocks,
        }
        coordinates = [block_by_axis[axis].alias(axis) for axis in ("rows", "columns")]
        return df.join(grid_shapes, "shelf").select(
            "vec_id", "embedding", "leaf", "shelf", *coordinates
        )

    def score_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        probe_lists = tile_queries["leaf"].combine_chunks()
        vector_leaves = tile_vectors["leaf"].to_numpy()
        query_idx = probe_lists.value_parent_indices().to_numpy()
        probed_leaves = probe_lists.flatten().to_numpy()
        candidate_groups = (
            (query_idx[probed_leaves == leaf], np.flatnonzero(vector_leaves == leaf))
            for leaf in np.intersect1d(probed_leaves, vector_leaves)
        )
        return pa.Table.from_batches(
            [_top_k_matches(tile_queries, tile_vectors, candidate_groups, k, dim)]
        )

    tile_keys = ["shelf", "rows", "columns"]
    query_tiles = assign_tiles(binned_queries, "columns", "rows")
    vector_tiles = assign_tiles(binned_vectors, "rows", "columns")
    scored = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(vector_tiles.groupBy(*tile_keys))
        .applyInArrow(score_tile, _SCORED_SCHEMA)
    )
    return _top_k(scored, k).select("query_id", "rank", "vec_id", "score")


def _pack_leaves_into_bins(
    tree: KMeansTree, leaf_sizes: Counter, capacity: int
) -> dict[int, int]:
    """Map each leaf to a bin, using next-fit packing in tree order."""
    bin_by_leaf, bin_id, bin_size = {}, 0, 0
    for leaf in tree.leaves_in_order():
        bin_size += leaf_sizes[leaf]
        if bin_size > capacity:
            bin_id, bin_size = bin_id + 1, leaf_sizes[leaf]
        bin_by_leaf[leaf] = bin_id
    return bin_by_leaf


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid_embedding())


def _sample_vectors(
    vectors: DataFrame, count: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample at most `sample_size` rows, regardless of input order. Prefiltering keeps each task from returning that many."""
    id_hash = F.xxhash64(F.lit(seed), "vec_id")
    prefiltered = vectors.filter(
        F.pmod(id_hash, F.lit(max(count, 1))) < 2 * sample_size
    )
    return prefiltered.orderBy(id_hash).limit(sample_size).toArrow()


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def _top_k_matches(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    dim: int,
) -> pa.RecordBatch:
    """Return each query's top `k` among its candidate vectors. Identical vectors get identical scores in every task."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_vectors = Vectors(queries["embedding"])
    index_vectors = Vectors(vectors["embedding"])
    query_matrix = query_vectors.heads(dim)
    index_matrix = index_vectors.heads(dim)
    query_residuals = residual_norms(query_matrix)
    index_residuals = residual_norms(index_matrix)
    # Lower bounds on each query's k highest scores so far, with the smallest first.
    lower_bounds = np.full((len(query_ids), k), -2.0)

    def prune_candidates(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        approx_scores = query_matrix[query_idx] @ index_matrix[candidate_idx].T
        approx_scores[query_ids[query_idx, None] == vec_ids[candidate_idx]] = -np.inf
        error_bound = (
            query_residuals[query_idx, None] * index_residuals[candidate_idx].max()
            + _FLOAT64_TOLERANCE
        )
        can_improve = (
            approx_scores.max(axis=1) + error_bound[:, 0] >= lower_bounds[query_idx, 0]
        )
        query_idx = query_idx[can_improve]
        approx_scores = approx_scores[can_improve]
        error_bound = error_bound[can_improve]
        lower_bounds[query_idx] = np.partition(
            np.hstack([lower_bounds[query_idx], approx_scores - error_bound]), -k
        )[:, -k:]
        rows, columns = np.nonzero(
            approx_scores + error_bound >= lower_bounds[query_idx, :1]
        )
        return query_idx[rows], candidate_idx[columns]

    def select_top_k(
        query_idx: np.ndarray, match_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((vec_ids[match_idx], -scores, query_idx))
        order = order[
            positions_in_runs(np.unique(query_idx, return_counts=True)[1]) < k
        ]
        return query_idx[order], match_idx[order], scores[order]

    partial_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for group_query_idx, candidate_idx in candidate_groups:
        for start in range(
            0,
            len(group_query_idx),
            chunk_size := _MAX_MATRIX_CELLS // len(candidate_idx) + 1,
        ):
            query_idx, match_idx = prune_candidates(
                group_query_idx[start : start + chunk_size], candidate_idx
            )
            partial_results.append(
                select_top_k(
                    query_idx,
                    match_idx,
                    query_vectors.paired_cosines(query_idx, index_vectors, match_idx),
                )
            )
    query_idx, match_idx, scores = select_top_k(
        *map(np.concatenate, zip(*partial_results))
    )
    columns = [
        query_ids[query_idx],
        vec_ids[match_idx],
        scores,
        vectors["leaf"].to_numpy()[match_idx],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])
