"""Tests for the k-means tree and its nearest neighbor search, compared against brute force."""

import numpy as np
import pytest

from rentroll.llm import queries
from rentroll.llm.kmeans_tree import fit_kmeans_tree
from rentroll.llm.neighbors import build_index, calibrate, search
from tests.llm.corpus import embeddings, make_degenerate_vectors


def recall(results, vectors: np.ndarray, k: int) -> float:
    """Assert that scores match the exact cosine similarity and return the fraction of results in the true top k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    return np.mean(
        [row.score >= np.sort(cosines[row.query_id])[-k] - 1e-12 for row in results]
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 6)), np.ones((200, 6))]
    )
    tree = fit_kmeans_tree(points, leaf_points=20, branching=4, seed=0)
    leaves = tree.leaves_of(points)
    assert tree.count_leaves() > 25
    for point, leaf in zip(points[::50], leaves[::50]):
        order = list(tree.best_bins(point))
        assert order[0] == leaf and len(order) == len(set(order)) == tree.count_leaves()


def test_sampled_calibration_generalizes_to_all_queries_and_visits_few_leaves(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.7, (4000, 16)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    query_df = df.filter("vec_id % 10 = 0")
    index = build_index(df, sample_size=1000)
    calibration = calibrate(index, query_df, 5, sample_size=100)
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < index.tree.count_leaves() / 2
    )
    results = search(
        index, query_df, 5, calibration.leaf_visits, tile_rows=64
    ).collect()
    assert len(results) == 400 * 5 and recall(results, vectors, 5) >= 0.93


def test_search_handles_edge_case_rows_and_ties(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        *((vec_id, [3.0, 4.0]) for vec_id in (9, 7, 7, 8)),
        (6, [1e300, 0.0]),
    ]
    rows += [
        (4, [2.0]),
        (None, [1.0, 0.0]),
        (3, [-1.0, 0.0], None),
        *make_degenerate_vectors(20, 2),
    ]
    df = embeddings(spark, rows)
    index = build_index(df)
    query_df = df.filter("vec_id = 5 OR vec_id >= 20")
    expected = [(4, 1.0), (6, 1.0), (7, 0.6), (8, 0.6), (9, 0.6), (3, -1.0)]
    for k in (4, 9):
        results = search(index, query_df, k, leaf_visits=99, tile_rows=3).collect()
        assert sorted(results) == [
            (5, rank, *match) for rank, match in enumerate(expected[:k], 1)
        ]


def test_oversized_vectors_are_scored_in_full_without_increasing_index_dimension(spark):
    regular = list(enumerate(np.random.default_rng(2).normal(size=(3000, 8)).tolist()))
    head, tail = regular[0][1], [1.0] * 100_000
    oversized = [
        (3000, head + [0.0] * 100_000),
        (3001, head + tail),
        (3002, [0.0] * 8 + tail),
    ]
    df = embeddings(spark, regular + oversized)
    index = build_index(df)
    result_df = search(
        index, df.filter("vec_id IN (0, 3001, 3002)"), 1, leaf_visits=999
    ).select("query_id", "vec_id")
    assert index.tree.centers.shape[1] == 8 and dict(result_df.collect()) == {
        0: 3000,
        3001: 3002,
        3002: 3001,
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_empty_or_single_row_table_has_no_neighbors(spark, rows):
    df = embeddings(spark, rows)
    index = build_index(df)
    assert search(index, df, 5, calibrate(index, df, 5).leaf_visits).count() == 0


def test_recall_on_sample_data(spark, sample_dir):
    df = queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in df.collect()])
    results = queries.nearest_neighbors(spark, sample_dir).collect()
    assert len(results) == len(vectors) // 50 * 5 and recall(results, vectors, 5) >= 0.9
