"""Test the epsilon grid order similarity join against a brute-force comparison."""

from collections import Counter

import numpy as np
import pytest

from rentroll.llm.components import find_local_roots
from rentroll.llm.embedding_duplicates import (
    find_candidate_block_pairs,
    find_candidate_leaf_pairs,
    cluster_duplicate_embeddings,
    assign_grid_order,
    compute_principal_axes,
)
from tests.event_log import logged_work
from tests.llm.corpus import embeddings, isotropic_embeddings, make_degenerate_vectors


@pytest.mark.parametrize("block_rows", [40, 400])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(700, 5)) * rng.uniform(0.1, 9, (700, 1))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:1] * rng.normal(1, 0.1, (300, 5)),
            base_vectors[:2].repeat(50, axis=0),
        ]
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = find_local_roots(len(vectors), *np.nonzero(adjacency))

    df = embeddings(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    actual = cluster_duplicate_embeddings(
        df, grid_axes=3, block_rows=block_rows
    ).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    ]


def test_distant_blocks_and_intervals_are_pruned(spark):
    angles = np.linspace(0, 6.28, 2000)
    ring = np.column_stack(
        [np.zeros(2000), np.cos(angles), np.zeros(2000), np.sin(angles)]
    )
    points_df = embeddings(spark, list(enumerate(ring.tolist()))).selectExpr(
        "vec_id AS key", "0 AS scope", "embedding"
    )
    axes = compute_principal_axes(points_df, 4)[:, :2]
    assert np.allclose(axes[[0, 2]], 0)
    assert (
        find_candidate_block_pairs(
            assign_grid_order(points_df, axes, 0.2, 50), 2, 0.2, last_block=40
        ).count()
        < 41 * 42 / 2 / 3
    )
    all_indices = range(len(ring))
    assert (
        len(find_candidate_leaf_pairs(ring, all_indices, all_indices, 0.2)[0]) == 16 * 2
    )


def test_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [5.0]),
        (4, [1.0, 0.0], 7),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [0.0, 1.0]),
        (8, [0.203, 1.0]),
        (9, [-0.204, 1.0]),
    ]
    rows += make_degenerate_vectors(20, 2) + make_degenerate_vectors(30, 2)
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (4, 5, 6, 9, *range(20, 27), *range(30, 37))
    ]
    duplicates = [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 2, 2, 3, None)] + [
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    assert Counter(
        cluster_duplicate_embeddings(embeddings(spark, rows)).collect()
    ) == Counter(singletons + duplicates)


def test_oversized_vectors_are_compared_in_full_without_padding_others(spark):
    regular_rows = list(
        enumerate(np.random.default_rng(2).normal(size=(3000, 24)).tolist())
    )
    head, tail = regular_rows[0][1], [1.0] * 100_000
    rows = [
        *regular_rows,
        (3000, head + [0.0] * 100_000),
        (3001, head + tail),
        (3002, [0.0] * 24 + tail),
    ]
    duplicates_df = (
        cluster_duplicate_embeddings(embeddings(spark, rows))
        .filter("n_links > 0")
        .select("vec_id", "component_id")
    )
    assert dict(duplicates_df.collect()) == {0: 0, 3000: 0, 3001: 3001, 3002: 3001}


def test_shuffle_size_scales_linearly_when_no_block_can_be_pruned(spark, tmp_path):
    shuffle_bytes = []
    for count in (2000, 8000):
        with logged_work(spark, tmp_path / str(count)) as event_log:
            cluster_duplicate_embeddings(
                isotropic_embeddings(spark, count), block_rows=100
            )
        shuffle_bytes.append(
            event_log.task_total("Shuffle Write Metrics", "Shuffle Bytes Written")
        )
    assert shuffle_bytes[1] < 4.4 * shuffle_bytes[0]


def test_empty_table(spark):
    assert cluster_duplicate_embeddings(embeddings(spark, [])).count() == 0
