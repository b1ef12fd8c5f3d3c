"""Connected components, computed in memory for bounded graphs within a task and on Spark for graphs of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.operators.combine import join_aggregated
from rentroll.sources.scratch import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its connected component.

    Root nodes get no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, in a number of iterations that is polylogarithmic in its size. No step
    increases the edge count or collects a node's neighbors: minima are aggregated map-side, and adaptive
    query execution splits skewed joins on high-degree nodes.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value: Column
) -> DataFrame:
    """Add a `minimum` column with the smallest `value` in each node's connected component. Expects one row per `node`."""
    nodes_with_root = nodes.join(
        connected_components(edges), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    return join_aggregated(
        nodes_with_root,
        nodes_with_root.groupBy("root").agg(F.min(value).alias("minimum")),
        ["root"],
    ).drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_aggregated(edges, min_neighbors, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    edges_with_min = join_aggregated(edges, min_neighbors, ["node"])
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").count() == 0
