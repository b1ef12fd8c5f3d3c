"""Root lookup in parent-child hierarchies using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators.combine import union_by_name
from rentroll.sources.scratch import materialize

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Return each child's `root` and its `depth`, the number of edges between the two.

    Each child must have one parent; a parent may have many children. Every pass follows the ancestor
    pointers from the previous pass three times, quadrupling the distance covered. A chain of n edges
    takes about log4(n) passes and is never collected into a single task. Rows drop out of the
    iteration as soon as they reach their root.
    """
    unresolved = materialize(
        edges.select(
            F.col(child_col).alias("node"),
            F.col(parent_col).alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("at_root"),
        )
    )
    resolved_dfs = []
    unresolved_count = None
    while unresolved_count != 0:
        all_nodes = union_by_name([unresolved, *resolved_dfs])
        pointers = all_nodes.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, at_root) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, pointers)
        updated = materialize(unresolved)
        resolved_dfs.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count == previous_count:
            raise ValueError(
                f"The links from {child_col} to {parent_col} form a loop; {unresolved_count} rows reach no root."
            )
    return union_by_name(resolved_dfs).select(
        F.col("node").alias(child_col), F.col("ancestor").alias("root"), "depth"
    )


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's pointer to its ancestor's ancestor. An ancestor with no parent is a root."""
    return unresolved.join(pointers, "ancestor", "left").select(
        "node",
        F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.at_root", F.lit(True)).alias("at_root"),
    )
