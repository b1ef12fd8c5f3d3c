"""Distributed row numbering and ranking that avoids moving a whole table or group into one partition."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.columns import ColumnOrName
from rentroll.operators.combine import with_group_totals
from rentroll.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column `name`, sorted by `order` and restarting for each `within` group.

    A global sort range-partitions the rows evenly, even when groups are skewed. Each task numbers its
    own partition, then the row count of the preceding partitions is added as an offset. The sorted rows
    are checkpointed because a second sort would sample different range bounds. `order` must have no ties.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _INDEX_BITS).cast("int")
    index_in_partition = F.col(name).bitwiseAND((1 << _INDEX_BITS) - 1)
    numbered = sorted_df.withColumn(
        name, _partition_row_offset(sorted_df, partition_id) + index_in_partition + 1
    )
    if not within:
        return numbered
    grouped = with_group_totals(numbered, within, _first=F.min(name))
    return grouped.withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")


def with_next_row(
    df: DataFrame, within: Sequence[str], order: Sequence[str], **lead_columns: str
) -> DataFrame:
    """Join each row to the next row in its group, adding that row's columns under the given aliases.

    The last row of each group and rows with a null group key have no match and are dropped.
    """
    numbered = number_rows(df, "_position", [*within, *order])
    next_rows = numbered.select(
        *within,
        (F.col("_position") - 1).alias("_position"),
        *(F.col(column).alias(name) for name, column in lead_columns.items()),
    )
    return numbered.join(next_rows, ["_position", *within]).select(
        *df.columns, *lead_columns
    )


def exact_quantile(
    df: DataFrame,
    within: Sequence[str],
    value_column: str,
    quantile: Fraction,
    row_id: str,
) -> DataFrame:
    """Return the nearest-rank quantile per group: the value at ascending rank ceil(`quantile` * group size)."""
    numbered = number_rows(
        df.select(*within, value_column, row_id),
        "_position",
        [*within, value_column, row_id],
    )
    grouped = with_group_totals(
        numbered, within, _first=F.min("_position"), _size=F.count("*")
    )
    quantile_index = F.expr(
        f"(_size * {quantile.numerator} - 1) div {quantile.denominator}"
    )
    return grouped.filter(
        F.col("_position") - F.col("_first") == quantile_index
    ).select(*within, value_column)


def _partition_row_offset(sorted_df: DataFrame, partition_id: Column) -> Column:
    if sorted_df.rdd.getNumPartitions() <= 1:
        return F.lit(0)
    # Collects one count per partition, so the result size depends on the session config, not on data volume.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return F.expr("array({})".format(", ".join(f"{offset}L" for offset in offsets)))[
        partition_id
    ]
