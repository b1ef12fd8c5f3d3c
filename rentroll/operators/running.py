"""Per-group running sums and maxima that scale to large or skewed groups."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.sources.scratch import materialize


def with_running_sums(
    rows: DataFrame, within: Sequence[str], order: Sequence[str], **summed: str
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each `alias=column` in `summed`."""
    return _accumulate(rows, within, order, summed, F.sum, add)


def with_running_maxima(
    rows: DataFrame, within: Sequence[str], order: Sequence[str], **compared: str
) -> DataFrame:
    """Add a per-group running maximum, including the current row, for each `alias=column` in `compared`."""
    return _accumulate(rows, within, order, compared, F.max, F.greatest)


def _accumulate(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    columns: dict[str, str],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition the rows, accumulate within each partition, and merge in the carry-over from preceding ones.

    The partitions are materialized because a second sort would sample different range bounds. `order` must
    have no ties within a group. Null values are ignored, and a null key forms its own group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", F.struct(*within))
    segment_keys = ["_group", "_range"]
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(segment_keys)
        .agg(*(aggregate(column).alias(name) for name, column in columns.items()))
        .select(
            *segment_keys,
            *(
                aggregate(name).over(preceding_window).alias(f"_carried_{name}")
                for name in columns
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in columns])
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_aggregate(name: str) -> Column:
        carried_value = F.col(f"_carried_{name}")
        local_value = aggregate(columns[name]).over(running_window)
        return F.coalesce(merge(carried_value, local_value), local_value, carried_value)

    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    with_carryover = partitioned.join(F.broadcast(carryover), segment_keys, "left")
    accumulated = with_carryover.withColumns(
        {name: running_aggregate(name) for name in columns}
    )
    return accumulated.select(*dict.fromkeys([*rows.columns, *columns]))
