"""Operations on inclusive date ranges stored in the `first_day` and `last_day` columns.

Every window in this module runs over rows already aggregated to one per key and day, so its size is
bounded by the number of calendar days, regardless of how many ranges share a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.operators.combine import union_by_name

_NON_EMPTY_CONDITION = "first_day <= last_day"


def remove_overlaps(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's ranges so that they cover the same days without overlapping."""
    longest_ranges = (
        ranges.filter(_NON_EMPTY_CONDITION)
        .groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = F.date_add(F.max("last_day").over(preceding_window), 1)
    return longest_ranges.withColumn(
        "first_day", F.greatest("first_day", first_uncovered_day)
    ).filter(_NON_EMPTY_CONDITION)


def count_coverage(keys: Sequence[str], **ranges: DataFrame) -> DataFrame:
    """Count how many ranges of each named DataFrame cover each day, without exploding them into days.

    Returns, per key, the ranges over which all counts are constant, with one count column per input.
    Uses a sweep line: each range contributes +1 on its first day and -1 on the day after its last.
    """
    boundary_events = F.array(
        F.struct(F.col("first_day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last_day", 1).alias("first_day"), F.lit(-1).alias("step")),
    )
    deltas = union_by_name(
        df.filter(_NON_EMPTY_CONDITION).select(
            *keys, F.inline(boundary_events).alias("first_day", name)
        )
        for name, df in ranges.items()
    )
    daily_deltas = deltas.groupBy(*keys, "first_day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ranges)
    )
    day_window = Window.partitionBy(*keys).orderBy("first_day")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        *keys,
        "first_day",
        F.date_sub(F.lead("first_day").over(day_window), 1).alias("last_day"),
        *(F.sum(name).over(running_window).alias(name) for name in ranges),
    ).filter(_NON_EMPTY_CONDITION)
