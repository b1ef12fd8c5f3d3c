"""As-of joins and point-in-time aggregates that avoid many-to-many joins within a key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.numbers import zero_if_null
from rentroll.operators.combine import union_by_name
from rentroll.operators.screening import shuffled_if_large
from rentroll.sources.scratch import materialize


def join_latest_before(
    df: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    event_id: str,
    within: timedelta,
) -> DataFrame:
    """As-of join each row to the timestamp and ID of the latest strictly earlier event with the same key.

    `within` is the maximum lookback. Rows with no match or a null key are dropped. Ties between
    simultaneous events are broken by the smallest ID.

    Both sides are first unioned and deduplicated by key and timestamp. Hot keys are then partitioned
    by day: one window looks back within the day, and a second, over one row per day, forward-fills the
    latest event from earlier days. `df` is read twice and `events` once.
    """
    timeline = union_by_name(
        [
            df.select(*keys, F.col(row_time).alias("_at")),
            events.select(*keys, F.col(event_time).alias("_at"), event_id),
        ]
    ).dropna(subset=[*keys, "_at"])
    event_struct = F.when(
        F.col(event_id).isNotNull(), F.struct(F.col("_at").alias(event_time), event_id)
    )
    deduped_timeline = materialize(
        timeline.groupBy(*keys, "_at")
        .agg(F.min(event_id).alias(event_id))
        .select(
            *keys,
            "_at",
            F.col("_at").cast("date").alias("_day"),
            event_struct.alias("_event"),
        )
    )

    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_day = (
        deduped_timeline.groupBy(*keys, "_day")
        .agg(F.max("_event").alias("_event"))
        .select(
            *keys, "_day", F.max("_event").over(prior_days_window).alias("_carried")
        )
    )
    matches = (
        deduped_timeline.withColumn("_same_day", F.max("_event").over(intraday_window))
        .join(latest_before_day, [*keys, "_day"])
        .select(
            *keys,
            F.col("_at").alias(row_time),
            F.coalesce("_same_day", "_carried").alias("_match"),
        )
        .select(*keys, row_time, "_match.*")
        .filter(F.col(row_time) - F.col(event_time) <= F.lit(within))
    )
    return df.join(matches, [*keys, row_time])


def with_totals_before(
    df: DataFrame, events: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Add to each row the cumulative sums of the events with the same key and a strictly earlier date.

    Every column of `events` other than `key_col` and `date_col` is summed, defaulting to zero. Events are
    pre-aggregated to one row per key and date before the window, and only the dates present in `df` are
    joined back. `df` is read twice.
    """
    measures = [name for name in events.columns if name not in (key_col, date_col)]
    timeline = union_by_name(
        [events, df.select(key_col, date_col, F.lit(True).alias("_asked"))]
    )
    daily_totals = timeline.groupBy(key_col, date_col).agg(
        F.max("_asked").alias("_asked"), *(F.sum(name).alias(name) for name in measures)
    )
    prior_days_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in measures}
    )
    requested_totals = running_totals.filter("_asked").drop("_asked")
    with_totals = shuffled_if_large(df).join(
        requested_totals, [key_col, date_col], "left"
    )
    return with_totals.withColumns({name: zero_if_null(name) for name in measures})
