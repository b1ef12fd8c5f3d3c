"""Month-end snapshots of the work-order backlog, reconstructed from status events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    end_of_day,
    month_of,
    month_starts,
    seconds_between,
)
from rentroll.functions.numbers import zero_if_null, ratio
from rentroll.maintenance.events import last_status_event
from rentroll.maintenance.service_levels import HIGH_PRIORITIES, join_policy_targets
from rentroll.maintenance.workload import PROPERTY_MONTH_KEY


def backlog_monthly(
    months: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    policy: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return the count and age of each property's open orders at 23:59:59 on the last day of each month.

    A reopened order returns to the backlog. Orders without status events are excluded.
    """
    snapshot_at = end_of_day(F.last_day("month_start_date"))
    age_seconds = seconds_between("opened_at", snapshot_at)
    backlog = (
        _expand_open_months(events, clock)
        .join(join_policy_targets(orders, policy), "work_order_id")
        .groupBy(PROPERTY_MONTH_KEY)
        .agg(
            F.count("*").alias("open"),
            F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("high_priority"),
            F.count_if(
                age_seconds > F.col("resolution_target_hours") * SECONDS_PER_HOUR
            ).alias("breached"),
            ratio(F.sum(age_seconds), F.count("*") * SECONDS_PER_DAY).alias(
                "average_backlog_age_days"
            ),
            (F.max(age_seconds) / SECONDS_PER_DAY).alias("oldest_backlog_age_days"),
        )
    )
    backlog_count = zero_if_null("open")
    property_window = Window.partitionBy("property_id").orderBy("month_start_date")
    return months.join(backlog, PROPERTY_MONTH_KEY, "left").select(
        *PROPERTY_MONTH_KEY,
        snapshot_at.alias("snapshot_at"),
        backlog_count.alias("backlog_count"),
        zero_if_null("high_priority").alias("high_priority_backlog_count"),
        zero_if_null("breached").alias("breached_backlog_count"),
        "average_backlog_age_days",
        "oldest_backlog_age_days",
        (backlog_count - F.lag(backlog_count).over(property_window)).alias(
            "backlog_month_over_month_change"
        ),
    )


def _expand_open_months(events: DataFrame, clock: Clock) -> DataFrame:
    """Return one row per order for each month end at which it was open.

    Events are reduced to one per order and month, and the resulting status is carried forward until the
    order's next month with events. Only open intervals are exploded, so a typical order, opened and
    closed within the same month, produces no rows.
    """
    # An event after 23:59:59 on a month's last day misses that snapshot and counts toward the next month.
    snapshot_month = month_of(
        F.col("event_at") + F.expr("INTERVAL 999999 MICROSECONDS")
    )
    event_months = (
        events.filter(snapshot_month <= clock.as_of_month)
        .groupBy("work_order_id", snapshot_month.alias("month"))
        .agg(last_status_event().alias("event"))
    )
    order_window = Window.partitionBy("work_order_id").orderBy("month")
    status_intervals = event_months.select(
        "work_order_id",
        "month",
        F.coalesce(
            F.date_sub(F.lead("month").over(order_window), 1), F.lit(clock.as_of_month)
        ).alias("until"),
        F.max("event").over(order_window).work_order_status.alias("status"),
    )
    return status_intervals.filter("status != 'closed'").select(
        "work_order_id",
        F.explode(month_starts("month", "until")).alias("month_start_date"),
    )
