"""Derive work-order status events from milestones, and replay events to get each order's current state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each milestone timestamp column to its status, in lifecycle order.
_MILESTONES = {
    "opened_at": "opened",
    "first_response_at": "in_progress",
    "closed_at": "closed",
}


def milestones_to_events(orders: DataFrame) -> DataFrame:
    """Build a status log with one event per milestone an order has reached, numbered in lifecycle order."""
    milestone_events = [
        F.when(
            F.col(timestamp_col).isNotNull(),
            F.struct(
                F.lit(status).alias("status"), F.col(timestamp_col).alias("event_at")
            ),
        )
        for timestamp_col, status in _MILESTONES.items()
    ]
    sequence = F.col("pos") + 1
    return orders.select(
        "work_order_id", F.posexplode(F.array_compact(F.array(*milestone_events)))
    ).select(
        F.concat_ws("-", "work_order_id", sequence).alias("status_event_id"),
        "work_order_id",
        sequence.alias("event_sequence"),
        "col.status",
        "col.event_at",
    )


def last_status_event() -> Column:
    """Return an aggregate that selects the last event with a non-null status, by sequence then id, as a struct."""
    event = F.struct("event_sequence", "status_event_id", "work_order_status")
    return F.max(F.when(F.col("work_order_status").isNotNull(), event))


def replay_events(events: DataFrame) -> DataFrame:
    """Return each order's current state. Events are ordered by sequence number, not timestamp.

    A close is valid only if no later event has reopened the order.
    """
    status = F.col("work_order_status")
    last_event = last_status_event()
    latest_closed_at = F.max(F.when(status == "closed", F.col("event_at")))
    return events.groupBy("work_order_id").agg(
        last_event.work_order_status.alias("latest_status"),
        F.max_by("event_at", F.struct("event_sequence", "status_event_id")).alias(
            "latest_status_at"
        ),
        F.count_if(status == "reopened").alias("reopen_count"),
        F.when(last_event.work_order_status == "closed", latest_closed_at).alias(
            "valid_closed_at"
        ),
    )
