"""Streaming work order state and SLA breach alerts, from status events that may arrive out of order.

Each job has two stateful steps, both backed by Spark's state store. The first ingests each work order once
and aggregates a micro-batch's events into one summary per order. The second merges those into the running
summaries. The data read and shuffled per batch thus scales with the size of the batch, not of the history.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.facts import NOT_BEFORE_OPENED_CONDITION, work_order_facts
from rentroll.clock import DEFAULT_AS_OF
from rentroll.functions.columns import is_true
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.maintenance.service_levels import join_policy_targets
from rentroll.streaming.runner import MAX_BATCH_BYTES, StreamJob, running_min_by_key

_EVENTS_SOURCE = "work_order_status_history"
_KEY_COLUMN = "work_order_id"
_CLOSED_AT_EXPR = "if(work_order_status = 'closed', event_at, NULL)"


def stream_work_order_state(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain a table with the current state of every work order that has a status event."""
    job = StreamJob("work_order_state", spark, source_dir, target_dir, max_batch_bytes)

    def merge_summaries(summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(_KEY_COLUMN, "property_id").agg(
            *(F.max(name).alias(name) for name in ("latest", "last_closed_at")),
            *(F.sum(name).alias(name) for name in ("event_count", "reopen_count")),
        )

    def summarize_events(events_df: DataFrame) -> DataFrame:
        per_event_df = events_df.selectExpr(
            _KEY_COLUMN,
            "property_id",
            "struct(event_sequence, status_event_id, work_order_status, event_at) AS latest",
            f"{_CLOSED_AT_EXPR} AS last_closed_at",
            "1L AS event_count",
            "bigint(work_order_status = 'reopened') AS reopen_count",
        )
        return merge_summaries(per_event_df)

    summaries_df = _summarize_per_batch(
        job,
        job.valid(_EVENTS_SOURCE).filter("work_order_status IS NOT NULL"),
        summarize_events,
    )
    current_state_df = merge_summaries(summaries_df).selectExpr(
        _KEY_COLUMN,
        "property_id",
        "latest.work_order_status AS latest_status",
        "latest.event_at AS latest_status_at",
        "latest.event_sequence AS latest_sequence",
        "event_count",
        "reopen_count",
        "latest.work_order_status != 'closed' AS is_open",
        "if(latest.work_order_status = 'closed', last_closed_at, NULL) AS valid_closed_at",
    )
    state_table = job.table("work_order_state")
    job.run(
        current_state_df,
        lambda updates_df, _: state_table.upsert(updates_df, [_KEY_COLUMN]),
    )
    return state_table.read()


def stream_sla_breach_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain an alert for every work order not closed by its resolution deadline, and return the active alerts.

    If an on-time close event arrives late, the alert stays in the table and is marked as withdrawn.
    """
    job = StreamJob(
        "sla_breach_alerts", spark, source_dir, target_dir, max_batch_bytes, as_of
    )
    cutoff = timestamp_ntz_literal(job.portfolio.clock.cutoff)
    deadline = F.col("opened_at") + F.col("resolution_target_hours") * F.expr(
        "INTERVAL 1 HOUR"
    )
    group_keys = [_KEY_COLUMN, "property_id", "priority", "deadline_at"]
    is_on_time = is_true(F.expr("first_closed_at <= deadline_at"))

    def get_first_close_times(events_df: DataFrame) -> DataFrame:
        deadlines_df = join_policy_targets(
            events_df, job.portfolio.sla_policy
        ).withColumn("deadline_at", deadline)
        return (
            deadlines_df.filter(deadline < cutoff)
            .groupBy(group_keys)
            .agg(F.expr(f"min({_CLOSED_AT_EXPR}) AS first_closed_at"))
        )

    close_times_df = _summarize_per_batch(
        job,
        job.valid(_EVENTS_SOURCE).filter(F.col("event_at") <= cutoff),
        get_first_close_times,
    )
    was_raised = F.max(~is_on_time).alias("was_raised")
    sla_state_df = close_times_df.groupBy(group_keys).agg(
        F.min("first_closed_at").alias("first_closed_at"), was_raised
    )
    alerts_df = sla_state_df.filter("was_raised").select(
        *group_keys, "first_closed_at", is_on_time.alias("is_withdrawn")
    )
    alerts_table = job.table("sla_breach_alerts")
    job.run(
        alerts_df, lambda updates_df, _: alerts_table.upsert(updates_df, [_KEY_COLUMN])
    )
    return alerts_table.read().filter("NOT is_withdrawn").drop("is_withdrawn")


def _summarize_per_batch(
    job: StreamJob, events_df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a stream of per-batch `summarize` results, over events of valid work orders at or after `opened_at`."""
    orders_df = work_order_facts(
        job.valid("work_orders", at_once=True), job.portfolio.vendor_dim
    )
    orders_df = orders_df.select(_KEY_COLUMN, "opened_at", "property_id", "priority")
    events_df = events_df.select(
        _KEY_COLUMN,
        "status_event_id",
        "work_order_status",
        "event_at",
        "event_sequence",
    )

    def join_and_summarize(arrived: DataFrame, their_orders: DataFrame) -> DataFrame:
        return summarize(
            arrived.join(their_orders, _KEY_COLUMN).filter(NOT_BEFORE_OPENED_CONDITION)
        )

    return job.relay(
        {
            "arrived": events_df,
            "their_orders": running_min_by_key(
                _KEY_COLUMN, orders_df, events_df.select(_KEY_COLUMN)
            ),
        },
        join_and_summarize,
    )
