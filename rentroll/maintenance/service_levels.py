"""Service-level agreement (SLA) policies and work order SLA compliance."""

import json
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_unit
from rentroll.cleaning.facts import COST_COLUMNS
from rentroll.clock import Clock
from rentroll.functions.columns import map_lookup
from rentroll.functions.dates import hours_between, timestamp_ntz_literal
from rentroll.maintenance.events import replay_events
from rentroll.operators.combine import literal_table
from rentroll.operators.ranking import number_rows

POLICY_VERSION = "standard-1"
# (first response, resolution) targets in hours, by priority.
TARGET_HOURS = {
    "emergency": (1.0, 8.0),
    "high": (4.0, 24.0),
    "normal": (24.0, 72.0),
    "low": (48.0, 120.0),
}
# Open orders are queued by descending weight; unlisted priorities default to 1.
PRIORITY_WEIGHTS = {"emergency": 4, "high": 3, "normal": 2}
HIGH_PRIORITIES = ("high", "emergency")

# Recommended actions for the maintenance action queue.
ESCALATE_ACTION = "Escalate breached resolution SLA"
REVIEW_RESPONSE_ACTION = "Review delayed first response"
MONITOR_ACTION = "Monitor open work"


class ServiceLevel(NamedTuple):
    """SLA targets for orders of one priority opened within an effective date range."""

    policy_version: str
    priority: str
    response_target_hours: float
    resolution_target_hours: float
    effective_from: date
    effective_to: date | None = None


# The standard targets, tightened for high- and normal-priority orders opened from July 2025 onward.
REVISED_POLICY = (
    ServiceLevel("original", "emergency", *TARGET_HOURS["emergency"], date(2023, 7, 1)),
    ServiceLevel(
        "original", "high", *TARGET_HOURS["high"], date(2023, 7, 1), date(2025, 6, 30)
    ),
    ServiceLevel(
        "original",
        "normal",
        *TARGET_HOURS["normal"],
        date(2023, 7, 1),
        date(2025, 6, 30),
    ),
    ServiceLevel("original", "low", *TARGET_HOURS["low"], date(2023, 7, 1)),
    ServiceLevel("revised", "high", 2.0, 12.0, date(2025, 7, 1)),
    ServiceLevel("revised", "normal", 12.0, 48.0, date(2025, 7, 1)),
)


class InvalidPolicyError(ValueError):
    """Raised when a policy has overlapping versions, invalid targets or an invalid effective date range."""


def parse_policy(json_text: str) -> list[ServiceLevel]:
    """Parse a JSON array of objects with `ServiceLevel` fields. Dates are formatted as YYYY-MM-DD."""

    def parse_level(fields: dict) -> ServiceLevel:
        dates = {
            key: date.fromisoformat(fields[key])
            for key in ("effective_from", "effective_to")
            if fields.get(key)
        }
        return ServiceLevel(**fields | dates)

    return json.loads(json_text, object_hook=parse_level)


def validate_policy(levels: Sequence[ServiceLevel]) -> None:
    """Require 0 < response < resolution, and non-empty date ranges that do not overlap within a priority."""
    for level in levels:
        if (
            not 0
            < (level.response_target_hours or 0)
            < (level.resolution_target_hours or 0)
        ):
            raise InvalidPolicyError(
                f"The response target must lie between 0 and the resolution target: {level}"
            )
        if level.effective_from is None or level.effective_from > (
            level.effective_to or date.max
        ):
            raise InvalidPolicyError(
                f"A version must be in force on at least one day: {level}"
            )
    for earlier, later in pairwise(
        sorted(levels, key=lambda level: (level.priority, level.effective_from))
    ):
        if earlier.priority == later.priority and later.effective_from <= (
            earlier.effective_to or date.max
        ):
            raise InvalidPolicyError(
                f"Two versions overlap on {later.effective_from}: {earlier} and {later}"
            )


def standard_service_levels(clock: Clock) -> list[ServiceLevel]:
    """Return the standard service level for each priority, effective from `clock.history_start`."""
    return [
        ServiceLevel(POLICY_VERSION, name, *hours, clock.history_start)
        for name, hours in TARGET_HOURS.items()
    ]


def sla_policy(spark: SparkSession, levels: Sequence[ServiceLevel]) -> DataFrame:
    """Check the service levels with `validate_policy` and return them as a DataFrame."""
    validate_policy(levels)
    schema = (
        "policy_version string, priority string, response_target_hours double, resolution_target_hours double, "
        "effective_from date, effective_to date"
    )
    return literal_table(spark, schema, levels)


def join_policy_targets(
    orders: DataFrame, policy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each order to the SLA targets in effect for its priority on the date it was opened.

    Unmatched orders are dropped by default; `how="left"` keeps them with null targets.
    """
    opened_on = F.col("opened_at").cast("date")
    is_effective = opened_on.between(
        F.col("effective_from"), F.coalesce("effective_to", opened_on)
    )
    # The policy is a small configuration table, so it is always safe to broadcast.
    levels = F.broadcast(policy.withColumnRenamed("priority", "for_priority"))
    joined = orders.join(
        levels, (F.col("priority") == F.col("for_priority")) & is_effective, how
    )
    return joined.drop("for_priority", "effective_from", "effective_to")


def work_order_performance(
    *,
    orders: DataFrame,
    events: DataFrame,
    known_units: DataFrame,
    vendors: DataFrame,
    policy: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Compute each order's state as of the cutoff, with its response and resolution times and SLA outcomes.

    The status derived from events takes precedence; the order's own status is only a fallback.
    """
    cutoff = timestamp_ntz_literal(clock.cutoff)
    order_states = replay_events(events.filter(F.col("event_at") <= cutoff))
    status = F.coalesce("latest_status", "work_order_status")
    is_open = status != "closed"
    age_hours = hours_between("opened_at", cutoff)
    response_hours = hours_between("opened_at", "first_response_at")
    resolution_hours = hours_between("opened_at", "valid_closed_at")
    return (
        join_unit(join_policy_targets(orders, policy), known_units)
        .join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .join(order_states, "work_order_id", "left")
        .select(
            "work_order_id",
            "property_id",
            "property_name",
            "unit_id",
            "unit_number",
            "vendor_id",
            "vendor_name",
            "opened_at",
            "first_response_at",
            "priority",
            "category",
            "maintenance_type",
            *COST_COLUMNS,
            "total_cost",
            status.alias("latest_status"),
            "latest_status_at",
            "valid_closed_at",
            F.coalesce("reopen_count", F.lit(0)).alias("reopen_count"),
            "response_target_hours",
            "resolution_target_hours",
            response_hours.alias("response_hours"),
            resolution_hours.alias("resolution_hours"),
            _sla_outcome(
                response_hours, age_hours, F.col("response_target_hours")
            ).alias("response_sla_met"),
            _sla_outcome(
                resolution_hours, age_hours, F.col("resolution_target_hours")
            ).alias("resolution_sla_met"),
            is_open.alias("is_open_as_of_cutoff"),
            F.when(is_open, age_hours).alias("open_age_hours"),
        )
    )


def reevaluate_sla(
    performance: DataFrame, policy: DataFrame, clock: Clock
) -> DataFrame:
    """Recompute SLA outcomes under another policy, using the version in effect when each order was opened.

    Orders not covered by any version are kept with null outcomes. The comparison is null-safe, so an
    outcome that goes to or from null counts as changed.
    """
    age_hours = hours_between("opened_at", timestamp_ntz_literal(clock.cutoff))
    response_met = _sla_outcome(
        F.col("response_hours"), age_hours, F.col("response_target_hours")
    )
    resolution_met = _sla_outcome(
        F.col("resolution_hours"), age_hours, F.col("resolution_target_hours")
    )
    unchanged = response_met.eqNullSafe(
        F.col("response_sla_met")
    ) & resolution_met.eqNullSafe(F.col("resolution_sla_met"))
    target_columns = ("response_target_hours", "resolution_target_hours")
    return join_policy_targets(
        performance.drop(*target_columns), policy, "left"
    ).select(
        "work_order_id",
        "property_id",
        "priority",
        "opened_at",
        "policy_version",
        *target_columns,
        response_met.alias("response_sla_met"),
        resolution_met.alias("resolution_sla_met"),
        (~unchanged).alias("verdict_changed"),
    )


def open_orders(performance: DataFrame) -> DataFrame:
    """Return the orders that are open as of the cutoff, including any opened after it."""
    return performance.filter("is_open_as_of_cutoff")


def maintenance_action_queue(performance: DataFrame) -> DataFrame:
    """Rank open orders by priority, then age, and recommend an action based on their SLA outcomes."""
    action = (
        F.when(~F.col("resolution_sla_met"), ESCALATE_ACTION)
        .when(~F.col("response_sla_met"), REVIEW_RESPONSE_ACTION)
        .otherwise(MONITOR_ACTION)
    )
    queue = open_orders(performance).select(
        "work_order_id",
        "property_id",
        "property_name",
        "unit_id",
        "unit_number",
        "priority",
        "category",
        "opened_at",
        "latest_status",
        "open_age_hours",
        (F.col("open_age_hours") / 24).alias("open_age_days"),
        "response_sla_met",
        "resolution_sla_met",
        "total_cost",
        F.coalesce(map_lookup("priority", PRIORITY_WEIGHTS), F.lit(1)).alias(
            "priority_weight"
        ),
        action.alias("recommended_action"),
    )
    sort_order = [F.desc("priority_weight"), F.desc("open_age_hours"), "work_order_id"]
    ranked = number_rows(queue, "queue_position", sort_order)
    return ranked.select("work_order_id", "queue_position", *queue.columns[1:])


def _sla_outcome(
    elapsed_hours: Column, age_hours: Column, target_hours: Column
) -> Column:
    """Return whether the target was met. A pending milestone yields false if already overdue, otherwise null."""
    return F.coalesce(
        elapsed_hours <= target_hours, F.when(age_hours > target_hours, False)
    )
