"""Detection of repeat repairs and recurring maintenance issues."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_unit
from rentroll.cleaning.facts import NOT_BEFORE_OPENED_CONDITION
from rentroll.functions.numbers import money_sum
from rentroll.maintenance.service_levels import join_policy_targets
from rentroll.operators.asof import join_latest_before
from rentroll.operators.chains import find_roots
from rentroll.operators.combine import with_group_totals
from rentroll.sources.scratch import materialize

RECURRENCE_DAYS = 90

_ISSUE_KEY = ["unit_id", "category"]


def repair_orders(orders: DataFrame) -> DataFrame:
    """Return non-preventive work orders with only the columns needed to detect and cost repeat repairs."""
    repairs = orders.filter("maintenance_type != 'preventive'")
    return repairs.select(
        "work_order_id",
        "property_id",
        *_ISSUE_KEY,
        "priority",
        "opened_at",
        "total_cost",
    )


def repeat_repairs(
    repairs: DataFrame,
    events: DataFrame,
    known_units: DataFrame,
    policy: DataFrame,
    window_days: int = RECURRENCE_DAYS,
) -> DataFrame:
    """Match each repair to the latest one closed for the same unit and category in the prior `window_days`.

    Repairs without a match are dropped. Every close event counts, even if the order was later reopened,
    but the repeat must belong to a known unit and be covered by the SLA policy. An order cannot match
    its own close event, because events dated before the order was opened are excluded.
    """
    close_events = (
        events.filter("work_order_status = 'closed'")
        .join(repairs, "work_order_id")
        .filter(NOT_BEFORE_OPENED_CONDITION)
        .selectExpr(
            *_ISSUE_KEY,
            "work_order_id AS prior_work_order_id",
            "event_at AS prior_closed_at",
        )
    )
    repeats = join_latest_before(
        repairs,
        close_events,
        keys=_ISSUE_KEY,
        row_time="opened_at",
        event_time="prior_closed_at",
        event_id="prior_work_order_id",
        within=timedelta(days=window_days),
    )
    return join_unit(join_policy_targets(repeats, policy), known_units).select(
        "work_order_id",
        "property_id",
        "property_name",
        *_ISSUE_KEY,
        "priority",
        "opened_at",
        "total_cost",
        "prior_work_order_id",
        "prior_closed_at",
        F.datediff("opened_at", "prior_closed_at").alias("days_since_prior_close"),
    )


def recurring_issues(repeats: DataFrame) -> DataFrame:
    """Add to each repeat repair the count and total cost of all repeats for its unit and category."""
    return with_group_totals(
        repeats,
        ["property_id", *_ISSUE_KEY],
        recurring_event_count=F.count("*"),
        recurring_event_cost=money_sum("total_cost"),
    )


def repeat_repair_chains(repeats: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every order in a repeat-repair chain, with its root order and the chain's size and total cost."""
    descendants = find_roots(repeats, "work_order_id", "prior_work_order_id")
    roots = descendants.select(
        F.col("root").alias("work_order_id"), "root", F.lit(0).alias("depth")
    ).distinct()
    chain_orders = (
        descendants.unionByName(roots)
        .join(orders, "work_order_id")
        .select(
            "work_order_id",
            *_ISSUE_KEY,
            F.col("root").alias("root_work_order_id"),
            F.col("depth").cast("int").alias("repeat_depth"),
            "total_cost",
        )
    )
    return with_group_totals(
        materialize(chain_orders),
        ["root_work_order_id"],
        chain_order_count=F.count("*"),
        chain_total_cost=money_sum("total_cost"),
    ).drop("total_cost")
