"""Enrich stored marts with the context columns they omit, for consumers who want a single denormalized view."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import PROPERTY_ATTRIBUTES
from rentroll.cleaning.facts import is_writeoff
from rentroll.finance import baselines, statements
from rentroll.finance.decisions import REVIEW_ACTIONS
from rentroll.functions.columns import map_lookup
from rentroll.functions.dates import end_of_day, month_of
from rentroll.functions.numbers import ONE_CENT
from rentroll.leasing import scenario
from rentroll.leasing.actions import LEASING_ACTIONS
from rentroll.ledger.controls import CONTROL_PURPOSES, LEASING_CONTROL_LABELS
from rentroll.ledger.reconciliation import receivable_discrepancy
from rentroll.maintenance import workload
from rentroll.maintenance.service_levels import join_policy_targets
from rentroll.sources.schemas import LINEAGE_COLUMNS


class ContextJoin(NamedTuple):
    """A lookup table that is unique on its join keys, and the columns to select from it (all if empty)."""

    table: str
    keys: Sequence[str]
    columns: Sequence[str] = ()


_PROPERTY_JOIN = ContextJoin(
    "property_dim", ["property_id"], (*PROPERTY_ATTRIBUTES, "stated_unit_count")
)
_FINANCIALS_JOIN = ContextJoin("property_financials", statements.PROPERTY_MONTH_KEYS)
_PERFORMANCE_JOIN = ContextJoin("work_order_performance", ["work_order_id"])

_CONTEXT_JOINS = {
    "portfolio_contribution": [_FINANCIALS_JOIN],
    "financial_review_queue": [
        _FINANCIALS_JOIN,
        ContextJoin("monthly_collections", statements.PROPERTY_MONTH_KEYS),
        ContextJoin("peer_performance", statements.PROPERTY_MONTH_KEYS),
        ContextJoin("portfolio_contribution", statements.PROPERTY_MONTH_KEYS),
    ],
    "work_order_performance": [
        ContextJoin("work_order_facts", ["work_order_id"], LINEAGE_COLUMNS)
    ],
    "category_monthly": [
        ContextJoin(
            "maintenance_monthly",
            workload.PROPERTY_MONTH_KEY,
            ["active_rentable_units"],
        )
    ],
    "cost_bridge": [ContextJoin("maintenance_monthly", workload.PROPERTY_MONTH_KEY)],
    "recurring_issues": [_PERFORMANCE_JOIN],
    "maintenance_action_queue": [_PERFORMANCE_JOIN],
}

_BASELINE_TRANSFORMS = {
    "property_financials": baselines.with_prior_year,
    "peer_performance": baselines.with_peer_count,
    "maintenance_monthly": baselines.with_prior_month,
}

# Mart name -> (description column to add, code column, code-to-description mapping).
_CODE_DESCRIPTIONS = {
    "financial_review_queue": ("recommended_action", "action_signal", REVIEW_ACTIONS),
    "financial_controls": ("check_detail", "check_id", CONTROL_PURPOSES),
    "leasing_action_queue": ("recommended_action", "action_type", LEASING_ACTIONS),
    "leasing_controls": ("check_label", "check_id", LEASING_CONTROL_LABELS),
}

_LEDGER_MARTS = (
    "property_financials",
    "peer_performance",
    "portfolio_contribution",
    "financial_review_queue",
)
_SLA_POLICY_MARTS = (
    "work_order_performance",
    "maintenance_action_queue",
    "recurring_issues",
)


def with_baselines(published: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all the tables, adding prior-period figures or peer counts to those that use them for comparison."""
    return {
        name: _BASELINE_TRANSFORMS[name](df) if name in _BASELINE_TRANSFORMS else df
        for name, df in published.items()
    }


def with_context(name: str, published: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich a mart with supporting metrics, freshness, property attributes, code descriptions and the as-of date.

    Context from unpublished tables is skipped. No rows are added or removed.
    """
    df = _with_freshness(name, published)
    if name in _SLA_POLICY_MARTS and "sla_policy" in published:
        policy_versions = published["sla_policy"].select(
            "priority", "policy_version", "effective_from", "effective_to"
        )
        df = join_policy_targets(df, policy_versions).select(
            *df.columns, "policy_version"
        )
    for table, keys, columns in [*_CONTEXT_JOINS.get(name, []), _PROPERTY_JOIN]:
        if table not in published or not set(keys) <= set(df.columns):
            continue
        new_columns = [
            column
            for column in columns or published[table].columns
            if column not in df.columns
        ]
        if new_columns:
            df = df.join(
                published[table].select(*keys, *new_columns), list(keys), "left"
            ).select(*df.columns, *new_columns)
    if name in _CODE_DESCRIPTIONS:
        description_column, code_column, descriptions = _CODE_DESCRIPTIONS[name]
        df = df.withColumn(description_column, map_lookup(code_column, descriptions))
    if name == "receivables_reconciliation":
        status = F.when(receivable_discrepancy() > ONE_CENT, "unreconciled").otherwise(
            "reconciled"
        )
        df = df.withColumn("reconciliation_status", status)
    if name == "occupancy_scenario":
        df = df.withColumn("base_scenario_method", F.lit(scenario.METHOD_DESCRIPTION))
    return (
        df.withColumn("analytics_as_of_date", _as_of(published))
        if "calendar_days" in published
        else df
    )


def _as_of(published: Mapping[str, DataFrame]) -> Column:
    return (
        published["calendar_days"]
        .filter(F.col("is_analytics_cutoff"))
        .select("date_key")
        .scalar()
    )


def _with_freshness(name: str, published: Mapping[str, DataFrame]) -> DataFrame:
    """Add to each financial mart row the latest `source_loaded_at` of its underlying ledger lines or charges."""
    df = published[name]
    keys = statements.PROPERTY_MONTH_KEYS
    line_items = published.get("ledger_drillthrough")
    if (
        name == "monthly_collections"
        and {"charge_facts", "calendar_days"} <= published.keys()
    ):
        is_due_and_posted = (F.col("due_date") <= _as_of(published)) & (
            F.col("posted_at") <= end_of_day(_as_of(published))
        )
        line_items = (
            published["charge_facts"]
            .filter(is_due_and_posted & ~is_writeoff())
            .withColumn(keys[1], month_of("due_date"))
        )
    elif name == "expense_drivers" and line_items is not None:
        line_items = line_items.filter("account_type = 'expense'")
        keys = [*keys, "account_code", "account_name"]
    elif name not in _LEDGER_MARTS or line_items is None:
        return df
    # Wrap the join keys in a struct so the join is null-safe for account codes and names.
    latest_loads = line_items.groupBy(F.struct(*keys).alias("grain")).agg(
        F.max("source_loaded_at").alias("source_loaded_at")
    )
    return (
        df.withColumn("grain", F.struct(*keys))
        .join(latest_loads, "grain", "left")
        .drop("grain")
    )
