"""Row-level validation rules, applied to staged rows before any cross-row checks.

A rule that evaluates to null fails. The first failed rule is recorded as a quarantined row's rejection reason.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.sources.schemas import get_id_column


class RowRules(NamedTuple):
    """A source's required columns (space-separated) and its SQL conditions for value ranges and date order."""

    required: str
    in_range: str = "true"
    in_order: str = "true"


_ACTIVE_RANGE_CONDITION = "active_to IS NULL OR active_to >= active_from"

_ROW_RULES = {
    "rental_properties": RowRules("active_from", in_order=_ACTIVE_RANGE_CONDITION),
    "rental_units": RowRules(
        "active_from market_rent", "market_rent >= 0", _ACTIVE_RANGE_CONDITION
    ),
    "tenants": RowRules("created_date"),
    "leases": RowRules(
        "lease_start_date lease_end_date monthly_rent",
        "monthly_rent >= 0",
        "lease_start_date <= lease_end_date AND (move_out_date < move_in_date) IS NOT TRUE",
    ),
    "charges": RowRules(
        "charge_date due_date posted_at charge_amount approved_credit_amount",
        "(charge_amount >= 0 OR charge_type = 'writeoff') "
        "AND approved_credit_amount >= 0 AND approved_credit_amount <= abs(charge_amount)",
    ),
    "payments": RowRules("payment_date payment_amount", "payment_amount >= 0"),
    "payment_allocations": RowRules(
        "allocation_date allocated_amount", "allocated_amount >= 0"
    ),
    "gl_entries": RowRules(
        "journal_id posting_date debit_amount credit_amount",
        "debit_amount >= 0 AND credit_amount >= 0",
    ),
    "budgets": RowRules("budget_month budget_amount", "budget_amount >= 0"),
    "service_vendors": RowRules("active_from", in_order=_ACTIVE_RANGE_CONDITION),
    "work_orders": RowRules(
        "opened_at labor_cost material_cost vendor_cost",
        "labor_cost >= 0 AND material_cost >= 0 AND vendor_cost >= 0",
        "(first_response_at < opened_at) IS NOT TRUE AND (closed_at < opened_at) IS NOT TRUE",
    ),
    "work_order_status_history": RowRules(
        "event_at event_sequence", "event_sequence > 0"
    ),
    "rent_benchmarks": RowRules(
        "bedrooms fiscal_year fmr_amount",
        "bedrooms >= 0 AND fiscal_year > 0 AND fmr_amount >= 0",
    ),
}


def _get_rule_conditions(source: str) -> dict[str, str]:
    rules = _ROW_RULES[source]
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL"
        for column in (get_id_column(source), *rules.required.split())
    )
    return {
        "missing_value": not_null_condition,
        "out_of_range": rules.in_range,
        "reversed_dates": rules.in_order,
    }


def filter_valid_rows(staged_df: DataFrame, source: str) -> DataFrame:
    """Return the rows that pass all validation rules for their source."""
    return staged_df.filter(
        " AND ".join(
            f"({condition})" for condition in _get_rule_conditions(source).values()
        )
    )


def first_failed_rule(source: str) -> Column:
    """Return the name of the first rule that a staged row fails, or null for a valid row."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in _get_rule_conditions(source).items()
    )
    return F.expr(f"CASE {when_clauses} END")
