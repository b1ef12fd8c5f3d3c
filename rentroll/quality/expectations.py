"""Data quality expectations for each layer of the warehouse."""

from collections.abc import Iterable

from rentroll.clock import Clock
from rentroll.finance.comparisons import MIN_COHORT_SIZE
from rentroll.finance.decisions import REVIEW_ACTIONS
from rentroll.leasing.actions import LEASING_ACTIONS
from rentroll.maintenance.recurrence import RECURRENCE_DAYS
from rentroll.maintenance.service_levels import (
    ESCALATE_ACTION,
    MONITOR_ACTION,
    REVIEW_RESPONSE_ACTION,
    TARGET_HOURS,
)
from rentroll.maintenance.vendors import MIN_ORDERS, MIN_VENDORS
from rentroll.quality.checks import Expect
from rentroll.sources.schemas import (
    RENT_BENCHMARKS,
    SCHEMAS,
    get_column_types,
    get_id_column,
)

# Nullable columns per source, in addition to `is_synthetic`.
_OPTIONAL_COLUMNS = {
    "rental_properties": (
        "property_name",
        "county_name",
        "state_code",
        "year_built",
        "active_to",
    ),
    "rental_units": (
        "unit_number",
        "bedrooms",
        "bathrooms",
        "square_feet",
        "active_to",
    ),
    "tenants": ("tenant_name",),
    "leases": ("move_in_date", "move_out_date", "status", "renewal_of_lease_id"),
    "charges": ("unit_id", "lease_id", "tenant_id"),
    "payments": ("payment_method",),
    "gl_entries": ("work_order_id", "description"),
    "service_vendors": ("specialty", "active_to"),
    "work_orders": ("vendor_id", "first_response_at", "closed_at", "description"),
}

_EVENT_STATUSES = ("opened", "in_progress", "closed", "reopened")

# Accepted values for each source's code columns, after standardization.
_SOURCE_CODES = {
    "rental_properties": {"property_class": ("A", "B")},
    "rental_units": {"is_rentable": (True,)},
    "leases": {"outcome": ("renewed", "turned_over", "pending")},
    "charges": {"charge_type": ("rent", "other_income", "writeoff")},
    "payments": {"status": ("posted",)},
    "gl_entries": {"account_type": ("asset", "revenue", "expense")},
    "budgets": {"account_type": ("revenue", "expense")},
    "work_orders": {
        "status": ("open", "closed"),
        "priority": ("low", "normal", "high", "emergency"),
        "category": ("hvac", "plumbing", "electrical", "general", "appliance"),
        "maintenance_type": ("reactive", "preventive"),
    },
    "work_order_status_history": {"status": _EVENT_STATUSES},
}


def source_expectations(sources: Iterable[str]) -> list[Expect]:
    """Return not-null, uniqueness and accepted-value checks for the extracts, using their source names."""
    expectations = []
    for source in sources:
        nullable_cols = ("is_synthetic", *_OPTIONAL_COLUMNS.get(source, ()))
        expect = Expect(source).not_null(
            *(
                column
                for column in get_column_types(source)
                if column not in nullable_cols
            )
        )
        if source != "charges":
            expect.unique(
                "source_record_id"
                if source == RENT_BENCHMARKS
                else get_id_column(source)
            )
        for column, codes in _SOURCE_CODES.get(source, {}).items():
            expect.accepted_values(column, codes)
        expectations.append(expect)
    return expectations


def validated_key_expectations(sources: Iterable[str]) -> list[Expect]:
    """Return key checks for rows that pass validation. The fact tables depend on these keys."""
    overrides = {
        "charges": Expect("charges").repeats_are_copies("charge_id"),
        RENT_BENCHMARKS: Expect(RENT_BENCHMARKS).unique_key(
            "market_id", "bedrooms", "fiscal_year"
        ),
    }
    return [
        overrides.get(source) or Expect(source).unique(get_id_column(source))
        for source in sources
    ]


def conformed_integrity_expectations() -> list[Expect]:
    """Return non-empty, unique-key and referential integrity checks for the dimension and fact tables."""
    return [
        Expect("property_dim").non_empty("property_id"),
        Expect("tenant_dim").non_empty("tenant_id"),
        Expect("unit_dim")
        .non_empty("unit_id")
        .refers_to("property_dim", "property_id"),
        Expect("lease_facts")
        .non_empty("lease_id")
        .refers_to("property_dim", "property_id")
        .refers_to("unit_dim", "unit_id")
        .refers_to("tenant_dim", "tenant_id"),
        Expect("charge_facts")
        .non_empty("charge_id")
        .unique_key("charge_id")
        .refers_to("lease_facts", "lease_id"),
        Expect("payment_facts")
        .non_empty("payment_id")
        .refers_to("property_dim", "property_id")
        .refers_to("tenant_dim", "tenant_id"),
        Expect("allocation_facts")
        .refers_to("payment_facts", "payment_id")
        .refers_to("charge_facts", "charge_id"),
        Expect("gl_facts")
        .non_empty("gl_entry_id")
        .refers_to("property_dim", "property_id"),
        Expect("budget_facts").refers_to("property_dim", "property_id"),
        Expect("work_order_facts")
        .non_empty("work_order_id")
        .refers_to("property_dim", "property_id")
        .refers_to("unit_dim", "unit_id"),
        Expect("status_event_facts")
        .unique_key("work_order_id", "event_sequence")
        .refers_to("work_order_facts", "work_order_id"),
    ]


def mart_identity_expectations() -> list[Expect]:
    """Return the range and accounting-identity checks that matter most to mart consumers."""
    return [
        Expect("journal_reconciliation").that(
            "journal_balanced", "abs(balance_difference) <= 0.01"
        ),
        Expect("receivables_reconciliation").that(
            "receivable_not_negative", "ending_ar_balance >= 0"
        ),
        Expect("payment_reconciliation").that(
            "unapplied_not_negative", "unapplied_amount >= 0"
        ),
        Expect("monthly_collections").in_range(
            "collection_rate", 0, 1, "collection_rate_range"
        ),
        Expect("property_financials").that(
            "variance_adds_up",
            _within_a_cent(
                "noi_favorable_variance",
                "revenue_favorable_variance + expense_favorable_variance",
            ),
        ),
        Expect("daily_occupancy").in_range(
            "physical_occupancy_pct", 0, 100, "occupancy_range"
        ),
        Expect("occupancy_scenario").that(
            "committed_within_capacity",
            "committed_occupied_units <= active_rentable_units",
        ),
        Expect("leasing_action_queue").that(
            "exposure_positive",
            "financial_exposure > 0 AND priority_score >= financial_exposure",
        ),
        Expect("maintenance_monthly").that(
            "has_active_units", "active_rentable_units > 0"
        ),
        Expect("cost_bridge").that(
            "bridge_closes",
            "abs(decomposition_residual) <= 0.01",
            where="total_cost_change IS NOT NULL",
        ),
        Expect("recurring_issues").in_range(
            "days_since_prior_close", 0, RECURRENCE_DAYS, "recurrence_gap_range"
        ),
    ]


def conformed_table_expectations(clock: Clock) -> list[Expect]:
    """Return key checks for the fact tables, and freshness checks that each source was loaded at the cutoff."""
    return [
        Expect("lease_facts")
        .identified_by("lease_id")
        .disjoint_ranges(
            "lease_start_date", "lease_end_date", within="unit_id", row_id="lease_id"
        ),
        Expect("charge_facts").not_null("charge_id"),
        Expect("payment_facts").identified_by("payment_id"),
        Expect("allocation_facts").identified_by("payment_allocation_id"),
        Expect("gl_facts").identified_by("gl_entry_id"),
        Expect("budget_facts").identified_by("budget_id"),
        Expect("work_order_facts").identified_by("work_order_id"),
        Expect("status_event_facts").identified_by("status_event_id"),
        Expect("source_load_status")
        .unique("affected_table")
        .accepted_values("affected_table", SCHEMAS)
        .not_null("raw_loaded_at")
        .that("loaded_at_cutoff", f"raw_loaded_at = TIMESTAMP_NTZ '{clock.cutoff}'"),
    ]


def core_table_expectations() -> list[Expect]:
    """Return primary key checks for the dimensions, and checks that the reconciliations balance."""
    return [
        Expect("calendar_days").identified_by("date_key"),
        Expect("rent_benchmark_dim").identified_by("benchmark_key"),
        Expect("property_dim").identified_by("property_id"),
        Expect("unit_dim").identified_by("unit_id"),
        Expect("tenant_dim").identified_by("tenant_id"),
        Expect("vendor_dim").identified_by("vendor_id"),
        Expect("journal_reconciliation")
        .not_null("journal_id")
        .unique_key("journal_id", "property_id")
        .accepted_values("reconciliation_status", ["balanced"]),
        Expect("receivables_reconciliation")
        .unique_key("property_id", "tenant_id", "lease_id")
        .that(
            "balance_adds_up",
            _within_a_cent(
                "gross_charge_amount",
                "approved_credit_amount + writeoff_amount + allocated_payment_amount + ending_ar_balance",
            ),
        ),
        Expect("payment_reconciliation")
        .identified_by("payment_id")
        .accepted_values("reconciliation_status", ["reconciled"]),
    ]


def financial_mart_expectations() -> list[Expect]:
    """Return grain, not-null, accepted-value and calculation checks for the financial marts."""
    grain = ("property_id", "performance_month")
    return [
        Expect("property_financials")
        .unique_key(*grain)
        .refers_to("property_dim", "property_id")
        .not_null(
            "property_id", "operating_revenue", "operating_expense", "noi", "budget_noi"
        )
        .that(
            "noi_adds_up",
            _within_a_cent("noi", "operating_revenue - operating_expense"),
        ),
        Expect("expense_drivers")
        .unique_key(*grain, "account_code")
        .not_null(*grain, "actual_expense", "expense_favorable_variance")
        .that(
            "variance_adds_up",
            _within_a_cent(
                "expense_favorable_variance", "budget_expense - actual_expense"
            ),
        ),
        Expect("monthly_collections")
        .unique_key(*grain)
        .not_null("charges_net_of_credits", "collection_rate")
        .that("not_overcollected", "outstanding_charge_balance >= -0.01"),
        Expect("peer_performance")
        .unique_key(*grain)
        .not_null("cohort_size", "noi_per_unit", "peer_average_noi_per_unit")
        .that("cohort_large_enough", f"cohort_size >= {MIN_COHORT_SIZE}"),
        Expect("portfolio_contribution")
        .unique_key(*grain)
        .not_null("noi_portfolio_contribution")
        .accepted_values(
            "adverse_trend_scope", ["portfolio_wide", "isolated_or_limited"]
        ),
        Expect("financial_review_queue")
        .unique("property_id")
        .identified_by("review_rank")
        .accepted_values("review_priority", ["high", "medium", "monitor"])
        .not_null("action_signal")
        .accepted_values("action_signal", REVIEW_ACTIONS),
        Expect("ledger_drillthrough")
        .identified_by("gl_entry_id")
        .not_null("property_id")
        .accepted_values("account_type", ["revenue", "expense"]),
        Expect("financial_controls")
        .identified_by("check_id")
        .accepted_values("check_status", ["pass", "fail"])
        .that("controls_pass", "check_status = 'pass'"),
    ]


def leasing_mart_expectations() -> list[Expect]:
    """Return grain, not-null, accepted-value and calculation checks for the leasing marts."""
    return [
        Expect("daily_occupancy")
        .unique_key("property_id", "occupancy_date")
        .not_null("property_id", "occupancy_date", "physical_occupancy_pct")
        .that("vacancy_not_negative", "vacant_units >= 0")
        .that("units_add_up", "occupied_units + vacant_units = active_rentable_units"),
        Expect("month_end_occupancy")
        .unique_key("property_id", "month_end_date")
        .not_null("property_id", "month_end_date"),
        Expect("renewal_turnover")
        .identified_by("lease_id")
        .accepted_values("lease_outcome", ["renewed", "turned_over"]),
        Expect("vacancy_episodes")
        .identified_by("vacancy_episode_id")
        .not_null("vacancy_days"),
        Expect("expiration_exposure")
        .identified_by("lease_id")
        .accepted_values(
            "mitigation_status", ["unmitigated", "signed_renewal", "signed_replacement"]
        )
        .that(
            "mitigated_by_a_successor",
            "is_mitigated = (successor_lease_id IS NOT NULL)",
        )
        .that(
            "exposure_is_the_rent",
            "unmitigated_rent_exposure = if(is_mitigated, 0, contractual_monthly_rent)",
        ),
        Expect("occupancy_scenario")
        .unique_key("property_id", "forecast_month_end")
        .not_null("property_id", "forecast_month_end")
        .in_range("committed_occupancy_pct", 0, 100)
        .in_range("base_scenario_occupancy_pct", 0, 100)
        .that(
            "scenario_within_bounds",
            "base_scenario_occupied_units BETWEEN committed_occupied_units AND active_rentable_units",
        ),
        Expect("delinquency_aging")
        .identified_by("charge_id")
        .accepted_values("aging_bucket", ["current", "1-30", "31-60", "61-90", "90+"]),
        Expect("leasing_action_queue")
        .identified_by("action_id")
        .not_null("evidence")
        .accepted_values("action_type", LEASING_ACTIONS)
        .accepted_values("priority_tier", ["high", "medium", "standard"]),
        Expect("leasing_controls")
        .identified_by("check_id")
        .accepted_values("check_status", ["pass", "warning", "fail"]),
    ]


def operations_mart_expectations() -> list[Expect]:
    """Return grain, not-null, accepted-value and calculation checks for the maintenance marts."""
    grain = ("property_id", "month_start_date")
    return [
        Expect("sla_policy")
        .unique_key("priority", "effective_from")
        .accepted_values("priority", TARGET_HOURS)
        .not_null(
            "policy_version",
            "priority",
            "response_target_hours",
            "resolution_target_hours",
            "effective_from",
        )
        .that(
            "targets_in_order",
            "0 < response_target_hours AND response_target_hours < resolution_target_hours",
        ),
        Expect("work_order_performance")
        .identified_by("work_order_id")
        .not_null("response_target_hours", "resolution_target_hours")
        .accepted_values("latest_status", ["open", *_EVENT_STATUSES]),
        Expect("maintenance_monthly")
        .unique_key(*grain)
        .not_null(*grain, "active_rentable_units", "work_order_count")
        .that(
            "rate_matches_count",
            "abs(try_divide(100d * work_order_count, active_rentable_units) - work_orders_per_100_units) <= 1e-6",
        ),
        Expect("category_monthly")
        .unique_key(*grain, "category")
        .not_null(*grain, "category"),
        Expect("backlog_monthly").unique_key(*grain).not_null(*grain, "backlog_count"),
        Expect("cost_bridge")
        .unique_key(*grain)
        .not_null(*grain)
        .accepted_values(
            "primary_cost_driver",
            ["no_prior_period", "volume", "severity_mix", "cost_per_order"],
        ),
        Expect("recurring_issues")
        .identified_by("work_order_id")
        .not_null("prior_work_order_id", "days_since_prior_close")
        .that("repeats_another_order", "prior_work_order_id != work_order_id"),
        Expect("vendor_scorecard")
        .unique_key("vendor_id", "category", "priority")
        .not_null("vendor_id", "category", "priority")
        .accepted_values(
            "comparison_status",
            ["comparable", "insufficient_vendor_sample", "insufficient_peer_vendors"],
        )
        .that(
            "compared_on_enough_work",
            f"comparable_completed_count >= {MIN_ORDERS} AND eligible_vendor_count >= {MIN_VENDORS}",
            where="comparison_status = 'comparable' OR cost_per_order_delta IS NOT NULL",
        ),
        Expect("maintenance_action_queue")
        .identified_by("work_order_id")
        .accepted_values(
            "recommended_action",
            [ESCALATE_ACTION, REVIEW_RESPONSE_ACTION, MONITOR_ACTION],
        ),
    ]


def _within_a_cent(actual_expr: str, expected_expr: str) -> str:
    return f"abs({actual_expr} - ({expected_expr})) <= 0.01"
