"""Test the cleaned master data, payments and budgets against manually calculated results."""

import pytest

from rentroll.sources.schemas import SOURCES
from tests.comparison import collect_by_key, listed
from tests.extracts import rows


@pytest.fixture(scope="module")
def run(jobs_over):
    return jobs_over(
        tenants=rows(
            "tenant_id tenant_name created_date",
            ("padded", "  Zoë  Lee ", "2020-01-01"),
            ("namesake", "Zoë  Lee", "2020-01-01"),
            ("tabbed", "\tZoë", "2020-01-01"),
            ("nameless", None, "2020-01-01"),
            ("undated", "Zoë", None),
        ),
        service_vendors=rows(
            "vendor_id vendor_name active_from active_to source_loaded_at",
            ("open", " FixIt ", "2020-01-01", None, "2026-07-02"),
            ("one-day", " ", "2020-01-01", "2020-01-01", "2026-06-30 23:59:59"),
            ("reversed", "FixIt", "2020-01-02", "2020-01-01", "2026-01-01"),
            ("undated", "FixIt", None, None, "2026-01-01"),
        ),
        payments=rows(
            "payment_id tenant_id payment_date amount status",
            ("zero", "unknown", "2026-06-01", 0, " REVERSED "),
            ("bare", None, "2027-01-01", 5, None),
            ("negative", "T1", "2026-06-01", "-0.01", "posted"),
            ("no-amount", "T1", "2026-06-01", None, "posted"),
            ("undated", "T1", None, 5, "posted"),
        ),
        budgets=rows(
            "budget_id budget_month account_code account_name account_type budget_amount",
            ("leap-day", "2028-02-29", " rev_rent", " Rent ", "Revenue ", 0),
            ("top-up", "2028-02-01", "REV_RENT", "Rent", "revenue", 7),
            ("negative", "2026-06-01", "REV_RENT", "Rent", "revenue", -1),
            ("undated", None, "REV_RENT", "Rent", "revenue", 1),
        ),
        charges=[{"charge_id": "sent-twice"}] * 2,
    )


def test_tenant_dim_trims_only_leading_and_trailing_spaces(run):
    names = collect_by_key(run("tenant_dim"), "tenant_id", "tenant_name")
    assert names == {
        "padded": "Zoë  Lee",
        "namesake": "Zoë  Lee",
        "tabbed": "\tZoë",
        "nameless": None,
    }


def test_vendors_require_valid_active_date_range(run):
    assert collect_by_key(run("vendor_dim"), "vendor_id", "vendor_name") == {
        "open": "FixIt",
        "one-day": "",
    }


def test_payments_require_date_and_non_negative_amount_but_allow_any_status(run):
    valid_payments = listed(
        run("payment_facts"), "payment_id", "payment_amount", "payment_status"
    )
    assert valid_payments == [("bare", 5, None), ("zero", 0, "reversed")]


def test_budget_dates_are_truncated_to_month_without_aggregating_lines(run):
    budget_df = run("budget_facts")
    assert listed(budget_df, "budget_id", *budget_df.columns[2:7]) == [
        ("leap-day", "2028-02-01", "REV_RENT", "Rent", "revenue", 0),
        ("top-up", "2028-02-01", "REV_RENT", "Rent", "revenue", 7),
    ]


def test_load_status_counts_rows_before_cleaning(run):
    status_df = run("source_load_status")
    loaded_at_cutoff = ("2026-06-30 23:59:59", True)
    assert collect_by_key(status_df, *status_df.columns) == dict.fromkeys(
        SOURCES, (0, None, False)
    ) | {
        "tenants": (5, *loaded_at_cutoff),
        "payments": (5, *loaded_at_cutoff),
        "budgets": (4, *loaded_at_cutoff),
        "charges": (2, *loaded_at_cutoff),
        "service_vendors": (4, "2026-07-02 00:00:00", False),
    }
