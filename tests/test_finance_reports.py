"""Tests for the finance jobs on a small portfolio, using hand-calculated expected values."""

import pytest

from rentroll.clock import DEFAULT_AS_OF, add_months
from tests.comparison import collect_by_key, listed
from tests.extracts import MASTER_DATA, rows

MAY, JUNE = "2026-05-01", "2026-06-01"
RENT = ("revenue", "REV_RENT", "Rent")
REPAIRS = ("expense", "EXP_REPAIRS", "Repairs")
ACCOUNT_COLUMNS = "account_type account_code account_name"
LEASE_COLUMNS = "lease_id property_id unit_id tenant_id"
L1, L2, L3 = ((f"L{n}", f"P{n}", f"U{n}", f"T{n}") for n in (1, 2, 3))


@pytest.fixture(scope="module")
def run(jobs_over):
    return jobs_over(
        rental_properties=rows(
            "property_id property_name property_class unit_count active_from active_to",
            ("P1", "Elm", "A", 10, "2020-01-01", None),
            ("P2", "Ash", "A", 10, "2020-01-01", "2026-06-30"),
            ("P3", None, "A", 10, "2020-01-01", None),
            ("sold", "Oak", "B", 10, "2020-01-01", "2026-03-31"),
            ("invalid", "Yew", "A", 10, None, None),
        ),
        rental_units=rows("unit_id property_id", ("U1", "P1"), ("U2", "P2")),
        tenants=rows("tenant_id", ("T1",), ("T2",), ("T3",)),
        leases=rows(LEASE_COLUMNS, L1, L2, L3),
        gl_entries=rows(
            f"gl_entry_id property_id posting_date {ACCOUNT_COLUMNS} debit_amount credit_amount",
            ("elm-rent", "P1", "2026-06-30", *RENT, 0, 1000),
            ("elm-refund", "P1", "2026-06-10", *RENT, 350, 0),
            ("elm-repairs", "P1", JUNE, *REPAIRS, 50, 0),
            ("ash-rent", "P2", JUNE, *RENT, 0, 1000),
            ("ash-repairs", "P2", JUNE, *REPAIRS, 400, 0),
            ("anon-rent", "P3", JUNE, *RENT, 0, 1000),
            ("elm-march", "P1", "2026-03-02", *RENT, 0, 200),
            ("oak-march", "sold", "2026-03-31", *RENT, 0, 500),
            ("too-late", "P1", "2026-07-01", *RENT, 0, 9999),
            ("no-property", "invalid", JUNE, *RENT, 0, 7777),
            ("not-operating", "P1", JUNE, "asset", "ASSET_CASH", "Cash", 5000, 0),
        ),
        budgets=rows(
            f"property_id budget_month {ACCOUNT_COLUMNS} budget_amount",
            ("P1", "2026-06-15", *RENT, 800),
            ("P1", JUNE, *RENT, 200),
            ("P1", JUNE, *REPAIRS, 250),
            ("P1", "2026-07-01", *RENT, 5000),
            ("P2", JUNE, *RENT, 750),
            ("P3", JUNE, "expense", "EXP_TAXES", None, 50),
        ),
        charges=rows(
            f"charge_id {LEASE_COLUMNS} charge_type due_date posted_at amount approved_credit_amount",
            *[("sent-twice", *L1, "rent", JUNE, JUNE, 1000, 100)] * 2,
            (
                "last-second",
                *L1,
                "other_income",
                "2026-06-30",
                "2026-06-30 23:59:59",
                100,
                0,
            ),
            ("posted-late", *L1, "rent", JUNE, "2026-07-01", 1000, 0),
            ("written-off", *L1, "writeoff", JUNE, JUNE, 50, 0),
            ("may", *L1, "rent", "2026-05-31", MAY, 1000, 0),
            ("july", *L1, "rent", "2026-07-01", JUNE, 300, 0),
            ("ash", *L2, "rent", JUNE, JUNE, 2000, 0),
            ("waived", *L3, "rent", JUNE, JUNE, 100, 100),
        ),
        payments=rows(
            "payment_id property_id tenant_id amount status posted_at",
            ("cent-over", "P1", "T1", 1500, "posted", JUNE),
            ("partly-used", "P2", "T2", 1200, " Posted", JUNE),
            ("in-advance", "P1", "T1", 300, "posted", "2026-06-30 23:59:59"),
            ("unused", "P1", "T1", 20, "posted", JUNE),
            ("pending", "P1", "T1", 10, "pending", JUNE),
            ("posted-late", "P1", "T1", 10, "posted", "2026-07-01"),
        ),
        payment_allocations=rows(
            "payment_id charge_id allocated_amount allocation_date",
            ("cent-over", "sent-twice", 500, JUNE),
            ("cent-over", "may", "1000.01", JUNE),
            ("partly-used", "ash", 1000, "2026-06-30"),
            ("partly-used", "ash", 200, "2026-07-01"),
            ("partly-used", "sent-twice", 50, JUNE),
            ("in-advance", "july", 300, JUNE),
        ),
        service_vendors=MASTER_DATA["service_vendors"],
        work_orders=[{"work_order_id": "W1"}],
        work_order_status_history=[{}],
    )


def test_collections_are_attributed_to_due_month_of_posted_charges(run):
    assert listed(run("monthly_collections").drop("property_name")) == [
        ("P1", MAY, 1, 1, 1000, 0, 1000.01, -0.01, 1.00001),
        ("P1", JUNE, 2, 1, 1000, 100, 500, 500, 0.5),
        ("P2", JUNE, 1, 1, 2000, 0, 1000, 1000, 0.5),
        ("P3", JUNE, 1, 0, 0, 100, 0, 0, None),
    ]


def test_flags_payment_overallocated_by_one_cent(run):
    columns = ("allocated_amount", "unapplied_amount", "reconciliation_status")
    assert collect_by_key(run("payment_reconciliation"), "payment_id", *columns) == {
        "cent-over": (1500.01, -0.01, "overallocated"),
        "partly-used": (1000, 200, "reconciled"),
        "in-advance": (300, 0, "reconciled"),
        "unused": (0, 20, "reconciled"),
    }


def test_ledger_amounts_are_signed_by_account_type(run):
    assert collect_by_key(
        run("ledger_drillthrough"), "gl_entry_id", "actual_amount"
    ) == {
        **{"elm-rent": 1000, "elm-refund": -350, "elm-repairs": 50, "elm-march": 200},
        **{"ash-rent": 1000, "ash-repairs": 400, "anon-rent": 1000, "oak-march": 500},
    }


def test_mart_query_returns_latest_month_as_of_request_date(run):
    assert listed(
        run("published_mart_query"),
        "request_name",
        "property_id",
        "performance_month",
        "noi",
    ) == [
        ("active_class_a", "P1", "2026-03-01", 200),
        ("portfolio", "P1", "2026-03-01", 200),
        ("portfolio", "sold", "2026-03-01", 500),
    ]


def test_overview_includes_properties_missing_from_some_marts(run):
    assert listed(run("property_health_overview")) == [
        ("P1", "Elm", 600, -150, 0.5, "high", 100, 1000, 1400, 100, 1, 1),
        ("P2", "Ash", 600, -150, 0.5, "high", 100, 1000, 1000, 0, 0, 0),
        ("P3", None, 1000, 1050, None, "monitor", None, 0, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def run_over_a_year(jobs_over):
    """Return a job runner over 13 months of repair, water and tax expenses, with one month of taxes missing."""
    amounts_by_account = {
        "Repairs": [120, *[100] * 11, -80],
        "Water": [30, *[9] * 11, 0],
        "Taxes": [70, None, *[60] * 11],
    }
    entries = [
        (
            add_months(DEFAULT_AS_OF, -months_ago),
            "expense",
            name.upper(),
            name,
            max(amount, 0),
            max(-amount, 0),
        )
        for name, monthly_amounts in amounts_by_account.items()
        for months_ago, amount in enumerate(monthly_amounts)
        if amount is not None
    ]
    return jobs_over(
        **MASTER_DATA,
        gl_entries=rows(
            f"posting_date {ACCOUNT_COLUMNS} debit_amount credit_amount", *entries
        ),
        budgets=rows(
            f"{ACCOUNT_COLUMNS} budget_amount",
            ("expense", "REPAIRS", "Repairs", 100),
            ("expense", None, None, 5),
        ),
    )


def test_prior_year_expense_uses_twelve_row_lag(run_over_a_year):
    june_df = run_over_a_year("expense_drivers").filter(f"performance_month = '{JUNE}'")
    assert collect_by_key(june_df, "account_name", *june_df.columns[-6:]) == {
        "Repairs": (120, 100, -20, -80, 200, 2.5),
        "Water": (30, 0, -30, 0, 30, None),
        "Taxes": (70, 0, -70, None, None, None),
        None: (0, 5, 5, None, None, None),
    }
