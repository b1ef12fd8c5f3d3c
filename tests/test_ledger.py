"""Example-based tests for ledger reconciliation, controls and posting."""

from datetime import date

import pytest

from rentroll import Warehouse
from rentroll.ledger import queries
from rentroll.ledger.posting import UnbalancedJournalError, post_journals
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.extracts import rows, write_extracts
from tests.sound import build_valid_portfolio


@pytest.fixture(scope="module")
def lopsided(portfolio_of):
    return portfolio_of(
        gl_entries=rows(
            "journal_id debit_amount credit_amount",
            ("cent", 10.01, 0),
            ("cent", 0, 10),
            ("two", 10, 0),
            ("two", 0, 10.02),
        )
    )


def test_journal_reconciliation_allows_one_cent_tolerance(lopsided):
    assert collect_by_key(
        lopsided.journal_reconciliation,
        "journal_id",
        "balance_difference",
        "reconciliation_status",
    ) == {
        "cent": (0.01, "balanced"),
        "two": (-0.02, "unbalanced"),
    }


def test_posting_rejects_journals_unbalanced_by_one_cent(spark, lopsided, tmp_path):
    journals_table = Warehouse(spark, str(tmp_path)).table("ledger", "journals")
    with pytest.raises(UnbalancedJournalError, match="2 journals"):
        post_journals(lopsided.gl_facts, journals_table)
    assert not journals_table.exists()


def test_each_financial_control_detects_its_discrepancy(portfolio_of):
    tables = build_valid_portfolio()
    tables["gl_entries"] += rows(
        "journal_id property_id account_code account_type debit_amount credit_amount",
        ("stray", "unknown", "REV_RENT", "revenue", 0, 5),
        ("stray", "P1", "ASSET_CASH", "asset", 7, 0),
    )
    tables["payment_allocations"] += [
        {"payment_id": "Y1", "charge_id": "C1", "allocated_amount": 3}
    ]
    assert collect_by_key(
        portfolio_of(**tables).financial_controls,
        "check_id",
        "difference_amount",
        "check_status",
    ) == {
        "gl_journal_balance": (12, "fail"),
        "ar_subledger_balance": (0, "pass"),
        "payment_allocation_control": (3, "fail"),
        "collection_rate_bounds": (3, "fail"),
        "cash_receipts_to_payments": (7, "fail"),
        "ar_control_account": (3, "fail"),
        "rental_revenue_to_charges": (5, "fail"),
        "financial_mart_to_gl": (5, "fail"),
    }


@pytest.mark.parametrize(
    ("loads", "status"),
    [(["2026-06-30 01:00"], "pass"), (["2026-07-01"], "warning"), ([], "warning")],
)
def test_lease_freshness(portfolio_of, loads, status):
    controls_df = portfolio_of(
        leases=[{"source_loaded_at": loaded_at} for loaded_at in loads]
    ).leasing_controls
    assert collect_by_key(
        controls_df.filter("detail IS NOT NULL"),
        "check_id",
        "check_status",
        "check_value",
    ) == {
        "ar_reconciliation": ("pass", 0),
        "source_freshness": (status, 1),
    }


def test_subsequent_billing_run_appends_only_new_months(spark, tmp_path):
    leases = rows(
        "lease_id lease_start_date lease_end_date monthly_rent",
        ("first", "2026-03-02", "2026-05-01", 1000),
        ("second", "2026-05-01", "2027-04-30", 1100),
    )
    source_dir = write_extracts(tmp_path / "extracts", leases=leases)
    target_dir = str(tmp_path / "warehouse")
    assert (
        queries.rent_billing_run(
            spark, source_dir, target_dir, date(2026, 4, 30)
        ).count()
        == 1
    )
    bills_df = queries.rent_billing_run(spark, source_dir, target_dir)
    assert collect_by_key(bills_df, "due_date", "lease_id", "amount") == {
        "2026-04-01": ("first", 1000),
        "2026-05-01": ("first", 1000),
        "2026-06-01": ("second", 1100),
    }
    assert collect_sorted_rows(
        queries.rent_billing_run(spark, source_dir, target_dir)
    ) == collect_sorted_rows(bills_df)


def test_journal_posting_is_idempotent(spark, messy_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        queries.month_end_journal_posting(spark, messy_dir, str(tmp_path))
    )
    queries.month_end_journal_posting(spark, messy_dir, str(tmp_path))
    assert (
        collect_sorted_rows(Warehouse(spark, str(tmp_path)).read("month_end_journals"))
        == first_run_rows
    )
