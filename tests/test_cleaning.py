"""Example-based tests for the data cleaning rules."""

import json

import pytest

from rentroll import Warehouse
from rentroll.cleaning import queries
from rentroll.leasing.queries import rent_benchmark_comparison
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.extracts import MASTER_DATA, rows, write_extracts


def test_trims_spaces_but_preserves_tabs_and_ids(portfolio_of):
    portfolio = portfolio_of(
        rental_properties=rows(
            "property_id property_name market_id active_to",
            (" p1", "\u00a0Elm  Court\u3000", "\u2003north ", "2026-06-30"),
            ("P2", "\tOak ", " ", "2026-06-29"),
            ("reversed", "Ash", "north", "2019-12-31"),
        )
    )
    assert collect_by_key(
        portfolio.property_dim, "property_id", "property_name", "market_id", "is_active"
    ) == {
        " p1": ("Elm  Court", "NORTH", True),
        "P2": ("\tOak", "", False),
    }


def test_drops_overlapping_leases(portfolio_of):
    portfolio = portfolio_of(
        leases=rows(
            "lease_id unit_id lease_start_date lease_end_date",
            ("chain-a", "U1", "2026-01-01", "2026-03-31"),
            ("chain-b", "U1", "2026-03-01", "2026-06-30"),
            ("chain-c", "U1", "2026-05-01", "2026-08-31"),
            ("boundary", "U1", "2026-08-31", "2026-12-31"),
            ("same-start-1-one-day", "U2", "2026-01-01", "2026-01-01"),
            ("same-start-2", "U2", "2026-01-01", "2026-02-01"),
            ("same-start-3", "U2", "2026-01-01", "2026-01-15"),
            ("same-start-4-one-day", "U2", "2026-01-01", "2026-01-01"),
            ("inside-one-day", "U2", "2026-01-10", "2026-01-10"),
            ("no-unit-1", None, "2026-01-01", "2026-12-31"),
            ("no-unit-2", None, "2026-02-01", "2026-12-31"),
            ("reversed", "U3", "2026-02-01", "2026-01-01"),
        )
    )
    assert set(collect_by_key(portfolio.lease_facts, "lease_id", "unit_id")) == {
        "chain-a",
        "boundary",
        "same-start-1-one-day",
        "same-start-2",
        "same-start-4-one-day",
        "no-unit-1",
        "no-unit-2",
    }


def test_deduplicates_charges_and_drops_invalid_charges_and_allocations(portfolio_of):
    portfolio = portfolio_of(
        leases=[{"lease_id": "L1"}],
        charges=rows(
            "charge_id charge_type amount approved_credit_amount tenant_id",
            *[("copied", "rent", 1000, 100, "T1")] * 3,
            ("written-off", " WriteOff", -300, 0, "T1"),
            ("untyped", None, 50, 50, "T1"),
            ("untyped-negative", None, -50, 0, "T1"),
            ("over-credited", "rent", 100, 100.01, "T1"),
            ("other-tenant", "rent", 100, 0, "T2"),
        ),
        payments=rows(
            "payment_id tenant_id status",
            ("own", "T1", "reversed"),
            ("foreign", "T2", "posted"),
        ),
        payment_allocations=rows(
            "payment_id charge_id",
            ("own", "copied"),
            ("foreign", "copied"),
            ("own", "missing"),
        ),
    )
    assert collect_by_key(
        portfolio.charge_facts, "charge_id", "net_charge_amount", "writeoff_amount"
    ) == {
        "copied": (900, 0),
        "written-off": (0, 300),
        "untyped": (0, 0),
    }
    assert collect_sorted_rows(
        portfolio.allocation_facts, "payment_id", "charge_id", "lease_id"
    ) == [("own", "copied", "L1")]


@pytest.mark.parametrize(
    ("excluded", "kept"), [([], ["J1", "JR-VOID-1"]), (["J1"], ["JR-VOID-1"])]
)
def test_excluded_journals_are_configurable(spark, tmp_path, excluded, kept):
    source_dir = write_extracts(
        tmp_path, gl_entries=rows("journal_id", ("J1",), ("JR-VOID-1",), (None,))
    )
    assert [
        journal_id
        for (journal_id,) in collect_sorted_rows(
            queries.gl_facts(spark, source_dir, excluded), "journal_id"
        )
    ] == kept


def test_quarantine_stores_rejected_rows_with_reasons(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path / "extracts",
        **MASTER_DATA,
        work_orders=rows(
            "work_order_id vendor_id labor_cost",
            ("W1", None, 1),
            ("W2", "V1", -1),
            ("W3", "V1", 1),
        ),
        work_order_status_history=rows(
            "status_event_id work_order_id", ("E1", "W1"), ("E3", "W3")
        ),
        gl_entries=rows("gl_entry_id journal_id", ("G1", "JR-VOID-1")),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    audit_df = queries.cleaning_loss_audit(spark, source_dir, warehouse.root)
    counts = collect_by_key(audit_df, *audit_df.columns)
    assert (counts["work_orders"], counts["charges"]) == ((3, 0, 1, 2), (0, 0, 0, 0))

    quarantine_df = warehouse.read("quarantine")
    assert collect_by_key(quarantine_df, "record_id", "reason") == {
        "W1": "missing_parent",
        "W2": "out_of_range",
        "E1": "rejected_parent",
        "G1": "excluded_journal",
    }
    assert (
        json.loads(collect_by_key(quarantine_df, "record_id", "record")["W2"])[
            "category"
        ]
        == "HVAC"
    )
    reason_counts_df = queries.rejection_reasons(spark, source_dir)
    assert collect_sorted_rows(reason_counts_df) == collect_sorted_rows(
        quarantine_df.groupBy("table_name", "reason").count()
    )


def test_benchmark_extract_is_cleaned_and_keyed(portfolio_of):
    benchmarks = rows(
        "market_id bedrooms fmr_amount", (" north", 2, 1400), ("north", -1, 900)
    )
    portfolio = portfolio_of(rent_benchmarks=benchmarks)
    assert collect_by_key(
        portfolio.rent_benchmark_dim, "benchmark_key", "fmr_amount"
    ) == {"NORTH|2026|2": 1400}


def test_rent_comparison_uses_one_fiscal_year_and_benchmark_schema_is_stable(jobs_over):
    benchmarks = rows(
        "market_id fiscal_year fmr_amount", ("NORTH", 2025, 900), ("NORTH", 2026, 1100)
    )
    run_with_benchmarks = jobs_over(
        **MASTER_DATA, leases=[{}], rent_benchmarks=benchmarks
    )
    run_without_benchmarks = jobs_over(**MASTER_DATA)
    comparison_by_market = collect_by_key(
        run_with_benchmarks("rent_benchmark_comparison"),
        "market_id",
        "benchmark_rent",
        "lease_count",
    )
    assert comparison_by_market == {"NORTH": (1100, 1)}
    assert (
        run_with_benchmarks("rent_benchmark_dim").dtypes
        == run_without_benchmarks("rent_benchmark_dim").dtypes
    )


def test_duplicate_benchmark_keys_raise_error(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, rent_benchmarks=rows("market_id", ("north",), ("NORTH",))
    )
    with pytest.raises(ValueError, match="repeat a market"):
        rent_benchmark_comparison(spark, source_dir)


def test_calendar_date_range_and_attributes(portfolio_of):
    calendar_df = portfolio_of().calendar_days
    days = collect_by_key(calendar_df, *calendar_df.columns)
    assert (len(days), min(days), max(days)) == (1461, "2023-07-01", "2027-06-30")
    assert days["2024-02-25"] == (
        2024,
        1,
        2,
        "February",
        "2024-02-01",
        "2024-02-29",
        7,
        True,
        False,
    )
    assert days["2026-06-30"][-3:] == (2, False, True)
