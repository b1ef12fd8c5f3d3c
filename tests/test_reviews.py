"""Hand-computed checks of baselines, the rent waterfall, duplicates, invoices and statements, plus the occupancy backtest."""

from datetime import date
from statistics import fmean

import pytest

from rentroll.leasing.queries import (
    month_end_occupancy,
    occupancy_scenario,
    occupancy_scenario_backtest,
)
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    listed,
    collect_sorted_rows,
)
from tests.extracts import MASTER_DATA, rows

LEASE_ROWS = {"leases": [{"lease_id": "L1"}]}


def test_missing_month_shifts_prior_year_baseline(jobs_over):
    months = [
        date(2025 + month // 12, month % 12 + 1, 1)
        for month in range(2, 17)
        if month != 3
    ]
    gl_entries = [
        {"posting_date": month, "credit_amount": month.month} for month in months
    ]
    work_orders = [
        {"opened_at": "2026-04-02", "labor_cost": cost} for cost in (1, 1, 0)
    ]
    result_df = jobs_over(
        **MASTER_DATA, gl_entries=gl_entries, work_orders=work_orders
    )("comparison_baselines")
    baselines = collect_by_key(result_df, *result_df.columns[1:])
    assert baselines["2026-04-01"] == ("2025-03-01", 3, 0, True, None, 0, 0, None)
    assert baselines["2026-05-01"] == ("2025-05-01", 5, 0, False, None, 3, 2, 0.666667)


def test_waterfall_reconciles_market_rent_to_collected_cash(jobs_over):
    run_job = jobs_over(
        **MASTER_DATA
        | {"rental_units": rows("unit_id market_rent", ("U1", 1200), ("U2", 900))},
        **LEASE_ROWS,
        charges=[
            {
                "charge_id": "C1",
                "amount": 950,
                "approved_credit_amount": 100,
                "due_date": "2026-06-05",
            }
        ],
        payments=[{"payment_id": "Y1"}],
        payment_allocations=[
            {"payment_id": "Y1", "charge_id": "C1", "allocated_amount": 525}
        ],
    )
    june_row = listed(run_job("rent_revenue_waterfall"))[-1]
    assert june_row == (
        "P1",
        "2026-06-01",
        2,
        1,
        2100,
        900,
        200,
        50,
        100,
        325,
        525,
        25.0,
    )


def test_duplicate_entries_are_reported_only_when_ids_differ(jobs_over):
    run_job = jobs_over(
        **LEASE_ROWS,
        charges=rows("charge_id amount", ("C1", 5), ("C1", 5), ("C2", 7), ("C3", 7)),
        payments=rows(
            "payment_id tenant_id source_loaded_at",
            *(
                ("Y1", "T1", "2026-06-09"),
                ("Y2", "T1", "2026-06-03"),
                ("Y3", "T1", "2026-06-03"),
            ),
            *(("Y4", None, "2026-06-03"), ("Y5", None, "2026-06-03")),
        ),
    )
    duplicates = collect_by_key(
        run_job("reentered_records"),
        "record_id",
        "original_record_id",
        "group_size",
        "amount",
    )
    assert duplicates == {
        "C3": ("C2", 2, 7),
        "Y1": ("Y2", 3, 1000),
        "Y3": ("Y2", 3, 1000),
    }


def test_each_invoice_gets_first_applicable_match_status(jobs_over):
    costs = dict(
        matched=700,
        amount_differs=5,
        property_differs=5,
        not_invoiced=700,
        rejected_order=-1,
        cheap="699.99",
    )
    invoices = rows(
        "work_order_id property_id debit_amount credit_amount",
        *(
            ("matched", "P1", 800, 0),
            ("matched", "P1", 0, "99.99"),
            ("amount_differs", "P1", "5.02", 0),
        ),
        *(("property_differs", "P1", 9, 0), ("property_differs", None, 9, 0)),
        *(("rejected_order", "P1", 1, 0), ("unknown_order", "P1", 1, 0)),
    )
    voided_invoice = {"work_order_id": "cheap", "journal_id": "JR-VOID-1"}
    run_job = jobs_over(
        **MASTER_DATA,
        work_orders=rows("work_order_id labor_cost", *costs.items()),
        gl_entries=[
            line | {"account_code": " exp_repairs"}
            for line in [*invoices, voided_invoice]
        ],
    )
    statuses = collect_by_key(
        run_job("repair_invoice_matching"), "work_order_id", "match_status"
    )
    assert statuses == {
        status: status for status in costs.keys() - {"cheap"} | {"unknown_order"}
    }


def test_owing_since_is_date_balance_last_turned_positive(jobs_over, tmp_path):
    run_job = jobs_over(
        **LEASE_ROWS,
        charges=rows(
            "charge_id due_date charge_type amount",
            *(
                ("C1", "2026-04-01", "rent", 100),
                ("C2", "2026-05-01", "rent", 100),
                ("C3", "2026-06-01", None, 100),
            ),
            ("A4", "2026-06-01", "writeoff", -30),
        ),
        payments=rows(
            "payment_id payment_date amount",
            ("A1", "2026-04-01", 120),
            ("A2", "2026-06-01", 100),
        ),
    )
    run_job("tenant_account_statements", target_dir=str(tmp_path))
    statements_df = run_job("tenant_account_statements", target_dir=str(tmp_path))
    assert listed(
        statements_df, "line_number", "record_id", "running_balance", "owing_since"
    ) == [
        (1, "C1", 100, "2026-04-01"),
        (2, "A1", -20, None),
        (3, "C2", 80, "2026-05-01"),
        (4, "C3", 180, "2026-05-01"),
        (5, "A4", 150, "2026-05-01"),
        (6, "A2", 50, "2026-05-01"),
    ]


def test_backtest_matches_point_in_time_forecasts(spark, messy_dir):
    backtest = occupancy_scenario_backtest(spark, messy_dir).collect()
    occupancy = month_end_occupancy(spark, messy_dir).collect()
    actual_pct = {
        row[:2]: 100 * row.occupied_units / row.active_rentable_units
        for row in occupancy
    }
    columns = [
        "property_id",
        "forecast_month_end",
        "committed_occupancy_pct",
        "base_scenario_occupancy_pct",
    ]
    for as_of in (date(2024, 2, 29), date(2025, 10, 31)):
        forecast = collect_sorted_rows(
            occupancy_scenario(spark, messy_dir, as_of), *columns
        )
        expected = [
            (*row, actual_pct[row[:2]]) for row in forecast if row[:2] in actual_pct
        ]
        assert expected
        assert_same_rows(
            [(*row[1:3], *row[4:7]) for row in backtest if row.as_of_date == as_of],
            expected,
        )

    assert len({row.as_of_date for row in backtest}) == 35
    for horizon in range(1, 13):
        horizon_rows = [row for row in backtest if row.horizon_months == horizon]
        maes = tuple(
            fmean(abs(row[name] - row.actual_occupancy_pct) for row in horizon_rows)
            for name in columns[2:]
        )
        assert all(row[-2:] == pytest.approx(maes) for row in horizon_rows)
