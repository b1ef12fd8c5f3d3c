"""Test the trial balance, rent roll, mart freshness and ownership audit against manually calculated results."""

from datetime import date

import pytest

from rentroll.leasing.queries import daily_occupancy, unit_rent_roll
from tests.comparison import collect_by_key, listed
from tests.extracts import MASTER_DATA, rows


def test_trial_balance_carries_balances_forward_through_months_without_postings(
    jobs_over,
):
    run = jobs_over(
        gl_entries=rows(
            "property_id account_code account_name posting_date debit_amount credit_amount",
            ("P1", "CASH", "Cash", "2023-06-30", 100, 0),
            ("P1", " cash", "Bank", "2026-05-01", 7, 2),
            ("P1", "CASH", "Cash", "2026-05-31", 1, 0),
            ("P1", "CASH", "Cash", "2026-07-01", 999, 0),
            ("P1", None, None, "2026-06-30", 0, "105.99"),
            (None, "CASH", "Cash", "2026-06-01", 0, "0.02"),
        )
    )
    balances = {row[:3]: row[3:] for row in listed(run("monthly_trial_balance"))}
    assert len(balances) == 36 + 1 + 1
    assert balances["P1", "CASH", "2023-07-01"] == (0, 100, 0, 0, 100, 100, False)
    assert balances["P1", "CASH", "2026-04-01"] == (0, 100, 0, 0, 100, 100, False)
    assert balances["P1", "CASH", "2026-05-01"] == (2, 100, 8, 2, 106, 106, False)
    assert balances["P1", "CASH", "2026-06-01"] == (0, 106, 0, 0, 106, 0.01, True)
    assert balances["P1", None, "2026-06-01"] == (1, 0, 0, 105.99, -105.99, 0.01, True)
    assert balances[None, "CASH", "2026-06-01"] == (1, 0, 0, 0.02, -0.02, -0.02, False)


def test_rent_roll(jobs_over):
    units = rows("unit_id", ("U1",), ("left",), ("new",))
    excluded_units = [
        {"is_rentable": None},
        {"active_to": "2026-06-29"},
        {"property_id": "sold"},
    ]
    run = jobs_over(
        rental_properties=rows(
            "property_id active_to", ("P1", "2026-06-30"), ("sold", "2026-06-29")
        ),
        rental_units=units + excluded_units,
        tenants=MASTER_DATA["tenants"],
        leases=rows(
            "lease_id unit_id lease_start_date lease_end_date move_in_date move_out_date signed_date monthly_rent",
            (
                "outgoing",
                "U1",
                "2025-07-01",
                "2026-06-30",
                None,
                None,
                "2025-06-01",
                1050,
            ),
            (
                "incoming",
                "U1",
                "2026-06-30",
                "2027-06-29",
                None,
                None,
                "2026-06-01",
                1100,
            ),
            (
                "L1",
                "left",
                "2021-07-01",
                "2022-12-31",
                None,
                "2022-06-30",
                "2021-06-01",
                900,
            ),
            (
                "no-show",
                "left",
                "2026-01-01",
                "2026-01-31",
                "2026-02-01",
                None,
                "2025-12-01",
                900,
            ),
            (
                "unsigned",
                "left",
                "2026-07-02",
                "2026-07-31",
                None,
                None,
                "2026-07-01",
                900,
            ),
            (
                "signed",
                "left",
                "2026-08-01",
                "2026-12-31",
                None,
                None,
                "2026-06-30",
                900,
            ),
            (
                "awaited",
                "new",
                "2026-06-01",
                "2026-12-31",
                "2026-07-01",
                None,
                "2026-05-01",
                900,
            ),
        ),
        charges=rows(
            "unit_id charge_type amount",
            ("left", "rent", 900),
            ("left", "rent", 50),
            ("left", "fee", 5),
        ),
    )
    columns = (
        "is_occupied",
        "lease_id",
        "loss_to_lease",
        "days_vacant",
        "next_lease_start_date",
        "delinquent_balance",
    )
    assert collect_by_key(run("unit_rent_roll"), "unit_id", *columns) == {
        "U1": (True, "outgoing", -50, None, None, 0),
        "left": (False, None, None, 1461, "2026-08-01", 950),
        "new": (False, None, None, None, None, 0),
    }


@pytest.mark.parametrize("day", [date(2026, 6, 30), date(2025, 11, 17)])
def test_rent_roll_reconciles_with_daily_occupancy(spark, messy_dir, day):
    rent_roll_df = unit_rent_roll(spark, messy_dir, day).selectExpr(
        "property_id", "1 AS units", "int(is_occupied) AS let"
    )
    occupancy_df = daily_occupancy(spark, messy_dir).filter(f"occupancy_date = '{day}'")
    expected = listed(
        occupancy_df, "property_id", "active_rentable_units", "occupied_units"
    )
    assert (
        expected
        and listed(rent_roll_df.groupBy("property_id").sum("units", "let")) == expected
    )


def test_mart_freshness_uses_only_contributing_source_rows(jobs_over):
    cutoff_ts = "2026-06-30 23:59:59"
    late_ts = "2026-07-01 00:00:00"
    excluded_ts = "2026-07-08 00:00:00"
    run = jobs_over(
        rental_properties=rows("property_id", ("P1",), ("P2",), ("P3",)),
        gl_entries=rows(
            "posting_date account_type account_code source_loaded_at",
            ("2026-05-31", "revenue", "REV", cutoff_ts),
            ("2026-06-01", "revenue", "REV", late_ts),
            ("2026-06-01", "expense", None, "2026-06-02"),
            ("2026-06-30", "expense", None, cutoff_ts),
            ("2026-06-30", "asset", "CASH", excluded_ts),
        ),
        budgets=rows(
            "property_id account_type account_code source_loaded_at",
            ("P1", "expense", None, excluded_ts),
            ("P2", "expense", "TAX", excluded_ts),
            ("P3", "revenue", "REV", excluded_ts),
        ),
        leases=[{"lease_id": "L1", "source_loaded_at": excluded_ts}],
        charges=rows(
            "charge_type lease_id source_loaded_at",
            ("rent", "L1", late_ts),
            ("writeoff", "L1", excluded_ts),
            ("rent", "L9", excluded_ts),
        ),
    )
    june_freshness = {"P1": (late_ts, True), "P2": (None, False), "P3": (None, False)}
    marts = (
        "property_financials",
        "portfolio_contribution",
        "peer_performance",
        "financial_review_queue",
    )
    expected = [
        *(
            (mart, property_id, "2026-06-01", None, None, *freshness)
            for mart in marts
            for property_id, freshness in june_freshness.items()
        ),
        *(
            (mart, "P1", "2026-05-01", None, None, cutoff_ts, False)
            for mart in marts[:2]
        ),
        ("expense_drivers", "P1", "2026-06-01", None, "Rent", cutoff_ts, False),
        ("expense_drivers", "P2", "2026-06-01", "TAX", "Rent", None, False),
        ("monthly_collections", "P1", "2026-06-01", None, None, late_ts, True),
    ]
    assert listed(run("financial_mart_freshness")) == sorted(expected)


def test_reports_activity_outside_ownership_period(jobs_over):
    run = jobs_over(
        rental_properties=rows(
            "property_id active_from active_to",
            ("P1", "2026-02-01", "2026-05-31"),
            ("bad", "2026-02-01", "2026-01-01"),
        ),
        gl_entries=rows(
            "gl_entry_id journal_id property_id posting_date credit_amount",
            ("early", "J1", "P1", "2026-01-31", 5),
            ("first-day", "J1", "P1", "2026-02-01", 5),
            ("void", "JR-VOID-1", "P1", "2026-01-31", 5),
            ("rejected-property", "J1", "bad", "2026-01-31", 5),
            ("unknown-property", "J1", "P9", "2026-01-31", 5),
        ),
        leases=[{"lease_id": "L1"}],
        charges=rows(
            "charge_id lease_id charge_date",
            ("copied", "L1", "2026-06-03"),
            ("copied", "L1", "2026-06-03"),
            ("due-later", "L1", "2026-05-31"),
            ("no-lease", None, "2026-06-03"),
        ),
        payments=rows(
            "payment_id payment_date status", ("bounced", "2026-07-01", "reversed")
        ),
        service_vendors=MASTER_DATA["service_vendors"],
        work_orders=rows(
            "work_order_id opened_at",
            ("last-second", "2026-05-31 23:59:59"),
            ("midnight", "2026-06-01"),
        ),
    )
    assert listed(run("inactive_property_activity")) == [
        (
            "charge_facts",
            "copied",
            "P1",
            None,
            "2026-06-03",
            1000,
            "after_ownership",
            3,
        ),
        ("gl_facts", "early", "P1", "J1", "2026-01-31", -5, "before_ownership", 1),
        (
            "payment_facts",
            "bounced",
            "P1",
            None,
            "2026-07-01",
            1000,
            "after_ownership",
            31,
        ),
        (
            "work_order_facts",
            "midnight",
            "P1",
            None,
            "2026-06-01",
            100,
            "after_ownership",
            1,
        ),
    ]
    assert jobs_over(**MASTER_DATA, gl_entries=[{}], payments=[{}])(
        "inactive_property_activity"
    ).isEmpty()
