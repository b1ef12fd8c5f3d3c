"""Example-based tests for the leasing reports."""

from datetime import date, timedelta

import pytest

from rentroll.leasing import queries
from tests.comparison import collect_by_key
from tests.extracts import MASTER_DATA, write_extract_file, rows, write_extracts

AS_OF = date(2026, 6, 30)


def test_occupancy_uses_move_dates_and_counts_overlapping_day_once(portfolio_of):
    portfolio = portfolio_of(
        rental_properties=[{"property_id": "P1", "active_from": "2026-06-24"}],
        rental_units=rows(
            "unit_id active_to is_rentable",
            ("U1", None, True),
            ("U2", "2026-06-26", True),
            ("U3", None, None),
        ),
        leases=rows(
            "lease_start_date lease_end_date move_in_date move_out_date",
            ("2026-06-01", "2026-06-27", "2026-06-25", None),
            ("2026-06-27", "2026-12-31", None, "2026-06-29"),
        ),
    )
    assert collect_by_key(
        portfolio.daily_occupancy,
        "occupancy_date",
        "active_rentable_units",
        "occupied_units",
    ) == {
        "2026-06-24": (2, 0),
        "2026-06-25": (2, 1),
        "2026-06-26": (2, 1),
        "2026-06-27": (1, 1),
        "2026-06-28": (1, 1),
        "2026-06-29": (1, 1),
        "2026-06-30": (1, 0),
    }


def test_property_without_history_uses_default_forecast_assumptions(portfolio_of):
    portfolio = portfolio_of(**MASTER_DATA, leases=[{"lease_end_date": "2026-07-16"}])
    forecast = collect_by_key(
        portfolio.occupancy_scenario,
        "forecast_month_end",
        "expected_occupied_from_unresolved",
    )
    assert (forecast["2026-07-31"], forecast["2026-08-31"], len(forecast)) == (
        0.875,
        1,
        12,
    )


def test_successor_leases_determine_renewal_vacancy_and_mitigation_status(portfolio_of):
    portfolio = portfolio_of(
        **MASTER_DATA,
        leases=rows(
            "lease_id renewal_of_lease_id tenant_id lease_start_date lease_end_date outcome monthly_rent",
            ("A", None, "T1", "2024-01-01", "2024-06-30", "renewed", 1000),
            ("B", "A", "T1", "2024-07-01", "2024-12-31", "turned_over", 1050),
            ("C", "B", "T2", "2025-01-01", "2025-06-30", "renewed", 1100),
            ("D", "C", "T3", "2025-07-01", "2025-12-31", "turned_over", 1100),
            ("E", "E", "T1", "2026-01-11", "2026-12-31", "pending", 1200),
        ),
    )
    assert collect_by_key(
        portfolio.renewal_turnover, "lease_id", "is_renewal", "is_turnover"
    ) == {
        "A": (True, False),
        "B": (False, True),
        "C": (False, False),
        "D": (False, False),
    }
    assert collect_by_key(
        portfolio.vacancy_episodes, "vacancy_episode_id", "vacancy_days"
    ) == {"B:C": 0, "D:E": 10}
    assert collect_by_key(
        portfolio.expiration_exposure, "lease_id", "mitigation_status"
    ) == {"E": "signed_renewal"}


def test_aging_buckets_and_action_queue(portfolio_of):
    buckets = {
        0: "current",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        60: "31-60",
        61: "61-90",
        90: "61-90",
        91: "90+",
    }
    portfolio = portfolio_of(
        **MASTER_DATA,
        leases=[
            {
                "lease_id": "L1",
                "monthly_rent": 2000,
                "lease_end_date": AS_OF + timedelta(100),
            }
        ],
        charges=[
            {"due_date": AS_OF - timedelta(days), "amount": 154.25}
            for days in [-1, *buckets]
        ],
    )
    assert (
        collect_by_key(portfolio.delinquency_aging, "days_past_due", "aging_bucket")
        == buckets
    )
    assert collect_by_key(
        portfolio.leasing_action_queue,
        "action_id",
        "priority_score",
        "priority_tier",
        "evidence",
    ) == {
        "expiration:L1": (
            3325,
            "medium",
            "Unmitigated 2026-10-08 expiration; contractual monthly rent $2,000.00",
        ),
        "delinquency:T1:L1": (
            2144,
            "high",
            "Outstanding rent $1,234.00; oldest item 91 days past due; buckets 1-30, 31-60, 61-90, 90+, current",
        ),
    }


def test_month_end_backfill_overwrites_only_requested_date(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path / "extracts",
        **MASTER_DATA,
        leases=[{"lease_id": "L1"}],
        charges=[{"charge_id": "C1", "due_date": "2026-04-30"}],
        payments=[{"payment_id": "Y1"}],
    )
    target_dir = str(tmp_path / "warehouse")
    queries.aging_history_backfill(spark, source_dir, target_dir)
    late_allocations = rows(
        "payment_id charge_id allocated_amount allocation_date",
        ("Y1", "C1", 400, "2026-05-31"),
    )
    write_extract_file(source_dir, "payment_allocations", late_allocations)
    history_df = queries.aging_history_backfill(
        spark, source_dir, target_dir, month_ends=[date(2026, 5, 31)]
    )
    assert collect_by_key(
        history_df, "as_of_date", "aging_bucket", "outstanding_balance"
    ) == {
        "2026-04-30": ("current", 1000),
        "2026-05-31": ("31-60", 600),
        "2026-06-30": ("61-90", 1000),
    }
    with pytest.raises(ValueError, match="month ends"):
        queries.aging_history_backfill(
            spark, source_dir, target_dir, month_ends=[date(2026, 5, 30)]
        )
