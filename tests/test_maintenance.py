"""Example-based tests for the maintenance reports."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from rentroll import Portfolio, plain_sql
from rentroll.maintenance import queries
from rentroll.maintenance.service_levels import ServiceLevel
from tests.comparison import collect_by_key, run_sql
from tests.extracts import MASTER_DATA, rows


@pytest.fixture(scope="module")
def replayed(portfolio_of):
    return portfolio_of(
        **MASTER_DATA,
        work_orders=rows(
            "work_order_id opened_at status",
            ("on-target", "2026-03-06 02:30:00.9", "open"),
            ("reclosed", "2026-04-25 08:00", "closed"),
            ("reopened", "2026-04-01 08:00", "closed"),
            ("not-due", "2026-06-27 23:59:59", "open"),
        ),
        work_order_status_history=rows(
            "work_order_id event_sequence status event_at",
            ("on-target", 1, "closed", "2026-03-09 02:30:00.1"),
            ("reclosed", 1, "closed", "2026-04-26 08:00"),
            ("reclosed", 2, "reopened", "2026-04-30 23:59:59"),
            ("reclosed", 3, "closed", "2026-05-06 16:00"),
            ("reopened", 1, "closed", "2026-04-02 08:00"),
            ("reopened", 3, "reopened", "2026-05-10 08:00"),
            ("reopened", 2, "closed", "2026-06-10 08:00"),
            ("reopened", 4, "closed", "2026-07-01 00:00"),
        ),
    )


def test_events_are_replayed_in_sequence_order_up_to_cutoff(replayed):
    columns = (
        "latest_status",
        "reopen_count",
        "resolution_hours",
        "resolution_sla_met",
    )
    assert collect_by_key(
        replayed.work_order_performance, "work_order_id", *columns
    ) == {
        "on-target": ("closed", 0, 72, True),
        "reclosed": ("closed", 1, 272, False),
        "reopened": ("reopened", 1, None, False),
        "not-due": ("open", 0, None, None),
    }


def test_reopened_orders_return_to_backlog(replayed):
    backlog = collect_by_key(
        replayed.backlog_monthly.filter("backlog_count > 0"),
        "month_start_date",
        "oldest_backlog_age_days",
    )
    assert {month: int(age) for month, age in backlog.items()} == {
        "2026-04-01": 5,
        "2026-05-01": 60,
        "2026-06-01": 90,
    }


def test_work_orders_use_sla_policy_effective_on_open_date(spark, replayed):
    policy_versions = [
        ServiceLevel("old", "normal", 1, 71, date(2026, 1, 1), date(2026, 4, 1)),
        ServiceLevel("new", "normal", 1, 300, date(2026, 4, 25)),
    ]
    portfolio = Portfolio(spark, replayed.raw, policy=policy_versions)
    performance_df = portfolio.work_order_performance
    assert collect_by_key(
        performance_df, "work_order_id", "resolution_target_hours", "resolution_sla_met"
    ) == {
        "on-target": (71, False),
        "reopened": (71, False),
        "reclosed": (300, True),
        "not-due": (300, None),
    }


def test_cost_bridge(portfolio_of):
    orders = rows(
        "opened_at priority labor_cost",
        *[("2026-04-10", "normal", 100)] * 3,
        ("2026-04-10", "high", 300),
        *[("2026-05-10", "normal", 110), ("2026-05-10", "high", 300)] * 3,
    )
    bridge_df = portfolio_of(**MASTER_DATA, work_orders=orders).cost_bridge
    bridge_by_month = collect_by_key(
        bridge_df, "month_start_date", *bridge_df.columns[4:]
    )
    assert bridge_by_month["2023-07-01"] == (
        None,
        None,
        None,
        None,
        None,
        "no_prior_period",
    )
    assert bridge_by_month["2026-04-01"] == (600, None, None, None, 600, "volume")
    assert bridge_by_month["2026-05-01"] == (630, 300, 300, 30, 0, "volume")
    assert bridge_by_month["2026-06-01"] == (-1230, -1230, 0, None, 0, "volume")


def test_recurring_issue_must_open_within_ninety_days_after_prior_close(portfolio_of):
    portfolio = portfolio_of(
        **MASTER_DATA,
        work_orders=rows(
            "work_order_id opened_at maintenance_type",
            ("W1", "2026-01-01 08:00", "reactive"),
            ("simultaneous", "2026-01-02 08:00", "reactive"),
            ("planned", "2026-01-03 08:00", "preventive"),
            ("ninety-days", "2026-04-02 08:00", "reactive"),
            ("a-second-more", "2026-04-02 08:00:01", "reactive"),
        ),
        work_order_status_history=[
            {"status": "closed", "event_at": "2026-01-02 08:00"}
        ],
    )
    assert collect_by_key(
        portfolio.recurring_issues,
        "work_order_id",
        "prior_work_order_id",
        "days_since_prior_close",
    ) == {"ninety-days": ("W1", 90)}


def test_vendor_comparison_requires_minimum_sample_size_and_peer_count(portfolio_of):
    vendor_profiles = {
        "dear": ("HVAC", 20, 400),
        "cheap": ("HVAC", 40, 100),
        "few": ("HVAC", 19, 900),
        "alone": ("Plumbing", 20, 1),
    }
    orders = [
        {
            "work_order_id": f"{vendor}-{n}",
            "vendor_id": vendor,
            "category": category,
            "labor_cost": cost,
        }
        for vendor, (category, count, cost) in vendor_profiles.items()
        for n in range(count)
    ]
    portfolio = portfolio_of(
        **MASTER_DATA
        | {"service_vendors": [{"vendor_id": vendor} for vendor in vendor_profiles]},
        work_orders=orders,
        work_order_status_history=[
            {"work_order_id": order["work_order_id"], "status": "closed"}
            for order in orders
        ],
    )
    assert collect_by_key(
        portfolio.vendor_scorecard,
        "vendor_id",
        "comparison_status",
        "cost_per_order_delta",
    ) == {
        "dear": ("comparable", 200),
        "cheap": ("comparable", -100),
        "few": ("insufficient_vendor_sample", None),
        "alone": ("insufficient_peer_vendors", None),
    }


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, messy_dir
):
    _, groups = run_sql(
        f"SELECT category, priority, list_sort(list(resolution_hours)) "
        f"FROM ({plain_sql.build_query('work_order_performance')}) WHERE resolution_hours IS NOT NULL GROUP BY ALL",
        messy_dir,
    )
    estimates = {
        row[:2]: row
        for row in queries.resolution_time_percentiles(spark, messy_dir).collect()
    }
    assert len(estimates) == len(groups)
    for category, priority, hours in groups:
        row = estimates[category, priority]
        assert row.closed_order_count == len(hours)
        for quantile, estimate in {
            0.5: row.p50_hours,
            0.9: row.p90_hours,
            0.99: row.p99_hours,
        }.items():
            assert estimate in hours
            assert (
                bisect_left(hours, estimate)
                <= quantile * len(hours)
                <= bisect_right(hours, estimate) + 1
            )
