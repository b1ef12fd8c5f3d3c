"""Tests for the leasing jobs on a small portfolio, using hand-calculated expected values."""

from datetime import date

import pytest

from rentroll import Selection
from tests.comparison import collect_by_key, listed
from tests.extracts import rows


@pytest.fixture(scope="module")
def run(jobs_over):
    return jobs_over(
        rental_properties=rows(
            "property_id property_name", ("P1", "Twin"), ("P2", "Twin")
        ),
        rental_units=rows(
            "unit_id property_id",
            ("U1", "P1"),
            ("U2", "P1"),
            ("U3", "P1"),
            ("U4", "P2"),
        ),
        tenants=rows("tenant_id", ("T1",), ("T2",)),
        leases=rows(
            "lease_id property_id unit_id tenant_id lease_start_date lease_end_date "
            "monthly_rent outcome renewal_of_lease_id",
            ("A1", "P1", "U1", "T1", "2024-07-01", "2025-06-30", 1000, "renewed", None),
            ("A2", "P1", "U1", "T1", "2025-07-01", "2026-07-31", 1100, "pending", "A1"),
            ("A3", "P1", "U1", "T1", "2026-08-01", "2027-07-31", 1200, "pending", "A2"),
            (
                "B1",
                "P1",
                "U2",
                "T1",
                "2025-01-01",
                "2025-12-31",
                800,
                "turned_over",
                None,
            ),
            ("B2", "P1", "U2", "T2", "2026-02-01", "2026-09-30", 900, "pending", "B1"),
            (
                "C1",
                "P1",
                "U3",
                "T2",
                "2026-06-30",
                "2026-10-01",
                700,
                "pending",
                "unknown",
            ),
            ("D1", "P2", "U4", "T2", "2025-01-01", "2025-09-30", 500, "renewed", None),
            ("D2", "P2", "U4", "T2", "2025-09-30", "2026-09-30", 450, "pending", "D1"),
        ),
        charges=rows(
            "charge_id lease_id due_date amount",
            ("day-0", "A2", "2026-06-30", 100),
            ("day-30", "A2", "2026-05-31", 200),
            ("day-31-less", "A2", "2026-05-30", 300),
            ("day-31-more", "A2", "2026-05-30", 400),
            ("day-91", "A2", "2026-03-31", 500),
        ),
    )


def test_month_end_occupancy_includes_lease_start_and_end_dates(run):
    occupancy_by_month = collect_by_key(
        run("month_end_occupancy").filter("property_id = 'P1'"),
        "month_end_date",
        "physical_occupancy_pct",
    )
    assert len(occupancy_by_month) == 36
    assert [
        occupancy_by_month[month_end]
        for month_end in ("2024-06-30", "2025-12-31", "2026-01-31", "2026-06-30")
    ] == [0, 66.67, 33.33, 100]


def test_leasing_summary_supports_mid_month_as_of_date(run):
    assert listed(run("leasing_summary")) == [(100, 2050, 1500, 4)]
    assert listed(run("leasing_summary", selection=Selection(date(2026, 6, 15)))) == [
        (75, 1350, 1400, 3)
    ]


def test_each_worklist_has_its_own_sort_order(run):
    worklists = {}
    for list_name, _, item_id in listed(
        run("leasing_worklists"), "list_name", "list_position", "item_id"
    ):
        worklists.setdefault(list_name, []).append(item_id)
    assert worklists == {
        "actions": [
            "delinquency:T1:A2",
            "expiration:B2",
            "expiration:C1",
            "expiration:D2",
        ],
        "expirations": ["D2", "B2", "C1", "A2"],
        "delinquency": ["day-91", "day-31-more", "day-31-less", "day-30", "day-0"],
    }


def test_occupancy_outlook_has_two_scenarios_per_property_including_zeros(run):
    october_df = run("occupancy_outlook_long").filter(
        "forecast_month_end = '2026-10-31'"
    )
    # P1 has a 50% renewal rate and its only vacancy lasted 31 days; C1 ends 30 days before the forecast date.
    assert listed(october_df, "property_id", "scenario", "occupancy_pct") == [
        (
            "P1",
            "base_scenario_occupancy_pct",
            pytest.approx(100 * (1 + 1 + 0.5 + 0.5 * 30 / 31) / 3),
        ),
        ("P1", "committed_occupancy_pct", pytest.approx(100 / 3)),
        ("P2", "base_scenario_occupancy_pct", 100),
        ("P2", "committed_occupancy_pct", 0),
    ]


def test_expiration_ladder_includes_mitigated_rent(run):
    assert listed(run("expiration_ladder")) == [
        ("2026-07-01", "signed_renewal", 1, 1100),
        ("2026-09-01", "unmitigated", 2, 1350),
        ("2026-10-01", "unmitigated", 1, 700),
    ]


def test_expiration_cluster_end_date_and_size_threshold_are_inclusive(run):
    assert listed(run("expiration_clusters")) == [
        ("P1", "Twin", 1, 900, False),
        ("P2", "Twin", 1, 450, False),
    ]
    extended_window_df = run(
        "expiration_clusters", until=date(2026, 10, 1), cluster_size=2
    )
    assert listed(extended_window_df) == [
        ("P1", "Twin", 2, 1600, True),
        ("P2", "Twin", 1, 450, False),
    ]


def test_retention_separates_same_name_properties_and_ranks_null_vacancy_last(run):
    assert listed(run("retention_summary")) == [
        ("P1", "Twin", 2, 1, 1, 50, 1, 31, 31, 1),
        ("P2", "Twin", 1, 1, 0, 100, 0, None, None, 2),
    ]


def test_aging_summary_uses_inclusive_upper_bounds_and_omits_empty_buckets(run):
    assert listed(run("aging_summary")) == [
        ("1-30", 200, 1),
        ("31-60", 700, 2),
        ("90+", 500, 1),
        ("current", 100, 1),
    ]


def test_tenancy_chain_links_only_leases_with_same_tenant(run):
    assert listed(run("tenancy_chains").drop("tenant_id", "tenancy_start_date")) == [
        *[
            ("A1", "A1", 0, 365, 0),
            ("A2", "A1", 1, 761, 100),
            ("A3", "A1", 2, 1126, 200),
        ],
        *[("B1", "B1", 0, 365, 0), ("B2", "B2", 0, 242, 0), ("C1", "C1", 0, 94, 0)],
        *[("D1", "D1", 0, 273, 0), ("D2", "D1", 1, 638, -50)],
    ]
