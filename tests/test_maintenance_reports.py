"""Test the maintenance jobs on a small portfolio against manually calculated results."""

from datetime import date

import pytest

from rentroll import Selection
from rentroll.maintenance.service_levels import (
    ESCALATE_ACTION,
    MONITOR_ACTION,
    REVIEW_RESPONSE_ACTION,
)
from tests.comparison import collect_by_key, listed
from tests.extracts import MASTER_DATA, rows

MAY, JUNE = "2026-05-01", "2026-06-01"


def with_status_events(orders: list[dict]) -> dict[str, list[dict]]:
    """Return work orders and a status history with one event per order: closed if `closed_at` is set, else open."""
    orders = [
        order | {"status": "closed" if order["closed_at"] else "open"}
        for order in orders
    ]
    events = [
        order | {"event_at": order["closed_at"] or order["opened_at"]}
        for order in orders
    ]
    return {"work_orders": orders, "work_order_status_history": events}


@pytest.fixture(scope="module")
def run(jobs_over):
    orders = rows(
        "work_order_id property_id unit_id opened_at first_response_at closed_at priority category labor_cost",
        (
            "A",
            "P1",
            "U1",
            "2026-05-01 08:00",
            "2026-05-01 10:00",
            "2026-05-02 08:00",
            "normal",
            "HVAC",
            100,
        ),
        (
            "B",
            "P1",
            "U1",
            "2026-06-01 08:00",
            "2026-06-02 08:00",
            "2026-06-05 08:00",
            "normal",
            "HVAC",
            200,
        ),
        ("C", "P1", "U1", "2026-06-29 00:00", None, None, "high", "HVAC", 300),
        (
            "D",
            "P1",
            "U1",
            "2026-06-28 12:00",
            "2026-06-30 00:00",
            None,
            "normal",
            "HVAC",
            50,
        ),
        (
            "E",
            "P1",
            "U2",
            "2026-06-15 08:00",
            None,
            "2026-06-15 20:00",
            "low",
            None,
            30,
        ),
        # F opens exactly 90 days after G was closed. H opens after the cutoff.
        ("F", "P2", "U3", "2026-06-30 23:00", None, None, "normal", "Plumbing", 290),
        (
            "G",
            "P2",
            "U3",
            "2026-04-01 00:00",
            None,
            "2026-04-01 23:00",
            "normal",
            "Plumbing",
            10,
        ),
        ("H", "P2", "U3", "2026-07-02 00:00", None, None, "normal", "Electrical", 5),
    )
    orders[4]["maintenance_type"] = "preventive"
    return jobs_over(
        rental_properties=rows(
            "property_id active_from", ("P1", MAY), ("P2", "2026-06-30"), ("P3", MAY)
        ),
        rental_units=rows(
            "unit_id property_id", ("U1", "P1"), ("U2", "P1"), ("U3", "P2")
        ),
        service_vendors=MASTER_DATA["service_vendors"],
        **with_status_events(orders),
    )


def test_monthly_counts_are_zero_filled_and_ratios_are_null_for_zero_denominator(run):
    count_columns = (
        "active_rentable_units",
        "work_order_count",
        "high_priority_count",
        "preventive_count",
    )
    avg_columns = ("average_response_hours", "average_resolution_hours")
    ratio_columns = ("response_sla_compliance_pct", "cost_per_active_unit")
    assert listed(
        run("maintenance_monthly"),
        "property_id",
        "month_start_date",
        *count_columns,
        *avg_columns,
        *ratio_columns,
    ) == [
        ("P1", MAY, 2, 1, 0, 0, 2, 24, 100, 50),
        ("P1", JUNE, 2, 4, 1, 1, 30, 54, 25, 290),
        ("P2", JUNE, 1, 1, 0, 0, None, None, None, 290),
        ("P3", MAY, 0, 0, 0, 0, None, None, None, None),
        ("P3", JUNE, 0, 0, 0, 0, None, None, None, None),
    ]


def test_category_monthly_includes_all_categories_and_first_month_change_is_null(run):
    june_df = run("category_monthly").filter(
        f"month_start_date = '{JUNE}' AND property_id != 'P3'"
    )
    assert listed(june_df.drop("month_start_date")) == [
        ("P1", "electrical", 0, 0, None, 0, 0, 0),
        ("P1", "hvac", 3, 550, 96, 150, 2, 450),
        ("P1", "plumbing", 0, 0, None, 0, 0, 0),
        ("P2", "electrical", 0, 0, None, 0, None, None),
        ("P2", "hvac", 0, 0, None, 0, None, None),
        ("P2", "plumbing", 1, 290, None, 100, None, None),
    ]


def test_category_movers_include_categories_from_other_months_and_exclude_new_properties_from_change(
    run,
):
    assert listed(run("category_movers")) == [
        ("electrical", JUNE, 0, 0, 0, 2),
        ("hvac", JUNE, 3, 2, 550, 1),
        ("plumbing", JUNE, 1, 0, 290, 3),
    ]


def test_action_queue_sorts_by_priority_then_age(run):
    queue = listed(
        run("maintenance_action_queue"),
        "queue_position",
        "work_order_id",
        "recommended_action",
    )
    assert queue == [
        (1, "C", ESCALATE_ACTION),
        (2, "D", REVIEW_RESPONSE_ACTION),
        (3, "F", MONITOR_ACTION),
        (4, "H", MONITOR_ACTION),
    ]


def test_milestone_event_sequence_has_no_gaps(run):
    events_df = run("milestones_to_events").filter("work_order_id IN ('B', 'C', 'E')")
    assert listed(events_df, "work_order_id", "event_sequence", "status") == [
        *[("B", 1, "opened"), ("B", 2, "in_progress"), ("B", 3, "closed")],
        *[("C", 1, "opened"), ("E", 1, "opened"), ("E", 2, "closed")],
    ]


def test_operations_summary_counts_open_orders_for_selected_month(run):
    assert listed(run("operations_summary")) == [
        (JUNE, 5, pytest.approx(500 / 3), pytest.approx(100 / 3), 80, 290, 4)
    ]
    assert listed(
        run("operations_summary", selection=Selection(date(2026, 5, 20)))
    ) == [(MAY, 1, 50, 100, 100, 50, 0)]


def test_workload_trend_uses_ratio_of_sums(run):
    assert listed(run("workload_trend")) == [
        (MAY, 1, 1, 2, 50, 100),
        (JUNE, 5, 4, 3, pytest.approx(500 / 3), 80),
    ]


def test_rankings_break_ties_by_id_and_sort_nulls_after_zeros(run):
    ranks = collect_by_key(
        run("maintenance_rankings"),
        "property_id",
        "service_rank",
        "cost_per_unit_rank",
        "cost_change_rank",
    )
    assert ranks == {"P1": (1, 1, 1), "P2": (2, 2, 3), "P3": (3, 3, 2)}


def test_hotspots_count_recurrences_and_distinct_units(run):
    hotspots = listed(run("recurrence_hotspots").drop("property_name"))
    assert hotspots == [("P1", "hvac", 3, 1, 550, 1), ("P2", "plumbing", 1, 1, 290, 2)]


def test_branching_repair_chain_counts_each_order_once(run):
    assert listed(run("repeat_repair_chains").drop("unit_id", "category")) == [
        *[
            ("A", "A", 0, 4, 650),
            ("B", "A", 1, 4, 650),
            ("C", "A", 2, 4, 650),
            ("D", "A", 2, 4, 650),
        ],
        *[("F", "G", 1, 2, 300), ("G", "G", 0, 2, 300)],
    ]


def test_comparable_vendors_rank_by_cost_then_resolution_time(jobs_over):
    vendors = [
        ("fast", 20, 100, 1),
        ("slow", 20, 100, 21),
        ("dear", 20, 130, 11),
        ("too-few", 19, 999, 23),
    ]
    orders = rows(
        "work_order_id vendor_id labor_cost opened_at closed_at",
        *(
            (f"{vendor_id}{i}", vendor_id, cost, JUNE, f"{JUNE} {hours:02}:00")
            for vendor_id, order_count, cost, hours in vendors
            for i in range(order_count)
        ),
    )
    master_data = MASTER_DATA | {
        "service_vendors": [{"vendor_id": vendor_id} for vendor_id, *_ in vendors]
    }
    outliers_df = jobs_over(**master_data, **with_status_events(orders))(
        "vendor_outliers"
    )
    ranked = listed(
        outliers_df,
        "outlier_rank",
        "vendor_id",
        "cost_per_order_delta",
        "resolution_hours_delta",
    )
    assert ranked == [(1, "dear", 20, 0), (2, "slow", -10, 10), (3, "fast", -10, -10)]
