"""Reports filtered by date and property must match the reference SQL over the same filtered mart."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from inspect import signature

import pytest

from rentroll import Selection
from rentroll.cli import discover_jobs
from rentroll.leasing.decisions import aging_summary
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.extracts import MASTER_DATA

SELECTION = Selection(date(2026, 3, 15), ["P0", "P3", "P3", "unknown"])
SELECTION_PREDICATE = "property_id IN ('P0', 'P3')"


def portfolio_with_activity_on(dates: list[str]) -> dict[str, list[dict]]:
    """Build source rows for three equivalent properties, each with a charge, two GL entries and a work order per date."""
    properties = [
        {"property_id": f"P{n}", "unit_id": f"U{n}", "active_from": "2025-01-01"}
        for n in range(3)
    ]
    time_columns = (
        "posting_date",
        "due_date",
        "posted_at",
        "opened_at",
        "first_response_at",
        "event_at",
    )
    id_columns = ("charge_id", "gl_entry_id", "work_order_id", "source_record_id")
    activity = [
        {
            **prop,
            **dict.fromkeys(time_columns, day),
            **dict.fromkeys(id_columns, f"{n} {day}"),
        }
        | {"lease_id": f"L{n}", "status": "closed", "credit_amount": amount}
        for n, prop in enumerate(properties)
        for amount, day in enumerate(dates, 1)
    ]
    lease_terms = [
        ("L", "2026-01-01", "2026-04-30"),
        ("earlier", "2025-01-01", "2025-12-01"),
    ]
    leases = [
        prop
        | {
            "lease_id": f"{prefix}{n}",
            "lease_start_date": start,
            "lease_end_date": end,
            "outcome": "turned_over",
        }
        for n, prop in enumerate(properties)
        for prefix, start, end in lease_terms
    ]
    expenses = [
        row
        | {"gl_entry_id": f"expense {row['gl_entry_id']}", "account_type": "expense"}
        for row in activity
    ]
    return {
        **MASTER_DATA,
        **dict.fromkeys(("rental_properties", "rental_units"), properties),
        **dict.fromkeys(
            ("charges", "work_orders", "work_order_status_history"), activity
        ),
        "gl_entries": activity + expenses,
        "leases": leases,
    }


@pytest.fixture(scope="module")
def in_march_and_in_june(jobs_over):
    dates = ["2026-02-10", "2026-03-10", "2026-05-10"]
    return jobs_over(**portfolio_with_activity_on(dates[:2])), jobs_over(
        **portfolio_with_activity_on(dates)
    )


@pytest.mark.parametrize(
    "job",
    [
        name
        for name, job in discover_jobs().items()
        if "selection" in signature(job).parameters
    ],
)
def test_date_selection_matches_point_in_time_run(in_march_and_in_june, job):
    (run_march, run_june), as_of = in_march_and_in_june, date(2026, 3, 31)
    runners = [
        partial(run_june, selection=Selection(as_of)),
        partial(run_march, as_of=as_of),
        run_june,
    ]
    with ThreadPoolExecutor() as pool:
        selected_rows, historical_rows, latest_rows = pool.map(
            lambda run_job: collect_sorted_rows(run_job(job)), runners
        )
    assert selected_rows and selected_rows != latest_rows
    assert_same_rows(selected_rows, historical_rows)


def test_snapshot_mart_rejects_different_as_of_date(spark):
    with pytest.raises(ValueError, match="as of 2026-03-15"):
        aging_summary(spark.range(0), SELECTION)
