"""Example-based tests for the financial reports."""

from datetime import date

import pytest

from rentroll import plain_sql
from rentroll.clock import add_months
from rentroll.finance import queries
from tests.comparison import collect_by_key, run_sql
from tests.extracts import MASTER_DATA, rows


@pytest.fixture(scope="module")
def cohorts(portfolio_of):
    """Build three cohorts: three north properties with distinct NOI per unit, three tied with no market, two south."""
    property_specs = {
        "low": ("north", 1, 100),
        "mid": ("north", 1, 200),
        "top": ("north", 1, 600),
        "equal-1": (None, 3, 100),
        "equal-2": (None, 9, 300),
        "equal-3": (None, 21, 700),
        "pair-1": ("south", 1, 1),
        "pair-2": ("south", 1, 1),
    }
    return portfolio_of(
        rental_properties=[
            {"property_id": p, "market_id": m, "unit_count": n}
            for p, (m, n, _) in property_specs.items()
        ],
        gl_entries=[
            {"property_id": p, "credit_amount": revenue}
            for p, (_, _, revenue) in property_specs.items()
        ],
        budgets=[{"property_id": "top", "budget_amount": 840}],
    )


def test_peer_average_excludes_the_property_itself(cohorts):
    peer_metrics = collect_by_key(
        cohorts.peer_performance,
        "property_id",
        "peer_average_noi_per_unit",
        "cohort_noi_rank",
    )
    assert peer_metrics == {
        "low": (400, 3),
        "mid": (350, 2),
        "top": (150, 1),
        **{f"equal-{n}": (pytest.approx(100 / 3), n) for n in (1, 2, 3)},
    }


def test_missing_month_shifts_prior_year_lag(portfolio_of):
    months = [add_months(date(2025, 5, 1), n) for n in range(14) if n != 6]
    portfolio = portfolio_of(
        **MASTER_DATA,
        gl_entries=[
            {"posting_date": month, "credit_amount": month.month} for month in months
        ],
    )
    noi_by_month = collect_by_key(
        portfolio.property_financials,
        "performance_month",
        "noi",
        "prior_month_noi",
        "prior_year_noi",
    )
    assert noi_by_month["2026-06-01"] == (6, 5, 5)


def test_margins_round_half_away_from_zero(portfolio_of):
    portfolio = portfolio_of(
        **MASTER_DATA,
        gl_entries=rows(
            "posting_date account_type debit_amount credit_amount",
            ("2026-04-30", "revenue", 0, 128),
            ("2026-04-30", "expense", 129, 0),
            ("2026-05-31", "expense", 1, 0),
            ("2026-07-01", "revenue", 0, 1),
        ),
        budgets=[{"budget_month": "2026-06-15", "budget_amount": 50}],
    )
    assert collect_by_key(
        portfolio.property_financials,
        "performance_month",
        "noi_margin",
        "noi_favorable_variance",
    ) == {
        "2026-04-01": (-0.007813, -1),
        "2026-05-01": (None, -1),
        "2026-06-01": (None, -50),
    }


def test_paying_tenant_estimates_are_close_to_exact_counts(spark, sample_dir):
    _, exact_rows = run_sql(plain_sql.build_query("exact_paying_tenants"), sample_dir)
    estimates = {
        row[:2]: row[2:]
        for row in queries.paying_tenant_estimates(spark, sample_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:2]][:2] == row[2:4]
        assert estimates[row[:2]][2:] == pytest.approx(row[4:], rel=0.03, abs=1)
