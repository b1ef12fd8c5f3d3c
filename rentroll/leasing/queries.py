"""Leasing report entry points, run on a directory of extracts. A selection's date can move the as-of date earlier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentroll.clock import DEFAULT_AS_OF
from rentroll.leasing import (
    backtest,
    benchmarks,
    decisions,
    delinquency,
    lifecycle,
    occupancy,
    rent_roll,
)
from rentroll.operators.selection import SELECT_ALL, Selection
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.warehouse import Warehouse


def daily_occupancy(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active, occupied and vacant unit counts per property for each day in the history period."""
    return Portfolio.from_folder(spark, source_dir, as_of).daily_occupancy


def month_end_occupancy(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return occupancy per property on the last day of each month."""
    return Portfolio.from_folder(spark, source_dir, as_of).month_end_occupancy


def renewal_turnover(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify ended leases as renewals or turnovers based on the successor lease."""
    return Portfolio.from_folder(spark, source_dir, as_of).renewal_turnover


def vacancy_episodes(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the vacancy periods between a turned-over lease and the unit's next lease."""
    return Portfolio.from_folder(spark, source_dir, as_of).vacancy_episodes


def expiration_exposure(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return leases expiring within a year, with the rent at risk if no successor is signed."""
    return Portfolio.from_folder(spark, source_dir, as_of).expiration_exposure


def occupancy_scenario(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast committed and expected occupancy for the next twelve month ends."""
    return Portfolio.from_folder(spark, source_dir, as_of).occupancy_scenario


def delinquency_aging(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unpaid rent charge with its balance and aging bucket."""
    return Portfolio.from_folder(spark, source_dir, as_of).delinquency_aging


def leasing_action_queue(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return scored renewal and collection actions with supporting evidence."""
    return Portfolio.from_folder(spark, source_dir, as_of).leasing_action_queue


def leasing_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Summarize the portfolio's occupancy, rent at risk, unpaid rent and open actions."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    portfolio.share("expiration_exposure", "delinquency_aging")
    return decisions.leasing_summary(
        occupancy=occupancy.get_occupancy_on(
            portfolio.occupancy_spans, portfolio.clock.as_of
        ),
        expirations=portfolio.expiration_exposure,
        delinquencies=portfolio.delinquency_aging,
        actions=portfolio.leasing_action_queue,
        clock=portfolio.clock,
        selection=selection.undated(),
    )


def leasing_worklists(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return all actions, expiring leases and unpaid charges in priority order."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    portfolio.share("expiration_exposure", "delinquency_aging")
    return decisions.leasing_worklists(
        portfolio.leasing_action_queue,
        portfolio.expiration_exposure,
        portfolio.delinquency_aging,
        selection.undated(),
    )


def occupancy_outlook_long(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the occupancy forecast in long format, with one series per property and scenario."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    return decisions.occupancy_outlook_long(
        portfolio.occupancy_scenario, portfolio.property_dim, selection.undated()
    )


def expiration_ladder(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Aggregate expiring leases and their rent by expiration month and mitigation status."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    return decisions.expiration_ladder(
        portfolio.expiration_exposure, selection.undated()
    )


def expiration_clusters(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    end_date: date | None = None,
    cluster_size: int = decisions.CLUSTER_SIZE,
) -> DataFrame:
    """Find properties where many leases expire without a successor by `end_date` (default: end of next quarter)."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    end_date = end_date or portfolio.clock.next_quarter_end
    return decisions.expiration_clusters(
        portfolio.expiration_exposure, end_date, cluster_size
    )


def retention_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Summarize historical renewal rate, turnover and vacancy duration per property."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    return decisions.retention_summary(
        portfolio.renewal_turnover, portfolio.vacancy_episodes, selection.undated()
    )


def aging_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Summarize unpaid rent and unpaid charges per aging bucket."""
    portfolio = Portfolio.from_folder(spark, source_dir, selection.until(as_of))
    return decisions.aging_summary(portfolio.delinquency_aging, selection.undated())


def aging_history_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    month_ends: Sequence[date] = (),
) -> DataFrame:
    """Backfill the aging report for `month_ends` (default: all historical month ends) and return the full table."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    month_ends = month_ends or portfolio.clock.history_month_ends
    snapshots = delinquency.aging_history(
        portfolio.charge_facts,
        portfolio.paid_allocations,
        portfolio.unit_dim,
        portfolio.tenant_dim,
        month_ends,
    )
    history_table = Warehouse(spark, target_dir).table("history", "aging_history")
    history_table.replace_dates(snapshots, "as_of_date", month_ends)
    return history_table.read()


def tenancy_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lease with the first lease in its renewal chain, cumulative tenure and rent change."""
    portfolio = Portfolio.from_folder(spark, source_dir)
    return lifecycle.tenancy_chains(portfolio.lease_facts)


def rent_benchmark_comparison(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the rent benchmark dimension and compare in-place rents against it.

    Falls back to the portfolio's own asking rents if the source directory has no benchmark extract.
    """
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    dim_table = Warehouse(spark, target_dir).table("core", "rent_benchmark_dim")
    published = benchmarks.publish_benchmarks(portfolio.rent_benchmark_dim, dim_table)
    return benchmarks.rent_benchmark_comparison(
        published, portfolio.known_units, portfolio.lease_facts, portfolio.clock
    )


def unit_rent_roll(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each rentable unit on the as-of date with its tenant, rent, days vacant, next lease and unpaid rent."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return rent_roll.unit_rent_roll(
        portfolio.property_dim,
        portfolio.unit_dim,
        portfolio.lease_facts,
        portfolio.delinquency_aging,
        as_of,
    )


def occupancy_scenario_backtest(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the occupancy forecast from each past month end and report the error at each horizon."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    portfolio.share("lease_facts")
    return backtest.backtest_occupancy_scenario(
        properties=portfolio.property_dim,
        leases=portfolio.lease_facts,
        exposed_leases=lifecycle.select_exposed_leases(
            portfolio.lease_facts, portfolio.known_units, portfolio.tenant_dim
        ),
        renewals=portfolio.renewal_turnover,
        vacancies=portfolio.vacancy_episodes,
        actuals=portfolio.month_end_occupancy,
        clock=portfolio.clock,
    )
