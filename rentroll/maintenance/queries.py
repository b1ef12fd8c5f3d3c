"""Entry points for the maintenance reports, each run against a directory of source extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF, add_months, month_end
from rentroll.maintenance import decisions, events, recurrence, service_levels, workload
from rentroll.operators.selection import SELECT_ALL, Selection
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.scratch import materialize


def work_order_performance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each work order's state, durations and SLA outcomes at the as-of date."""
    return Portfolio.from_folder(spark, source_dir, as_of).work_order_performance


def maintenance_monthly(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return workload, work mix, SLA compliance and cost per property and month."""
    return Portfolio.from_folder(spark, source_dir, as_of).maintenance_monthly


def category_monthly(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return order count and cost per property, month and category."""
    return Portfolio.from_folder(spark, source_dir, as_of).category_monthly


def backlog_monthly(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each property's work-order backlog at every month end."""
    return Portfolio.from_folder(spark, source_dir, as_of).backlog_monthly


def cost_bridge(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Decompose the monthly change in maintenance cost into volume, severity mix and unit cost effects."""
    return Portfolio.from_folder(spark, source_dir, as_of).cost_bridge


def recurring_issues(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return orders that repeat a repair for the same unit and category within 90 days of its close."""
    return Portfolio.from_folder(spark, source_dir, as_of).recurring_issues


def vendor_scorecard(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each vendor's cost, resolution time and SLA compliance with peers doing similar work."""
    return Portfolio.from_folder(spark, source_dir, as_of).vendor_scorecard


def maintenance_action_queue(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return open orders by priority and age, each with a recommended action."""
    return Portfolio.from_folder(spark, source_dir, as_of).maintenance_action_queue


def milestones_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each work order's milestone timestamps into a sequenced status log."""
    return events.milestones_to_events(
        Portfolio.from_folder(spark, source_dir).work_order_facts
    )


def operations_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the latest month's workload, SLA compliance and cost, and the open order count at month end."""
    cutoff_date = min(as_of, month_end(selection.until(as_of)))
    portfolio = Portfolio.from_folder(spark, source_dir, cutoff_date)
    open_orders = portfolio.open_orders
    if cutoff_date < as_of:
        open_orders = open_orders.filter(F.col("opened_at").cast("date") <= cutoff_date)
    return decisions.operations_summary(
        portfolio.maintenance_monthly, open_orders, selection.undated()
    )


def workload_trend(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return portfolio work orders per 100 units and the percentage of reactive work by month."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return decisions.workload_trend(portfolio.maintenance_monthly, selection)


def category_movers(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Rank maintenance categories by growth in order count in the latest month."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    months = selection.through_date(
        selection.properties(portfolio.property_months), "month_start_date"
    )
    latest_month = (
        months.agg(F.max("month_start_date")).first()[0] or portfolio.clock.as_of_month
    )
    category_totals = workload.category_monthly(
        months,
        portfolio.work_order_performance,
        [add_months(latest_month, -1), latest_month],
    )
    return decisions.category_movers(materialize(category_totals))


def maintenance_rankings(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Rank properties in the latest month by service pressure, cost per unit and absolute cost change."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    portfolio.share("status_event_facts", "work_order_performance", "property_months")
    return decisions.maintenance_rankings(
        portfolio.maintenance_monthly,
        portfolio.backlog_monthly,
        portfolio.cost_bridge,
        selection,
    )


def recurrence_hotspots(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Rank property and category pairs by repeat repair count."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return decisions.recurrence_hotspots(portfolio.repeat_repairs, selection)


def vendor_outliers(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank comparable vendors by how far their cost and resolution time exceed those of their peers."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return decisions.vendor_outliers(portfolio.vendor_scorecard)


def repeat_repair_chains(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Trace repeat repairs back to their original order and report the cost of each chain."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return recurrence.repeat_repair_chains(
        portfolio.repeat_repairs, portfolio.repair_orders
    )


def resolution_time_percentiles(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return p50, p90 and p99 resolution times per category and priority."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return decisions.resolution_time_percentiles(portfolio.work_order_performance)


def sla_policy_revision(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    policy: Sequence[service_levels.ServiceLevel] = service_levels.REVISED_POLICY,
) -> DataFrame:
    """Return the revised policy version that applies to each work order and whether its SLA outcomes change."""
    policy_versions = service_levels.sla_policy(spark, policy)
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return service_levels.reevaluate_sla(
        portfolio.work_order_performance, policy_versions, portfolio.clock
    )
