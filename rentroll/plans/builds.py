"""Jobs that build the full warehouse or a single data product.

Each table is written once, and downstream tables read the written copy. A job's tables are published
together after the last one is written. Without a target directory, a job writes to scratch space.
A job's `options` are passed to `Portfolio`: the excluded journals and the SLA policy.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.finance.decisions import financial_headlines
from rentroll.functions.columns import map_lookup
from rentroll.leasing.decisions import leasing_summary
from rentroll.maintenance.decisions import operations_summary
from rentroll.operators.combine import count_rows
from rentroll.plans.portfolio import Portfolio
from rentroll.quality import gates
from rentroll.session import run_concurrently
from rentroll.sources.scratch import materialize
from rentroll.sources.tables import Draft, release
from rentroll.sources.warehouse import QUALITY_LAYER, Warehouse

log = logging.getLogger(__name__)

_RECONCILIATIONS = (
    "journal_reconciliation",
    "receivables_reconciliation",
    "payment_reconciliation",
)

LAYERS = {
    "conformed": (
        "lease_facts",
        "charge_facts",
        "payment_facts",
        "allocation_facts",
        "gl_facts",
        "budget_facts",
        "work_order_facts",
        "status_event_facts",
        "source_load_status",
    ),
    "core": (
        "property_dim",
        "unit_dim",
        "tenant_dim",
        "vendor_dim",
        "calendar_days",
        *_RECONCILIATIONS,
    ),
    "financial": (
        "property_financials",
        "expense_drivers",
        "monthly_collections",
        "peer_performance",
        "portfolio_contribution",
        "financial_review_queue",
        "ledger_drillthrough",
        "financial_controls",
    ),
    "leasing": (
        "daily_occupancy",
        "month_end_occupancy",
        "renewal_turnover",
        "vacancy_episodes",
        "expiration_exposure",
        "occupancy_scenario",
        "delinquency_aging",
        "leasing_action_queue",
        "leasing_controls",
    ),
    "operations": (
        "sla_policy",
        "work_order_performance",
        "maintenance_monthly",
        "category_monthly",
        "backlog_monthly",
        "cost_bridge",
        "recurring_issues",
        "vendor_scorecard",
        "maintenance_action_queue",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Unpublished intermediate tables that several marts read during a full build.
_INTERMEDIATE_TABLES = (
    "known_units",
    "charge_balances",
    "occupancy_spans",
    "property_months",
)

# Marts that are read one month at a time and are therefore partitioned by month.
MONTH_COLUMN_BY_TABLE = {
    **dict.fromkeys(
        (
            "property_financials",
            "expense_drivers",
            "monthly_collections",
            "peer_performance",
            "ledger_drillthrough",
        ),
        "performance_month",
    ),
    **dict.fromkeys(
        ("maintenance_monthly", "category_monthly", "backlog_monthly", "cost_bridge"),
        "month_start_date",
    ),
}
_PERIOD_COLUMNS = ("performance_month", "month_end_date", "occupancy_date")

_RECORDED_TESTS = {
    "staging_test_gate": gates.staging_results,
    "conformed_test_gate": gates.conformed_results,
    "mart_test_gate": gates.mart_results,
    "cross_mart_assertions": gates.assertion_results,
}


def write_draft_tables(
    portfolio: Portfolio,
    warehouse: Warehouse,
    table_names: Collection[str],
    working: Collection[str] = (),
) -> list[Draft]:
    """Write the named tables to the warehouse as unpublished drafts, and the `working` tables to scratch space."""
    drafts = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        if name not in table_names:
            return materialize(df)
        table = warehouse.table(LAYER_BY_TABLE[name], name)
        month_column = MONTH_COLUMN_BY_TABLE.get(name)
        drafts[name] = (
            table.draft(df, period=month_column)
            if month_column
            else table.draft(_cluster_by_period(df))
        )
        return drafts[name].rows

    portfolio.share(*working, *table_names, write=write_table)
    for already_shared_name in set(table_names) - set(drafts):
        write_table(already_shared_name, portfolio[already_shared_name])
    return list(drafts.values())


def publish_tables(
    portfolio: Portfolio,
    warehouse: Warehouse,
    table_names: Collection[str],
    working: Collection[str] = (),
) -> None:
    """Write and publish the named tables. Afterwards, the portfolio's attributes read the published copies."""
    release(write_draft_tables(portfolio, warehouse, table_names, working))


def warehouse_full_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **options
) -> DataFrame:
    """Rebuild and publish all tables and return their row counts. Test results are recorded but non-blocking."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of, **options)
    warehouse = Warehouse(spark, target_dir)

    def write_test_results(name: str) -> Draft:
        return warehouse.table(QUALITY_LAYER, name).draft(
            _RECORDED_TESTS[name](portfolio)
        )

    drafts = write_draft_tables(
        portfolio, warehouse, LAYER_BY_TABLE, _INTERMEDIATE_TABLES
    )
    release(drafts + run_concurrently(spark, write_test_results, _RECORDED_TESTS))
    row_counts = count_rows({name: portfolio[name] for name in LAYER_BY_TABLE})
    return row_counts.select(
        map_lookup("table_name", LAYER_BY_TABLE).alias("layer"),
        "table_name",
        "row_count",
    )


def full_release_test_suite(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **options
) -> DataFrame:
    """Build all tables, run the data tests on every layer, and publish only if they all pass (write-audit-publish).

    The test results are always recorded and returned. When `release_blocked` is true, readers continue
    to see the previous release.
    """
    portfolio = Portfolio.from_folder(spark, source_dir, as_of, **options)
    warehouse = Warehouse(spark, target_dir)
    drafts = write_draft_tables(
        portfolio, warehouse, LAYER_BY_TABLE, _INTERMEDIATE_TABLES
    )
    results = gates.release_results(portfolio)
    failure_count = results.filter("NOT passed").count()
    if failure_count:
        log.warning(
            "The release to %s is blocked by %d failing data tests.",
            warehouse.root,
            failure_count,
        )
    else:
        release(drafts)
    return warehouse.table(QUALITY_LAYER, "release_tests").replace(
        results.withColumn("release_blocked", F.lit(failure_count > 0))
    )


def financial_product_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **options
) -> DataFrame:
    """Publish the reconciliations and financial marts and return their summary metrics."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of, **options)
    table_names = (*_RECONCILIATIONS, *LAYERS["financial"])
    publish_tables(
        portfolio, Warehouse(spark, target_dir), table_names, working=["matched_cash"]
    )
    return financial_headlines(
        portfolio.property_financials,
        portfolio.financial_review_queue,
        portfolio.financial_controls,
    )


def leasing_product_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **options
) -> DataFrame:
    """Publish the leasing marts and return a summary of occupancy and revenue at risk."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of, **options)
    intermediate_tables = ("charge_balances", "occupancy_spans")
    publish_tables(
        portfolio, Warehouse(spark, target_dir), LAYERS["leasing"], intermediate_tables
    )
    return leasing_summary(
        occupancy=portfolio.daily_occupancy,
        expirations=portfolio.expiration_exposure,
        delinquencies=portfolio.delinquency_aging,
        actions=portfolio.leasing_action_queue,
        clock=portfolio.clock,
    )


def maintenance_product_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **options
) -> DataFrame:
    """Publish the SLA policy and maintenance marts and return their summary metrics."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of, **options)
    intermediate_tables = ("status_event_facts", "property_months")
    publish_tables(
        portfolio,
        Warehouse(spark, target_dir),
        LAYERS["operations"],
        intermediate_tables,
    )
    return operations_summary(
        portfolio.maintenance_monthly, portfolio.maintenance_action_queue
    )


def _cluster_by_period(df: DataFrame) -> DataFrame:
    """Sort each partition by its period column, if any, so that single-month reads can skip other Parquet pages."""
    period_columns = [name for name in df.columns if name in _PERIOD_COLUMNS]
    return df.sortWithinPartitions(period_columns[0]) if period_columns else df
