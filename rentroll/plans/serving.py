"""Read-only access to published marts."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.operators.combine import union_by_name
from rentroll.operators.selection import Selection
from rentroll.plans.builds import LAYER_BY_TABLE, MONTH_COLUMN_BY_TABLE, publish_tables
from rentroll.plans.context import with_baselines, with_context
from rentroll.plans.portfolio import Portfolio
from rentroll.session import run_concurrently
from rentroll.sources import files
from rentroll.sources.extracts import require_columns
from rentroll.sources.warehouse import Warehouse

_STATEMENT_COLUMNS = (
    "property_id",
    "property_name",
    "performance_month",
    "operating_revenue",
    "noi",
    "noi_favorable_variance",
)


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each published mart as a temporary view of the same name, and return the names.

    Each mart also gets a `<name>_detail` view that joins in the context columns omitted from the stored table.
    """
    mart_names = [
        name
        for layer, name in warehouse.published()
        if LAYER_BY_TABLE.get(name) == layer
    ]
    mart_dfs = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(LAYER_BY_TABLE[name], name).read(),
        mart_names,
    )
    tables = dict(zip(mart_names, mart_dfs, strict=True))
    tables_with_baselines = with_baselines(tables)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        with_context(name, tables_with_baselines).createOrReplaceTempView(
            f"{name}_detail"
        )
    return mart_names


def query_marts(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | list | None = None,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Run a parameterized query against the registered views, binding `args` to its `:name` or `?` markers.

    The SQL is wrapped in a subquery so that Spark rejects commands and multiple statements.
    """
    result = spark.sql(
        f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)", args=args
    )
    require_columns(result, required_columns, "The query's result")
    return result


def query_monthly_mart(
    warehouse: Warehouse,
    mart: str,
    selection: Selection,
    columns: Sequence[str],
    month_col: str = "performance_month",
) -> DataFrame:
    """Return the given columns of a published monthly mart for the selected properties and month.

    If the mart is partitioned by month, the month is resolved from the partition directory names and
    only that partition is read.
    """
    mart_df = warehouse.read(mart)
    require_columns(mart_df, [*columns, month_col], mart)
    if MONTH_COLUMN_BY_TABLE.get(mart) != month_col:
        return selection.portfolio_month(mart_df, month_col).select(*columns)
    (folder,) = warehouse.table(LAYER_BY_TABLE[mart], mart).live_folders()
    partition_months = [
        date.fromisoformat(name[-10:])
        for (name,) in files.glob_paths(warehouse.spark, folder, f"{month_col}=[0-9]*")
    ]
    selected_month = max(
        (month for month in partition_months if month <= selection.until(date.max)),
        default=None,
    )
    return selection.properties(
        mart_df.filter(F.col(month_col) == F.lit(selected_month))
    ).select(*columns)


def published_mart_query(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    report_date: date = date(2026, 3, 15),
) -> DataFrame:
    """Publish `property_financials`, then query one month for the whole portfolio and for active class A properties."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    warehouse = Warehouse(spark, target_dir)
    publish_tables(portfolio, warehouse, ["property_financials"])
    requests = {
        "portfolio": Selection(report_date),
        "active_class_a": Selection(
            report_date,
            portfolio.property_dim.filter("is_active AND property_class = 'A'"),
        ),
    }
    return union_by_name(
        query_monthly_mart(
            warehouse, "property_financials", selection, _STATEMENT_COLUMNS
        ).select(F.lit(name).alias("request_name"), "*")
        for name, selection in requests.items()
    )
