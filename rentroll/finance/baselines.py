"""Baselines for the published comparisons: prior-period values, their reference month and peer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.finance.statements import PROPERTY_MONTH_KEYS, ROWS_PER_YEAR
from rentroll.functions.numbers import rounded_ratio


def with_prior_year(financials: DataFrame) -> DataFrame:
    """Add the prior-year month, revenue and expense using a row-based lag, flagging rows shifted by missing months."""
    property_window = Window.partitionBy("property_id").orderBy("performance_month")
    source_columns = {
        "month": "performance_month",
        **{name: name for name in ("operating_revenue", "operating_expense")},
    }
    lag_columns = {
        f"prior_year_{name}": F.lag(column, ROWS_PER_YEAR).over(property_window)
        for name, column in source_columns.items()
    }
    is_shifted = F.col("prior_year_month") != F.add_months(
        "performance_month", -ROWS_PER_YEAR
    )
    return financials.withColumns(lag_columns).withColumn("is_year_shifted", is_shifted)


def with_peer_count(peers: DataFrame) -> DataFrame:
    """Add the number of other properties in each property's cohort."""
    return peers.withColumn("peer_property_count", F.col("cohort_size") - 1)


def with_prior_month(maintenance: DataFrame) -> DataFrame:
    """Add the prior month's work order count, cost and cost per order. Assumes contiguous months per property."""
    property_window = Window.partitionBy("property_id").orderBy("month_start_date")
    lag_columns = {
        f"prior_{name}": F.lag(name).over(property_window)
        for name in ("work_order_count", "total_maintenance_cost")
    }
    cost_per_order = rounded_ratio(
        "prior_total_maintenance_cost", "prior_work_order_count"
    )
    return maintenance.withColumns(lag_columns).withColumn(
        "prior_cost_per_work_order", cost_per_order
    )


def comparison_baselines(
    financials: DataFrame, peers: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Join the prior-year, peer and prior-month baselines for each property-month with financial or maintenance data."""

    def select_added_columns(enriched_df: DataFrame, mart: DataFrame) -> DataFrame:
        return enriched_df.select(
            *PROPERTY_MONTH_KEYS, *enriched_df.columns[len(mart.columns) :]
        )

    maintenance_baselines = with_prior_month(maintenance).withColumnRenamed(
        "month_start_date", "performance_month"
    )
    return (
        select_added_columns(with_prior_year(financials), financials)
        .join(
            select_added_columns(with_peer_count(peers), peers),
            PROPERTY_MONTH_KEYS,
            "left",
        )
        .join(
            select_added_columns(maintenance_baselines, maintenance),
            PROPERTY_MONTH_KEYS,
            "full",
        )
    )
