"""Property health report combining the finance, leasing and maintenance marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.functions.dates import month_of
from rentroll.functions.numbers import money_sum
from rentroll.operators.combine import union_by_name
from rentroll.plans.portfolio import Portfolio


def property_health_overview(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return financial, leasing and maintenance metrics per active property, each taken from its source mart."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    portfolio.prepare_month(as_of)

    def select_as_of_month(
        mart: DataFrame, date_col: str, *metric_cols: str
    ) -> DataFrame:
        return mart.filter(month_of(date_col) == portfolio.clock.as_of_month).select(
            "property_id", *metric_cols
        )

    # Each input has at most one row per property, so a union and one aggregation replace a join per mart.
    metrics = union_by_name(
        [
            portfolio.property_dim.select("property_id", "property_name", "is_active"),
            select_as_of_month(
                portfolio.property_financials,
                "performance_month",
                "noi",
                "noi_favorable_variance",
            ),
            portfolio.collections_in(portfolio.clock.as_of_month).select(
                "property_id", "collection_rate"
            ),
            portfolio.financial_review_queue.select("property_id", "review_priority"),
            select_as_of_month(
                portfolio.month_end_occupancy,
                "month_end_date",
                "physical_occupancy_pct",
            ),
            _sum_by_property(
                portfolio.expiration_exposure,
                "unmitigated_rent_exposure",
                "unmitigated_monthly_rent",
            ),
            _sum_by_property(
                portfolio.delinquency_aging, "outstanding_balance", "delinquent_balance"
            ),
            select_as_of_month(
                portfolio.maintenance_monthly,
                "month_start_date",
                "total_maintenance_cost",
            ),
            select_as_of_month(
                portfolio.backlog_monthly,
                "month_start_date",
                "backlog_count",
                "breached_backlog_count",
            ),
        ]
    )
    return (
        metrics.groupBy("property_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in metrics.columns
                if name != "property_id"
            )
        )
        .filter("is_active")
        .drop("is_active")
        .fillna(0, ["unmitigated_monthly_rent", "delinquent_balance"])
    )


def _sum_by_property(mart: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    return mart.groupBy("property_id").agg(money_sum(amount_col).alias(output_col))
