"""Monthly maintenance workload and cost. Orders are attributed to the month in which they were opened."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.cleaning.facts import COST_COLUMNS
from rentroll.clock import Clock, add_months
from rentroll.functions.dates import mean_hours, timestamp_ntz_literal, month_of
from rentroll.functions.numbers import (
    to_money,
    money_per,
    money_sum,
    zero_if_null,
    percent,
)
from rentroll.leasing.occupancy import compute_month_end_capacity
from rentroll.maintenance.service_levels import HIGH_PRIORITIES

PROPERTY_MONTH_KEY = ["property_id", "month_start_date"]
_GRID_SLOTS = 1024


def property_months(properties: DataFrame, units: DataFrame, clock: Clock) -> DataFrame:
    """Build the spine for monthly maintenance reports: one row per month and property active at month end."""
    return compute_month_end_capacity(
        properties, units, clock.history_month_ends
    ).select(
        "property_id",
        month_of("month_end_date").alias("month_start_date"),
        "property_name",
        "active_rentable_units",
    )


def with_opening_month(performance: DataFrame) -> DataFrame:
    """Add `month_start_date`, the reporting month in which each order was opened."""
    return performance.withColumn("month_start_date", month_of("opened_at"))


def maintenance_monthly(month_spine: DataFrame, performance: DataFrame) -> DataFrame:
    """Aggregate workload, order mix, SLA compliance and cost by property and month, including empty months."""
    measures = {
        "work_order_count": F.count("*"),
        "high_priority_count": F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)),
        "reactive_count": F.count_if(F.col("maintenance_type") == "reactive"),
        "preventive_count": F.count_if(F.col("maintenance_type") == "preventive"),
        "reopened_count": F.count_if(F.col("reopen_count") > 0),
        "average_response_hours": mean_hours("response_hours"),
        "average_resolution_hours": mean_hours("resolution_hours"),
        "response_sla_met_count": F.count_if("response_sla_met"),
        "response_sla_eligible_count": F.count("response_sla_met"),
        "resolution_sla_met_count": F.count_if("resolution_sla_met"),
        "resolution_sla_eligible_count": F.count("resolution_sla_met"),
        **{cost_col: money_sum(cost_col) for cost_col in COST_COLUMNS},
        "total_maintenance_cost": money_sum("total_cost"),
    }
    monthly_metrics = (
        with_opening_month(performance)
        .groupBy(PROPERTY_MONTH_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        month_spine.join(monthly_metrics, PROPERTY_MONTH_KEY, "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in measures
                if not name.startswith("average_")
            }
        )
        .withColumns(
            {
                "work_orders_per_100_units": percent(
                    "work_order_count", "active_rentable_units"
                ),
                "reactive_work_order_pct": percent(
                    "reactive_count", "work_order_count"
                ),
                "response_sla_compliance_pct": percent(
                    "response_sla_met_count", "response_sla_eligible_count"
                ),
                "resolution_sla_compliance_pct": percent(
                    "resolution_sla_met_count", "resolution_sla_eligible_count"
                ),
                "cost_per_work_order": money_per(
                    "total_maintenance_cost", "work_order_count"
                ),
                "cost_per_active_unit": money_per(
                    "total_maintenance_cost", "active_rentable_units"
                ),
            }
        )
    )


def category_monthly(
    month_spine: DataFrame, performance: DataFrame, report_months: Sequence[date] = ()
) -> DataFrame:
    """Aggregate order count and cost by property, month and category, zero-filled for every observed category.

    `report_months` restricts the report to a range of consecutive months; the category list still comes
    from the full history.
    """
    grain = [*PROPERTY_MONTH_KEY, "category"]
    categorized = with_opening_month(performance).filter("category IS NOT NULL")
    # The property-month-category grid is no larger than the output. Spark broadcasts the categories once
    # it knows their size; otherwise, replicating them across salt values spreads the join evenly, whereas
    # joining on month would give only a few dozen distinct keys.
    salts = F.explode(F.sequence(F.lit(0), F.lit(_GRID_SLOTS - 1)))
    salted_categories = (
        categorized.select("category").distinct().withColumn("slot", salts)
    )
    if report_months:
        month_spine = month_spine.filter(
            F.col("month_start_date").isin(list(report_months))
        )
        start, end = (
            timestamp_ntz_literal(datetime.combine(day, time.min))
            for day in (min(report_months), add_months(max(report_months), 1))
        )
        categorized = categorized.filter(
            (F.col("opened_at") >= start) & (F.col("opened_at") < end)
        )
    monthly_metrics = categorized.groupBy(grain).agg(
        F.count("*").alias("orders"),
        money_sum("total_cost").alias("cost"),
        mean_hours("resolution_hours").alias("average_resolution_hours"),
    )
    order_count = zero_if_null("orders")
    cost = zero_if_null("cost")
    category_window = Window.partitionBy("property_id", "category").orderBy(
        "month_start_date"
    )

    def month_over_month_change(value: Column) -> Column:
        return value - F.lag(value).over(category_window)

    return (
        month_spine.withColumn(
            "slot", F.pmod(F.hash("property_id"), F.lit(_GRID_SLOTS))
        )
        .join(salted_categories, "slot")
        .join(monthly_metrics, grain, "left")
        .select(
            *grain,
            order_count.alias("work_order_count"),
            cost.alias("total_cost"),
            "average_resolution_hours",
            percent(order_count, "active_rentable_units").alias(
                "work_orders_per_100_units"
            ),
            month_over_month_change(order_count).alias(
                "work_order_month_over_month_change"
            ),
            to_money(month_over_month_change(cost)).alias(
                "cost_month_over_month_change"
            ),
        )
    )
