"""Decision-support reports for operations managers, built on the maintenance marts.

The latest month is determined from the selected properties. Portfolio rates are ratios of sums, not
averages of property rates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.numbers import money_sum, zero_if_null, percent, ratio
from rentroll.maintenance.workload import PROPERTY_MONTH_KEY, with_opening_month
from rentroll.operators.combine import cross_join_aggregates
from rentroll.operators.ranking import number_rows
from rentroll.operators.selection import SELECT_ALL, Selection

_MONTH_COLUMN = "month_start_date"


def operations_summary(
    monthly: DataFrame, open_orders: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one row with the latest month's workload, SLA compliance and cost, and the open order count."""
    latest_metrics = selection.own_month(monthly, _MONTH_COLUMN).agg(
        F.max(_MONTH_COLUMN).alias(_MONTH_COLUMN),
        zero_if_null(F.sum("work_order_count")).alias("work_order_count"),
        _percent_of_sums("work_order_count", "active_rentable_units").alias(
            "work_orders_per_100_units"
        ),
        _percent_of_sums(
            "resolution_sla_met_count", "resolution_sla_eligible_count"
        ).alias("resolution_sla_pct"),
        _percent_of_sums("reactive_count", "work_order_count").alias("reactive_pct"),
        ratio(F.sum("total_maintenance_cost"), F.sum("active_rentable_units")).alias(
            "cost_per_active_unit"
        ),
    )
    return cross_join_aggregates(
        latest_metrics,
        selection.snapshot(open_orders).agg(F.count("*").alias("open_order_count")),
    )


def workload_trend(monthly: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return work orders per 100 units and the percentage of reactive work by month."""
    return (
        selection.properties(selection.through_date(monthly, _MONTH_COLUMN))
        .groupBy(_MONTH_COLUMN)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "work_order_count",
                    "reactive_count",
                    "active_rentable_units",
                )
            ),
            _percent_of_sums("work_order_count", "active_rentable_units").alias(
                "work_orders_per_100_units"
            ),
            _percent_of_sums("reactive_count", "work_order_count").alias(
                "reactive_pct"
            ),
        )
    )


def category_movers(
    categories: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank the latest month's categories by month-over-month growth in order count."""
    totals = (
        selection.own_month(categories, _MONTH_COLUMN)
        .groupBy("category", _MONTH_COLUMN)
        .agg(
            F.sum("work_order_count").alias("work_order_count"),
            F.sum("work_order_month_over_month_change").alias(
                "month_over_month_change"
            ),
            money_sum("total_cost").alias("total_cost"),
        )
    )
    return number_rows(
        totals, "mover_rank", [F.desc("month_over_month_change"), "category"]
    )


def maintenance_rankings(
    monthly: DataFrame,
    backlog: DataFrame,
    bridge: DataFrame,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Rank properties in the latest month by service pressure, by cost per unit and by absolute cost change."""
    property_metrics = (
        selection.own_month(monthly, _MONTH_COLUMN)
        .join(backlog, PROPERTY_MONTH_KEY)
        .join(bridge, PROPERTY_MONTH_KEY)
        .select(
            "property_id",
            "property_name",
            _MONTH_COLUMN,
            "work_orders_per_100_units",
            "resolution_sla_compliance_pct",
            "backlog_count",
            "breached_backlog_count",
            "cost_per_active_unit",
            "total_cost_change",
            "primary_cost_driver",
        )
    )
    rank_sort_keys = {
        "service_rank": [
            F.col("breached_backlog_count"),
            F.col("work_orders_per_100_units"),
        ],
        "cost_per_unit_rank": [F.col("cost_per_active_unit")],
        "cost_change_rank": [F.abs("total_cost_change")],
    }
    # Compute all three rankings with one sort. Null array elements compare smallest, so null metrics rank last.
    exploded_keys = F.posexplode(
        F.array(
            *(F.array(*keys).cast("array<double>") for keys in rank_sort_keys.values())
        )
    )
    unpivoted = property_metrics.select("*", exploded_keys.alias("list", "measures"))
    ranked = number_rows(
        unpivoted, "rank", [F.desc("measures"), "property_id"], within=["list"]
    )
    rank_columns = [
        F.max(F.when(F.col("list") == index, F.col("rank"))).alias(name)
        for index, name in enumerate(rank_sort_keys)
    ]
    return ranked.groupBy(property_metrics.columns).agg(*rank_columns)


def recurrence_hotspots(
    repeats: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank property and category pairs by repeat repair count through the selected month."""
    totals = (
        selection.properties(
            selection.through_date(with_opening_month(repeats), _MONTH_COLUMN)
        )
        .groupBy("property_id", "category", "property_name")
        .agg(
            F.count("*").alias("recurring_orders"),
            F.count_distinct("unit_id").alias("affected_units"),
            money_sum("total_cost").alias("recurring_cost"),
        )
    )
    sort_order = [
        F.desc("recurring_orders"),
        F.desc("recurring_cost"),
        "property_id",
        "category",
    ]
    return number_rows(totals, "hotspot_rank", sort_order)


def vendor_outliers(scorecard: DataFrame) -> DataFrame:
    """Rank comparable vendors by how far their cost, then their resolution time, exceeds that of their peers."""
    key_columns = ["vendor_id", "category", "priority"]
    sort_order = [
        F.round(delta, 6).desc()
        for delta in ("cost_per_order_delta", "resolution_hours_delta")
    ]
    comparable = scorecard.filter("comparison_status = 'comparable'")
    return number_rows(comparable, "outlier_rank", [*sort_order, *key_columns]).select(
        *key_columns,
        "outlier_rank",
        "vendor_name",
        "comparable_completed_count",
        "average_cost_per_order",
        "cost_per_order_delta",
        "average_resolution_hours",
        "resolution_hours_delta",
        "resolution_sla_compliance_pct",
    )


def resolution_time_percentiles(
    performance: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return p50, p90 and p99 resolution hours per category and priority, to show the tail that averages hide.

    Each percentile is an observed value from a mergeable sketch, with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        "resolution_hours", list(quantiles.values()), accuracy
    )
    return (
        performance.filter("resolution_hours IS NOT NULL")
        .groupBy("category", "priority")
        .agg(
            F.count("*").alias("closed_order_count"),
            F.max_by("resolution_target_hours", "opened_at").alias(
                "resolution_target_hours"
            ),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _percent_of_sums(numerator: str, denominator: str) -> Column:
    return percent(F.sum(numerator), F.sum(denominator))
