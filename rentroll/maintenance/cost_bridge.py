"""Price-volume-mix decomposition of each property's month-over-month change in maintenance cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import month_number
from rentroll.functions.numbers import to_money, money_sum, zero_if_null
from rentroll.maintenance.workload import PROPERTY_MONTH_KEY, with_opening_month

# Use decimals throughout so that rounding to six places is deterministic under any partitioning.
_UNROUNDED_TYPE = "decimal(30,12)"


def cost_bridge(months: DataFrame, performance: DataFrame) -> DataFrame:
    """Decompose each month's cost change into volume, severity mix and unit cost effects.

    The effects are the successive differences between four amounts: the prior month's cost, current orders
    at the prior month's overall cost per order, current orders at the prior month's cost per order for
    their priority, and the current cost. If the prior month had no orders there are no baseline prices,
    and the entire change is reported as the residual.
    """
    property_window = Window.partitionBy("property_id").orderBy("month_start_date")
    order_count = zero_if_null("orders")
    cost = zero_if_null("cost")
    with_prior_month = months.join(
        _reprice_by_priority(performance), PROPERTY_MONTH_KEY, "left"
    ).withColumns(
        {
            "prior_orders": F.lag(order_count).over(property_window),
            "prior_cost": F.lag(cost).over(property_window),
        }
    )
    prior_cost = F.col("prior_cost")
    cost_at_overall_price = _cost_at_prior_price(order_count)
    cost_at_priority_prices = zero_if_null("repriced_cost") + _cost_at_prior_price(
        zero_if_null("unpriced_orders")
    )
    volume_effect = cost_at_overall_price - prior_cost
    mix_effect = cost_at_priority_prices - cost_at_overall_price
    unit_cost_effect = F.when(order_count > 0, cost - cost_at_priority_prices)
    residual = (
        cost
        - prior_cost
        - zero_if_null(volume_effect)
        - zero_if_null(mix_effect)
        - zero_if_null(unit_cost_effect)
    )
    return with_prior_month.select(
        *PROPERTY_MONTH_KEY,
        order_count.alias("work_order_count"),
        cost.alias("total_maintenance_cost"),
        to_money(cost - prior_cost).alias("total_cost_change"),
        _round_effect(volume_effect).alias("volume_cost_effect"),
        _round_effect(mix_effect).alias("severity_mix_cost_effect"),
        _round_effect(unit_cost_effect).alias("unit_cost_effect"),
        _round_effect(residual).alias("decomposition_residual"),
    ).withColumn("primary_cost_driver", _largest_effect())


def _reprice_by_priority(performance: DataFrame) -> DataFrame:
    """Return each month's order count, actual cost, and cost at the prior month's per-priority prices.

    Orders whose priority had no orders in the prior month cannot be repriced and are counted separately.
    """
    priority_totals = (
        with_opening_month(performance)
        .groupBy(*PROPERTY_MONTH_KEY, "priority")
        .agg(F.count("*").alias("orders"), money_sum("total_cost").alias("cost"))
    )
    priority_window = Window.partitionBy("property_id", "priority").orderBy(
        month_number("month_start_date")
    )
    prior_month_window = priority_window.rangeBetween(-1, -1)
    return (
        priority_totals.withColumns(
            {
                f"prior_{name}": F.max(name).over(prior_month_window)
                for name in ("orders", "cost")
            }
        )
        .groupBy(PROPERTY_MONTH_KEY)
        .agg(
            F.sum("orders").alias("orders"),
            money_sum("cost").alias("cost"),
            F.sum(_cost_at_prior_price(F.col("orders")))
            .cast(_UNROUNDED_TYPE)
            .alias("repriced_cost"),
            F.sum(F.when(F.col("prior_orders").isNull(), F.col("orders"))).alias(
                "unpriced_orders"
            ),
        )
    )


def _cost_at_prior_price(order_count: Column) -> Column:
    numerator = (order_count * F.col("prior_cost")).cast("decimal(26,2)")
    return F.try_divide(numerator, F.col("prior_orders")).cast(_UNROUNDED_TYPE)


def _round_effect(effect: Column) -> Column:
    return F.round(effect, 6).cast("double")


def _largest_effect() -> Column:
    volume, mix, unit_cost = (
        F.abs(zero_if_null(effect))
        for effect in (
            "volume_cost_effect",
            "severity_mix_cost_effect",
            "unit_cost_effect",
        )
    )
    largest = F.greatest(volume, mix, unit_cost)
    return (
        F.when(F.col("total_cost_change").isNull(), "no_prior_period")
        .when(volume == largest, "volume")
        .when(mix == largest, "severity_mix")
        .otherwise("cost_per_order")
    )
