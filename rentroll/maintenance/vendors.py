"""Vendor benchmarking against peers in the same work order category and priority."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import SECONDS_PER_HOUR, sum_duration_seconds
from rentroll.functions.numbers import money_sum, percent, ratio

MIN_ORDERS = 20
MIN_VENDORS = 2


def vendor_scorecard(
    performance: DataFrame, min_orders: int = MIN_ORDERS, min_vendors: int = MIN_VENDORS
) -> DataFrame:
    """Compute each vendor's cost, resolution time and SLA compliance on closed orders, by category and priority.

    The peer group consists of the vendors with at least `min_orders` such orders, including the vendor
    itself, and peer metrics are pooled over all of their orders. Comparison columns are null unless
    the vendor belongs to a peer group of at least `min_vendors` vendors.
    """
    totals = (
        performance.filter("valid_closed_at IS NOT NULL")
        .groupBy("vendor_id", "category", "priority", "vendor_name")
        .agg(
            F.count("*").alias("orders"),
            money_sum("total_cost").alias("cost"),
            sum_duration_seconds("resolution_hours").alias("seconds"),
            F.count_if("resolution_sla_met").alias("met"),
        )
    )
    vendor_totals = {name: F.col(name) for name in ("orders", "cost", "seconds", "met")}
    has_min_orders = vendor_totals["orders"] >= min_orders
    is_peer = has_min_orders & F.col("category").isNotNull()
    # Each window partition has one row per vendor, so its size is bounded by vendor count, not order volume.
    peer_window = Window.partitionBy("category", "priority")
    peer_count = F.count_if(is_peer).over(peer_window)
    is_comparable = has_min_orders & (peer_count >= min_vendors)
    peer_totals = {
        name: F.when(is_comparable, F.sum(F.when(is_peer, total)).over(peer_window))
        for name, total in vendor_totals.items()
    }

    avg_cost, avg_hours, compliance = _vendor_metrics(**vendor_totals)
    peer_avg_cost, peer_avg_hours, peer_compliance = _vendor_metrics(**peer_totals)
    status = (
        F.when(is_comparable, "comparable")
        .when(has_min_orders, "insufficient_peer_vendors")
        .otherwise("insufficient_vendor_sample")
    )
    return totals.select(
        "vendor_id",
        "category",
        "priority",
        "vendor_name",
        vendor_totals["orders"].alias("comparable_completed_count"),
        vendor_totals["cost"].alias("total_cost"),
        avg_cost.alias("average_cost_per_order"),
        avg_hours.alias("average_resolution_hours"),
        compliance.alias("resolution_sla_compliance_pct"),
        peer_count.alias("eligible_vendor_count"),
        status.alias("comparison_status"),
        peer_avg_cost.alias("peer_average_cost_per_order"),
        peer_avg_hours.alias("peer_average_resolution_hours"),
        peer_compliance.alias("peer_resolution_sla_compliance_pct"),
        (avg_cost - peer_avg_cost).alias("cost_per_order_delta"),
        (avg_hours - peer_avg_hours).alias("resolution_hours_delta"),
        (compliance - peer_compliance).alias("sla_compliance_percentage_point_delta"),
    )


def _vendor_metrics(
    orders: Column, cost: Column, seconds: Column, met: Column
) -> tuple[Column, Column, Column]:
    """Return the average cost, average resolution hours and resolution SLA compliance percentage."""
    return (
        ratio(cost, orders),
        ratio(seconds, orders * SECONDS_PER_HOUR),
        percent(met, orders),
    )
