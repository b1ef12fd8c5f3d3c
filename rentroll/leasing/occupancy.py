"""Rentable capacity and physical occupancy per property."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import PROPERTY_ATTRIBUTES, join_property
from rentroll.clock import Clock
from rentroll.functions.dates import is_active_on, date_array, month_starts
from rentroll.functions.numbers import zero_if_null, rounded_ratio
from rentroll.operators.intervals import count_coverage, remove_overlaps


def compute_month_end_capacity(
    properties: DataFrame, units: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Count active rentable units per active property and `month_end_date`, including zero counts."""

    def explode_active_month_ends(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("month_end_date", F.explode(date_array(month_ends)))
        return exploded.filter(is_active_on(F.col("month_end_date")))

    keys = ["property_id", "month_end_date"]
    # A property's units share a few active date ranges, so pre-aggregate by range to avoid exploding every unit.
    active_ranges = (
        units.filter("is_rentable")
        .groupBy("property_id", "active_from", "active_to")
        .count()
    )
    rentable_counts = (
        explode_active_month_ends(active_ranges)
        .groupBy(keys)
        .agg(F.sum("count").alias("count"))
    )
    return (
        explode_active_month_ends(properties)
        .join(rentable_counts, keys, "left")
        .select(
            *keys,
            *PROPERTY_ATTRIBUTES,
            zero_if_null("count").alias("active_rentable_units"),
        )
    )


def occupancy_spans(
    properties: DataFrame, units: DataFrame, leases: DataFrame, clock: Clock
) -> DataFrame:
    """Return the historical date intervals over which a property's active and occupied unit counts are constant.

    A unit is occupied while any of its leases is in term and the tenant is between move-in and
    move-out. Cost scales with the number of leases rather than units times days.
    """
    rentable_intervals = units.filter("is_rentable").select(
        "unit_id",
        "property_id",
        F.greatest("active_from", F.lit(clock.history_start)).alias("first_day"),
        F.least("active_to", F.lit(clock.as_of)).alias("last_day"),
    )
    occupied_intervals = rentable_intervals.join(
        leases.drop("property_id"), "unit_id"
    ).select(
        "unit_id",
        "property_id",
        F.greatest("first_day", "lease_start_date", "move_in_date").alias("first_day"),
        F.least("last_day", "lease_end_date", "move_out_date").alias("last_day"),
    )
    counts = count_coverage(
        ["property_id"],
        active_rentable_units=rentable_intervals,
        occupied_units=remove_overlaps(occupied_intervals, ["unit_id", "property_id"]),
    )
    active = F.col("active_rentable_units")
    occupied = F.col("occupied_units")
    return (
        join_property(
            counts.filter(active > 0),
            properties,
            *PROPERTY_ATTRIBUTES,
            "active_from",
            "active_to",
        )
        .withColumns(
            {
                "first_day": F.greatest("first_day", "active_from"),
                "last_day": F.least("last_day", "active_to"),
                "vacant_units": active - occupied,
                "physical_occupancy_pct": rounded_ratio(
                    occupied * 100, active, "decimal(7,2)"
                ),
            }
        )
        .filter("first_day <= last_day")
    )


def daily_occupancy(spans: DataFrame) -> DataFrame:
    """Return occupancy per property for each day it is active and has at least one rentable unit."""
    return _explode_spans_to_days(
        spans, F.sequence("first_day", "last_day"), "occupancy_date"
    )


def get_occupancy_on(spans: DataFrame, day: date) -> DataFrame:
    """Return the `daily_occupancy` rows for a single date."""
    matching_spans = spans.filter(
        F.lit(day).between(F.col("first_day"), F.col("last_day"))
    )
    return _explode_spans_to_days(matching_spans, date_array([day]), "occupancy_date")


def month_end_occupancy(spans: DataFrame) -> DataFrame:
    """Return occupancy per property on the last day of each month (a snapshot, not a monthly average)."""
    next_month_starts = month_starts(
        F.date_add("first_day", 1), F.date_add("last_day", 1)
    )
    exploded = _explode_spans_to_days(spans, next_month_starts, "month_end_date")
    return exploded.withColumn("month_end_date", F.date_sub("month_end_date", 1))


def _explode_spans_to_days(spans: DataFrame, days: Column, date_col: str) -> DataFrame:
    return spans.select(
        "property_id",
        F.explode(days).alias(date_col),
        *PROPERTY_ATTRIBUTES,
        "active_rentable_units",
        "occupied_units",
        "vacant_units",
        "physical_occupancy_pct",
    )
