"""Rent roll: a point-in-time snapshot of each unit's tenant, rent and next lease."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import is_active_on
from rentroll.functions.numbers import to_money, money_sum, zero_if_null


def unit_rent_roll(
    properties: DataFrame,
    units: DataFrame,
    leases: DataFrame,
    delinquencies: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each rentable unit on `as_of` with its current lease or days vacant, next lease and unpaid rent.

    Occupancy follows the rules of `occupancy_spans`. If leases overlap, the earliest start is used, with ties broken
    by lowest ID. `days_vacant` is null for never-occupied units. Unpaid rent includes former tenants' balances.
    """
    is_active = is_active_on(F.lit(as_of))
    active_properties = properties.filter(is_active)
    rentable_units = units.filter(F.col("is_rentable") & is_active).join(
        active_properties, "property_id", "left_semi"
    )
    unpaid_by_unit = delinquencies.groupBy("unit_id").agg(
        money_sum("outstanding_balance").alias("unpaid")
    )
    is_occupied = F.col("lease").isNotNull()
    return (
        rentable_units.join(_aggregate_unit_leases(leases, as_of), "unit_id", "left")
        .join(unpaid_by_unit, "unit_id", "left")
        .select(
            "unit_id",
            "property_id",
            "unit_number",
            "market_rent",
            is_occupied.alias("is_occupied"),
            "lease.lease_id",
            "lease.tenant_id",
            "lease.lease_end_date",
            "lease.monthly_rent",
            to_money(F.col("market_rent") - F.col("lease.monthly_rent")).alias(
                "loss_to_lease"
            ),
            F.when(~is_occupied, F.datediff(F.lit(as_of), "last_lived_in")).alias(
                "days_vacant"
            ),
            "next_lease_start_date",
            zero_if_null("unpaid").alias("delinquent_balance"),
        )
    )


def _aggregate_unit_leases(leases: DataFrame, as_of: date) -> DataFrame:
    """Get each unit's current lease, last occupied date and next lease start in one map-side-combined aggregation."""
    start = F.col("lease_start_date")
    first_day = F.greatest(start, "move_in_date")
    last_day = F.least("lease_end_date", "move_out_date")
    lease = F.struct(start, "lease_id", "tenant_id", "lease_end_date", "monthly_rent")
    return leases.groupBy("unit_id").agg(
        F.min(F.when(F.lit(as_of).between(first_day, last_day), lease)).alias("lease"),
        F.max(F.when((first_day <= last_day) & (last_day < as_of), last_day)).alias(
            "last_lived_in"
        ),
        F.min(F.when((start > as_of) & (F.col("signed_date") <= as_of), start)).alias(
            "next_lease_start_date"
        ),
    )
