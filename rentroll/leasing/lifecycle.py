"""Lease lifecycle reports: renewals, turnover, vacancy and expiration exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import (
    PROPERTY_ATTRIBUTES,
    join_property,
    join_tenant,
    join_unit,
)
from rentroll.clock import Clock
from rentroll.functions.columns import is_true
from rentroll.functions.dates import month_of
from rentroll.functions.numbers import to_money, zero_if_null
from rentroll.operators.chains import find_roots


def renewal_turnover(
    leases: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Return ended leases, flagged as a renewal or turnover only when the successor lease confirms the outcome."""
    outcome = F.col("lease_outcome")
    ended_leases = leases.filter(
        (F.col("lease_end_date") <= clock.as_of)
        & outcome.isin("renewed", "turned_over")
    )
    same_tenant = F.col("successor_tenant_id") == F.col("tenant_id")
    return join_property(
        _with_successor(ended_leases, leases), properties, *PROPERTY_ATTRIBUTES
    ).select(
        "lease_id",
        "property_id",
        *PROPERTY_ATTRIBUTES,
        "unit_id",
        "tenant_id",
        "lease_end_date",
        month_of("lease_end_date").alias("expiration_month"),
        "monthly_rent",
        outcome,
        "successor_lease_id",
        "successor_start_date",
        "successor_tenant_id",
        F.col("successor_lease_id").isNotNull().alias("has_explicit_successor"),
        is_true((outcome == "renewed") & same_tenant).alias("is_renewal"),
        is_true((outcome == "turned_over") & ~same_tenant).alias("is_turnover"),
    )


def vacancy_episodes(
    leases: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Return completed vacancies between a turned-over lease and the unit's next lease, including 0-day gaps.

    A gap can only occur between the last lease of one start date and the first lease of the next, so
    the window runs over one row per unit and start date, regardless of how many leases a unit has.
    """
    leases_by_start_date = (
        leases.filter("unit_id IS NOT NULL")
        .groupBy("unit_id", "lease_start_date")
        .agg(
            F.min("lease_id").alias("first_lease_id"),
            F.max(
                F.struct("lease_id", "property_id", "lease_end_date", "lease_outcome")
            ).alias("last_lease"),
        )
    )
    unit_window = Window.partitionBy("unit_id").orderBy("lease_start_date")
    lease_end = F.col("lease_end_date")
    next_start = F.col("next_start_date")
    gaps = leases_by_start_date.select(
        "unit_id",
        "last_lease.*",
        F.lead("first_lease_id").over(unit_window).alias("next_lease_id"),
        F.lead("lease_start_date").over(unit_window).alias("next_start_date"),
    ).filter(
        (F.col("lease_outcome") == "turned_over")
        & (next_start > lease_end)
        & (next_start <= clock.as_of)
    )
    return join_property(gaps, properties, *PROPERTY_ATTRIBUTES).select(
        F.col("lease_id").alias("prior_lease_id"),
        "next_lease_id",
        F.concat_ws(":", "lease_id", "next_lease_id").alias("vacancy_episode_id"),
        "property_id",
        *PROPERTY_ATTRIBUTES,
        "unit_id",
        F.date_add(lease_end, 1).alias("vacancy_start_date"),
        F.date_sub(next_start, 1).alias("vacancy_end_date"),
        (F.datediff(next_start, lease_end) - 1).alias("vacancy_days"),
    )


def expiration_exposure(
    leases: DataFrame, known_units: DataFrame, tenants: DataFrame, clock: Clock
) -> DataFrame:
    """Return active leases expiring within the forecast horizon, with the rent at risk if no successor is signed."""
    lease_end = F.col("lease_end_date")
    rent = F.col("monthly_rent")
    expiring = leases.filter(
        (F.col("lease_start_date") <= clock.as_of)
        & (lease_end > clock.as_of)
        & (lease_end <= clock.forecast_end)
    )
    enriched = join_tenant(join_unit(expiring, known_units), tenants)
    is_mitigated = F.col("successor_lease_id").isNotNull()
    status = (
        F.when(~is_mitigated, "unmitigated")
        .when(F.col("successor_tenant_id") == F.col("tenant_id"), "signed_renewal")
        .otherwise("signed_replacement")
    )
    return _with_successor(
        enriched, leases.filter(F.col("signed_date") <= clock.as_of)
    ).select(
        "lease_id",
        "property_id",
        "property_name",
        "unit_id",
        "unit_number",
        "tenant_id",
        "tenant_name",
        lease_end.alias("expiration_date"),
        month_of(lease_end).alias("expiration_month"),
        F.datediff(lease_end, F.lit(clock.as_of)).alias("days_to_expiration"),
        rent.alias("contractual_monthly_rent"),
        status.alias("mitigation_status"),
        "successor_lease_id",
        "successor_start_date",
        "successor_signed_date",
        is_mitigated.alias("is_mitigated"),
        to_money(F.when(is_mitigated, 0).otherwise(rent)).alias(
            "unmitigated_rent_exposure"
        ),
    )


def select_exposed_leases(
    leases: DataFrame, known_units: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Return the leases eligible for `expiration_exposure` on any date, with the date a successor was signed."""
    return _with_successor(join_tenant(join_unit(leases, known_units), tenants), leases)


def tenancy_chains(leases: DataFrame) -> DataFrame:
    """Return each lease with the first lease in its renewal chain, cumulative tenure and rent change.

    A lease is linked to the predecessor it references only if the tenant matches and the predecessor
    started earlier, which prevents cycles.
    """
    predecessors = leases.select(
        F.col("lease_id").alias("renewal_of_lease_id"),
        "tenant_id",
        F.col("lease_start_date").alias("named_start"),
    )
    renewals = leases.join(predecessors, ["renewal_of_lease_id", "tenant_id"]).filter(
        "named_start < lease_start_date"
    )
    first_leases = leases.select(
        F.col("lease_id").alias("first_lease_id"),
        F.col("lease_start_date").alias("tenancy_start_date"),
        F.col("monthly_rent").alias("first_rent"),
    )
    return (
        leases.join(
            find_roots(renewals, "lease_id", "renewal_of_lease_id"), "lease_id", "left"
        )
        .withColumn("first_lease_id", F.coalesce("root", "lease_id"))
        .join(first_leases, "first_lease_id")
        .select(
            "lease_id",
            "tenant_id",
            "first_lease_id",
            zero_if_null("depth").cast("int").alias("renewal_number"),
            "tenancy_start_date",
            (F.datediff("lease_end_date", "tenancy_start_date") + 1).alias(
                "tenure_days"
            ),
            to_money(F.col("monthly_rent") - F.col("first_rent")).alias("rent_change"),
        )
    )


def _with_successor(leases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each lease to its earliest-starting successor and the earliest signing date across all its successors."""
    successors = (
        candidates.filter("renewal_of_lease_id IS NOT NULL")
        .groupBy("renewal_of_lease_id")
        .agg(
            F.min(F.struct("lease_start_date", "lease_id", "tenant_id")).alias(
                "earliest"
            ),
            F.min("signed_date").alias("successor_signed_date"),
        )
        .select(
            F.col("renewal_of_lease_id").alias("lease_id"),
            F.col("earliest.lease_id").alias("successor_lease_id"),
            F.col("earliest.lease_start_date").alias("successor_start_date"),
            F.col("earliest.tenant_id").alias("successor_tenant_id"),
            "successor_signed_date",
        )
    )
    return leases.join(successors, "lease_id", "left")
