"""Occupancy forecast: units committed under signed leases, plus expected renewals and re-leasing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.dates import date_array
from rentroll.functions.numbers import zero_if_null, percent, ratio
from rentroll.leasing.occupancy import compute_month_end_capacity
from rentroll.operators.combine import union_by_name, with_group_totals

# Fallback values used when neither the property nor its segment (market and class) has any history.
DEFAULT_RENEWAL_RATE = 0.75
DEFAULT_VACANCY_DAYS = 30.0

METHOD_DESCRIPTION = "Units under a signed lease, plus the expiring ones that past renewals and vacancies suggest will be full."

_PROPERTY_MONTH_KEYS = ["property_id", "month_end_date"]


def occupancy_scenario(
    *,
    properties: DataFrame,
    units: DataFrame,
    leases: DataFrame,
    renewals: DataFrame,
    vacancies: DataFrame,
    expirations: DataFrame,
    clock: Clock,
    default_renewal_rate: float = DEFAULT_RENEWAL_RATE,
    default_vacancy_days: float = DEFAULT_VACANCY_DAYS,
) -> DataFrame:
    """Forecast committed and expected occupancy per property at each month end in the forecast horizon.

    For each lease that will have expired without a successor, the base scenario adds the probability
    that it is renewed or the unit is re-leased by that month end.
    """
    month_ends = date_array(clock.forecast_month_ends)
    behavior = estimate_leasing_behavior(
        properties, renewals, vacancies, default_renewal_rate, default_vacancy_days
    )
    active = F.col("active_rentable_units")
    committed = zero_if_null("committed")
    expected = zero_if_null("expected")
    base_scenario = F.least(committed + expected, active)
    return (
        compute_month_end_capacity(properties, units, clock.forecast_month_ends)
        .filter(active > 0)
        .join(
            _count_committed_units(leases, month_ends, clock),
            _PROPERTY_MONTH_KEYS,
            "left",
        )
        .join(
            estimate_occupancy_recovery(expirations, behavior, month_ends),
            _PROPERTY_MONTH_KEYS,
            "left",
        )
        .select(
            "property_id",
            F.col("month_end_date").alias("forecast_month_end"),
            active,
            committed.alias("committed_occupied_units"),
            percent(committed, active).alias("committed_occupancy_pct"),
            zero_if_null("unresolved").alias("unresolved_expired_units"),
            expected.alias("expected_occupied_from_unresolved"),
            base_scenario.alias("base_scenario_occupied_units"),
            percent(base_scenario, active).alias("base_scenario_occupancy_pct"),
        )
    )


def _count_committed_units(
    leases: DataFrame, month_ends: Column, clock: Clock
) -> DataFrame:
    """Count distinct units under a signed lease per property and month end, using lease dates only."""
    return (
        leases.filter(
            (F.col("signed_date") <= clock.as_of)
            & (F.col("lease_end_date") > clock.as_of)
        )
        .withColumn("month_end_date", F.explode(month_ends))
        .filter("month_end_date BETWEEN lease_start_date AND lease_end_date")
        .groupBy(_PROPERTY_MONTH_KEYS)
        .agg(F.count_distinct("unit_id").alias("committed"))
    )


def estimate_leasing_behavior(
    properties: DataFrame,
    renewals: DataFrame,
    vacancies: DataFrame,
    default_renewal_rate: float = DEFAULT_RENEWAL_RATE,
    default_vacancy_days: float = DEFAULT_VACANCY_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate each property's renewal rate and mean vacancy, falling back to its market and class, then the defaults.

    `by` lists additional grouping columns, which must be present in all three DataFrames.
    """
    segment_keys = ["market_id", "property_class", *by]
    keys = ["property_id", *segment_keys]
    history = (
        union_by_name(
            [
                properties.select(keys),
                renewals.select(*keys, "is_renewal"),
                vacancies.select(*keys, "vacancy_days"),
            ]
        )
        .groupBy(keys)
        .agg(
            F.count_if("is_renewal").alias("renewed"),
            F.count("is_renewal").alias("finished"),
            F.sum("vacancy_days").alias("days_vacant"),
            F.count("vacancy_days").alias("episodes"),
        )
    )
    with_segment_stats = with_group_totals(
        history,
        segment_keys,
        segment_rate=ratio(F.sum("renewed"), F.sum("finished")),
        segment_days=ratio(F.sum("days_vacant"), F.sum("episodes")),
    )
    has_segment = F.col("market_id").isNotNull() & F.col("property_class").isNotNull()
    return with_segment_stats.select(
        "property_id",
        *by,
        F.coalesce(
            ratio("renewed", "finished"), F.when(has_segment, F.col("segment_rate"))
        ).alias("renewal_rate"),
        F.coalesce(
            ratio("days_vacant", "episodes"), F.when(has_segment, F.col("segment_days"))
        ).alias("vacancy_days"),
    ).fillna(
        {"renewal_rate": default_renewal_rate, "vacancy_days": default_vacancy_days}
    )


def estimate_occupancy_recovery(
    expirations: DataFrame,
    behavior: DataFrame,
    month_ends: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count unmitigated leases expired by each month end and estimate how many of their units will be occupied."""
    days_vacant = F.datediff("month_end_date", "expiration_date")
    renewal_rate = F.col("renewal_rate")
    relet_probability = F.least(
        zero_if_null(ratio(days_vacant, "vacancy_days")), F.lit(1.0)
    )
    return (
        expirations.filter("NOT is_mitigated")
        .groupBy("property_id", "expiration_date", *by)
        .count()
        .join(behavior, ["property_id", *by])
        .withColumn("month_end_date", F.explode(month_ends))
        .filter(days_vacant > 0)
        .groupBy(*_PROPERTY_MONTH_KEYS, *by)
        .agg(
            F.sum("count").alias("unresolved"),
            F.sum(
                F.col("count") * (renewal_rate + (1 - renewal_rate) * relet_probability)
            ).alias("expected"),
        )
    )
