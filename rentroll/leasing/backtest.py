"""Backtest of the occupancy forecast against actuals, as of each historical month end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.clock import FORECAST_MONTHS, Clock
from rentroll.functions.dates import date_array, month_number
from rentroll.functions.numbers import zero_if_null, percent
from rentroll.leasing.scenario import (
    estimate_occupancy_recovery,
    estimate_leasing_behavior,
)
from rentroll.sources.scratch import materialize

_BACKTEST_KEYS = ["as_of_date"]
_FORECAST_KEYS = ["property_id", "month_end_date", *_BACKTEST_KEYS]


def backtest_occupancy_scenario(
    *,
    properties: DataFrame,
    leases: DataFrame,
    exposed_leases: DataFrame,
    renewals: DataFrame,
    vacancies: DataFrame,
    actuals: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Compare each historical forecast with actual occupancy, adding the mean absolute error per forecast horizon.

    `exposed_leases` holds the leases eligible for expiration reporting, with their `successor_signed_date`.
    All as-of dates are computed in one pass by exploding each fact across the dates on which it was known.
    """
    as_of = F.col("as_of_date")
    month_end = F.col("month_end_date")
    month_ends = date_array(
        [day for day in clock.history_month_ends if day <= clock.as_of]
    )
    horizon_end = F.add_months(as_of, FORECAST_MONTHS)
    is_in_horizon = (month_end > as_of) & (month_end <= horizon_end)

    def explode_as_of_dates(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn("as_of_date", F.explode(month_ends)).filter(condition)

    lease_months = leases.withColumn("month_end_date", F.explode(month_ends))
    lease_months = lease_months.filter(
        "month_end_date BETWEEN lease_start_date AND lease_end_date AND unit_id IS NOT NULL"
    )
    signings = lease_months.groupBy("property_id", "unit_id", month_end).agg(
        F.min("signed_date").alias("signed_date")
    )
    committed = (
        explode_as_of_dates(signings, is_in_horizon & (F.col("signed_date") <= as_of))
        .groupBy(_FORECAST_KEYS)
        .count()
    )

    behavior = estimate_leasing_behavior(
        explode_as_of_dates(properties, F.lit(True)),
        explode_as_of_dates(renewals, F.col("lease_end_date") <= as_of),
        explode_as_of_dates(vacancies, F.col("vacancy_end_date") < as_of),
        by=_BACKTEST_KEYS,
    )
    lease_start = F.col("lease_start_date")
    lease_end = F.col("lease_end_date")
    expirations = explode_as_of_dates(
        exposed_leases,
        (lease_start <= as_of) & (lease_end > as_of) & (lease_end <= horizon_end),
    )
    is_mitigated = (F.col("successor_signed_date") <= as_of).eqNullSafe(True)
    expirations = expirations.withColumns(
        {"expiration_date": lease_end, "is_mitigated": is_mitigated}
    )
    recovery = estimate_occupancy_recovery(
        expirations,
        behavior,
        F.filter(month_ends, lambda day: day <= horizon_end),
        _BACKTEST_KEYS,
    )

    active_units = F.col("active_rentable_units")
    committed_units = zero_if_null("count")
    forecasts = (
        explode_as_of_dates(actuals, is_in_horizon)
        .join(committed, _FORECAST_KEYS, "left")
        .join(recovery, _FORECAST_KEYS, "left")
    )
    forecasts = forecasts.select(
        as_of,
        "property_id",
        month_end.alias("forecast_month_end"),
        (month_number(month_end) - month_number(as_of)).alias("horizon_months"),
        percent(committed_units, active_units).alias("committed_occupancy_pct"),
        percent(
            F.least(committed_units + zero_if_null("expected"), active_units),
            active_units,
        ).alias("base_scenario_occupancy_pct"),
        percent("occupied_units", active_units).alias("actual_occupancy_pct"),
    )
    return _with_horizon_errors(materialize(forecasts))


def _with_horizon_errors(forecasts: DataFrame) -> DataFrame:
    errors = forecasts.groupBy("horizon_months").agg(
        F.expr(
            "avg(abs(committed_occupancy_pct - actual_occupancy_pct)) AS horizon_committed_error"
        ),
        F.expr(
            "avg(abs(base_scenario_occupancy_pct - actual_occupancy_pct)) AS horizon_scenario_error"
        ),
    )
    # Safe to broadcast: `errors` has only one row per forecast horizon.
    return forecasts.join(F.broadcast(errors), "horizon_months").select(
        *forecasts.columns, *errors.columns[1:]
    )
