"""Revenue waterfall from gross potential rent to collected rent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.finance.statements import PROPERTY_MONTH_KEYS
from rentroll.functions.dates import timestamp_ntz_literal, month_of, month_starts
from rentroll.functions.numbers import to_money, money_sum, percent

_UNIT_MONTH_KEYS = ["unit_id", "performance_month"]


def rent_revenue_waterfall(
    properties: DataFrame,
    units: DataFrame,
    bills: DataFrame,
    balances: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Break down potential rent into losses and collected rent per property and month.

    Potential rent is the market rent of the units rentable on the first of the month. `bills` holds contractual
    rent, and `balances` holds actual charges with their allocated payments. Both are joined at unit-month grain.
    Potential rent minus the five losses equals collected rent; a loss is negative when the contracted, billed
    or paid amount exceeds the preceding step.
    """
    ownership_periods = properties.selectExpr(
        "property_id", "active_from AS owned_from", "active_to AS owned_to"
    )
    months = month_starts(
        F.greatest("active_from", "owned_from", F.lit(clock.history_start)),
        F.least("active_to", "owned_to", F.lit(clock.as_of)),
    )
    unit_months = (
        units.filter("is_rentable")
        .join(ownership_periods, "property_id")
        .withColumn("performance_month", F.explode(months))
    )
    amount_cols = (
        "charge_amount",
        "approved_credit_amount",
        "net_charge_amount",
        "allocated_payment_amount",
    )
    rent_charges = (
        balances.filter(
            (F.col("charge_type") == "rent")
            & (F.col("posted_at") <= timestamp_ntz_literal(clock.cutoff))
        )
        .groupBy("unit_id", month_of("due_date").alias("performance_month"))
        .agg(*(money_sum(amount_col).alias(amount_col) for amount_col in amount_cols))
    )
    lease_rents = bills.selectExpr(
        "unit_id", "due_date AS performance_month", "amount AS lease_rent"
    )

    potential_rent = money_sum("market_rent")
    collected_rent = money_sum("allocated_payment_amount")
    return (
        unit_months.join(lease_rents, _UNIT_MONTH_KEYS, "left")
        .join(rent_charges, _UNIT_MONTH_KEYS, "left")
        .groupBy(PROPERTY_MONTH_KEYS)
        .agg(
            F.count("*").alias("active_rentable_units"),
            F.count("lease_rent").alias("leased_units"),
            potential_rent.alias("potential_rent"),
            money_sum("market_rent", F.col("lease_rent").isNull()).alias(
                "vacancy_loss"
            ),
            money_sum(F.col("market_rent") - F.col("lease_rent")).alias(
                "loss_to_lease"
            ),
            to_money(money_sum("lease_rent") - money_sum("charge_amount")).alias(
                "unbilled_rent"
            ),
            money_sum("approved_credit_amount").alias("concessions"),
            to_money(money_sum("net_charge_amount") - collected_rent).alias(
                "unpaid_rent"
            ),
            collected_rent.alias("collected_rent"),
            percent(collected_rent, potential_rent).alias("economic_occupancy_pct"),
        )
    )
