"""Aging of unpaid rent, on the as-of date and at historical month ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_tenant, join_unit
from rentroll.clock import Clock, month_end
from rentroll.functions.dates import date_array
from rentroll.functions.numbers import to_money, money_sum
from rentroll.ledger.reconciliation import balance_on, with_receipts


def aging_bucket(days_past_due: Column) -> Column:
    """Map days past due to an aging bucket label."""
    return (
        F.when(days_past_due <= 0, "current")
        .when(days_past_due <= 30, "1-30")
        .when(days_past_due <= 60, "31-60")
        .when(days_past_due <= 90, "61-90")
        .otherwise("90+")
    )


def delinquency_aging(
    balances: DataFrame, known_units: DataFrame, tenants: DataFrame, clock: Clock
) -> DataFrame:
    """Return rent charges that are due and not fully paid, without netting write-offs or overpayments on other charges."""
    outstanding_balance = to_money(
        F.col("net_charge_amount") - F.col("allocated_payment_amount")
    )
    unpaid_charges = _filter_rent_due_by(balances, clock.as_of).filter(
        outstanding_balance > 0
    )
    days_past_due = F.datediff(F.lit(clock.as_of), "due_date")
    return join_tenant(join_unit(unpaid_charges, known_units), tenants).select(
        "charge_id",
        "property_id",
        "property_name",
        "unit_id",
        "unit_number",
        "lease_id",
        "tenant_id",
        "tenant_name",
        "due_date",
        "net_charge_amount",
        "allocated_payment_amount",
        outstanding_balance.alias("outstanding_balance"),
        days_past_due.alias("days_past_due"),
        aging_bucket(days_past_due).alias("aging_bucket"),
    )


def aging_history(
    charges: DataFrame,
    allocations: DataFrame,
    units: DataFrame,
    tenants: DataFrame,
    month_ends: Sequence[date],
) -> DataFrame:
    """Compute a point-in-time aging report per property and bucket for each month end, in a single pass.

    Balances never increase, so charges settled by their first reporting month end are filtered out
    before exploding by date.
    """
    if not month_ends or any(day != month_end(day) for day in month_ends):
        raise ValueError(
            f"Aging history needs one or more month ends, not {list(month_ends)}"
        )
    first_report_date = F.greatest(F.last_day("due_date"), F.lit(min(month_ends)))
    as_of = F.col("as_of_date")
    unpaid_charges = (
        with_receipts(_filter_rent_due_by(charges, max(month_ends)), allocations)
        .filter(balance_on(first_report_date) > 0)
        .join(units, ["unit_id", "property_id"], "left_semi")
        .join(tenants, "tenant_id", "left_semi")
        .withColumn("as_of_date", F.explode(date_array(sorted(set(month_ends)))))
        .withColumn("balance", balance_on(as_of))
        .filter((F.col("due_date") <= as_of) & (F.col("balance") > 0))
    )
    return unpaid_charges.groupBy(
        as_of,
        "property_id",
        aging_bucket(F.datediff(as_of, "due_date")).alias("aging_bucket"),
    ).agg(
        F.count("*").alias("charge_count"),
        F.count_distinct("tenant_id").alias("tenant_count"),
        money_sum("balance").alias("outstanding_balance"),
    )


def _filter_rent_due_by(charges: DataFrame, as_of: date) -> DataFrame:
    return charges.filter(
        (F.col("charge_type") == "rent") & (F.col("due_date") <= as_of)
    )
