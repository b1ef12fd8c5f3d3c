"""Reconciling journals, receivables and cash."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.facts import CHARGE_JOIN_KEYS, is_writeoff
from rentroll.clock import Clock
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.functions.numbers import ONE_CENT, to_money, money_sum, zero_if_null
from rentroll.sources.schemas import LINEAGE_COLUMNS
from rentroll.sources.scratch import materialize

LEASE_ACCOUNT_KEYS = ["property_id", "tenant_id", "lease_id"]


def journal_reconciliation(ledger: DataFrame) -> DataFrame:
    """Debits against credits per journal, property and date; a journal balances within one cent."""
    difference = to_money(F.sum("debit_amount") - F.sum("credit_amount"))
    return ledger.groupBy("journal_id", "property_id", "posting_date").agg(
        F.count("*").alias("entry_count"),
        money_sum("debit_amount").alias("total_debit_amount"),
        money_sum("credit_amount").alias("total_credit_amount"),
        difference.alias("balance_difference"),
        F.when(F.abs(difference) <= ONE_CENT, "balanced")
        .otherwise("unbalanced")
        .alias("reconciliation_status"),
    )


def charge_balances(
    charges: DataFrame, allocations: DataFrame, as_of: date
) -> DataFrame:
    """Each charge once, with the number and sum of its allocations dated by `as_of`.

    The join itself holds an allocation to its charge's tenant and property, so `allocations` may be
    the paid allocations as well as the allocation facts, which saves a pass over the charges.
    """
    return _join_allocation_totals(charges, allocations, as_of, "left")


def matched_cash(charges: DataFrame, paid: DataFrame, as_of: date) -> DataFrame:
    """The `charge_balances`, plus a row that `is_stray` for each payer and charge id whose cash settles no charge."""
    matched = _join_allocation_totals(
        charges.withColumn("is_stray", F.lit(False)), paid, as_of, "full"
    )
    return matched.fillna(True, "is_stray")


def drop_unmatched_allocations(
    paid: DataFrame, matched: DataFrame, as_of: date
) -> DataFrame:
    """The paid allocations dated by `as_of` that settle a charge, found without joining the charges again."""
    # Once written, the stray keys have a known size; if they are few, no allocation is shuffled.
    strays = materialize(matched.filter("is_stray").select(CHARGE_JOIN_KEYS).dropna())
    dated = paid.filter(F.col("allocation_date") <= as_of)
    return dated.dropna(subset=CHARGE_JOIN_KEYS).join(
        strays, CHARGE_JOIN_KEYS, "left_anti"
    )


def _join_allocation_totals(
    charges: DataFrame, allocations: DataFrame, as_of: date, how: str
) -> DataFrame:
    cash = (
        allocations.filter(F.col("allocation_date") <= as_of)
        .groupBy(CHARGE_JOIN_KEYS)
        .agg(
            F.count("*").alias("allocation_count"),
            money_sum("allocated_amount").alias("allocated_payment_amount"),
        )
    )
    balances = charges.drop(*LINEAGE_COLUMNS).join(cash, CHARGE_JOIN_KEYS, how)
    return balances.withColumns(
        {
            name: zero_if_null(name)
            for name in ("allocation_count", "allocated_payment_amount")
        }
    )


def with_receipts(charges: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each charge once, with its cash as a list for `balance_on`. The list has at most one entry per day."""
    receipts = (
        allocations.groupBy(*CHARGE_JOIN_KEYS, "allocation_date")
        .agg(money_sum("allocated_amount").alias("amount"))
        .groupBy(CHARGE_JOIN_KEYS)
        .agg(F.collect_list(F.struct("allocation_date", "amount")).alias("receipts"))
    )
    return charges.join(receipts, CHARGE_JOIN_KEYS, "left")


def balance_on(day: Column) -> Column:
    """What was still owed at the end of a day, on a charge that carries its receipts."""
    received = F.filter("receipts", lambda receipt: receipt.allocation_date <= day)
    paid = F.aggregate(
        received,
        to_money(F.lit(0)),
        lambda total, receipt: to_money(total + receipt.amount),
    )
    return F.col("net_charge_amount") - zero_if_null(paid)


def is_booked(clock: Clock) -> Column:
    """Whether a charge is both due and posted by the reporting cutoff."""
    return (F.col("due_date") <= clock.as_of) & (
        F.col("posted_at") <= timestamp_ntz_literal(clock.cutoff)
    )


def is_received(clock: Clock) -> Column:
    """Whether a payment is posted, and was so by the reporting cutoff."""
    return (F.col("payment_status") == "posted") & (
        F.col("posted_at") <= timestamp_ntz_literal(clock.cutoff)
    )


def receivable_from_components() -> Column:
    """What a receivable must be: gross charges less credits, write-offs and cash."""
    return to_money(
        F.expr(
            "gross_charge_amount - approved_credit_amount - writeoff_amount - allocated_payment_amount"
        )
    )


def receivable_discrepancy() -> Column:
    """How far a stored receivable is from what its components say."""
    return F.abs(F.col("ending_ar_balance") - receivable_from_components())


def receivables_reconciliation(balances: DataFrame, clock: Clock) -> DataFrame:
    """The ending receivable of each property, tenant and lease, with the amounts that make it up."""
    return (
        balances.filter(is_booked(clock))
        .groupBy(LEASE_ACCOUNT_KEYS)
        .agg(
            F.min("charge_date").alias("first_charge_date"),
            F.max("due_date").alias("latest_due_date"),
            F.count("*").alias("charge_count"),
            money_sum(F.when(is_writeoff(), 0).otherwise(F.col("charge_amount"))).alias(
                "gross_charge_amount"
            ),
            money_sum("approved_credit_amount").alias("approved_credit_amount"),
            money_sum("writeoff_amount").alias("writeoff_amount"),
            money_sum("allocated_payment_amount").alias("allocated_payment_amount"),
        )
        .withColumn("ending_ar_balance", receivable_from_components())
    )


def payment_reconciliation(
    payments: DataFrame, allocations: DataFrame, clock: Clock
) -> DataFrame:
    """How much of each posted payment is applied; one cent too much makes it overallocated."""
    posted = payments.filter(is_received(clock))
    applied = (
        allocations.filter(F.col("allocation_date") <= clock.as_of)
        .groupBy("payment_id")
        .agg(money_sum("allocated_amount").alias("applied"))
    )
    unapplied = to_money(F.col("payment_amount") - zero_if_null("applied"))
    return posted.join(applied, "payment_id", "left").select(
        "payment_id",
        "property_id",
        "tenant_id",
        "payment_date",
        "payment_amount",
        zero_if_null("applied").alias("allocated_amount"),
        unapplied.alias("unapplied_amount"),
        F.when(unapplied < 0, "overallocated")
        .otherwise("reconciled")
        .alias("reconciliation_status"),
    )
