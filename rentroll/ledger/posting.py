"""Generate accounting entries: monthly rent bills and month-end journals."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.facts import net_charge_amount, deduplicate_charges
from rentroll.clock import Clock
from rentroll.functions.columns import map_lookup
from rentroll.functions.dates import month_starts
from rentroll.functions.numbers import to_money, money_sum
from rentroll.ledger.reconciliation import journal_reconciliation
from rentroll.operators.combine import union_by_name
from rentroll.sources.tables import Table


class PostingRule(NamedTuple):
    debit: str
    credit: str


# Debit and credit accounts for each kind of monthly activity.
POSTING_RULES = {
    "RENT": PostingRule(debit="ASSET_AR", credit="REV_RENT"),
    "OTHER": PostingRule(debit="ASSET_AR", credit="REV_OTHER"),
    "CASH": PostingRule(debit="ASSET_CASH", credit="ASSET_AR"),
    "EXP_REPAIRS": PostingRule(debit="EXP_REPAIRS", credit="ASSET_CASH"),
}
_POSTING_KIND_BY_CHARGE_TYPE = {"rent": "RENT", "other_income": "OTHER"}


class UnbalancedJournalError(ValueError):
    """Raised when a journal's debits and credits differ. Nothing is posted."""


def bill_monthly_rent(leases: DataFrame, clock: Clock) -> DataFrame:
    """Generate one full rent charge per unit and month, using the earliest lease active on the first of the month."""
    billing_dates = month_starts(
        F.greatest("lease_start_date", F.lit(clock.history_start)),
        F.least("lease_end_date", F.lit(clock.as_of)),
    )
    earliest_lease = F.min(
        F.struct(
            "lease_start_date", "lease_id", "property_id", "tenant_id", "monthly_rent"
        )
    )
    return (
        leases.filter("unit_id IS NOT NULL")
        .withColumn("due_date", F.explode(billing_dates))
        .groupBy("unit_id", "due_date")
        .agg(earliest_lease.alias("lease"))
        .select(
            F.concat_ws(
                "-", F.lit("RENT"), "unit_id", _accounting_period("due_date")
            ).alias("charge_id"),
            "unit_id",
            "due_date",
            "lease.lease_id",
            "lease.property_id",
            "lease.tenant_id",
            F.lit("rent").alias("charge_type"),
            F.col("lease.monthly_rent").alias("amount"),
            (
                F.col("due_date").cast("timestamp_ntz") + F.expr("INTERVAL 5 MINUTES")
            ).alias("posted_at"),
        )
    )


def insert_new_bills(bills: DataFrame, target_table: Table) -> DataFrame:
    """Append bills with a new `charge_id` and return the full table. Existing bills are never updated."""
    if target_table.exists():
        bills = bills.join(target_table.read(), "charge_id", "left_anti")
    target_table.append(bills)
    return target_table.read()


def month_end_journals(
    charges: DataFrame, payments: DataFrame, work_orders: DataFrame, clock: Clock
) -> DataFrame:
    """Build two-line journals from each property's monthly billing, cash and repair totals, skipping zero totals.

    `charges` should include valid charges without a lease, since some income belongs directly to the property.
    """
    billed_charges = deduplicate_charges(
        charges.filter(F.col("charge_type").isin(*_POSTING_KIND_BY_CHARGE_TYPE))
    )
    posted_payments = payments.filter("payment_status = 'posted'")
    activity = union_by_name(
        [
            _select_posting_activity(
                billed_charges,
                map_lookup("charge_type", _POSTING_KIND_BY_CHARGE_TYPE),
                "due_date",
                net_charge_amount(),
            ),
            _select_posting_activity(
                posted_payments, F.lit("CASH"), "payment_date", F.col("payment_amount")
            ),
            _select_posting_activity(
                work_orders, F.lit("EXP_REPAIRS"), "opened_at", F.col("total_cost")
            ),
        ]
    )
    month_ends = clock.history_month_ends
    totals = (
        activity.filter(
            F.col("property_id").isNotNull()
            & F.col("posting_date").between(month_ends[0], month_ends[-1])
        )
        .groupBy("property_id", "posting_date", "kind")
        .agg(money_sum("amount").alias("total"))
        .filter("total != 0")
    )
    is_debit = F.col("is_debit")
    debit_account = map_lookup(
        "kind", {kind: rule.debit for kind, rule in POSTING_RULES.items()}
    )
    credit_account = map_lookup(
        "kind", {kind: rule.credit for kind, rule in POSTING_RULES.items()}
    )
    return totals.withColumn("is_debit", F.explode(F.lit([True, False]))).select(
        F.concat_ws(
            "-", F.lit("J"), "property_id", _accounting_period("posting_date"), "kind"
        ).alias("journal_id"),
        F.when(is_debit, debit_account).otherwise(credit_account).alias("account_code"),
        "property_id",
        "posting_date",
        to_money(F.when(is_debit, F.col("total")).otherwise(0)).alias("debit_amount"),
        to_money(F.when(is_debit, 0).otherwise(F.col("total"))).alias("credit_amount"),
    )


def post_journals(journal_lines: DataFrame, target_table: Table) -> DataFrame:
    """Stage the journals, validate that each staged journal balances exactly, then overwrite the target table."""
    draft = target_table.draft(journal_lines)
    unbalanced_count = (
        journal_reconciliation(draft.rows).filter("balance_difference != 0").count()
    )
    if unbalanced_count:
        raise UnbalancedJournalError(
            f"{unbalanced_count} journals in {draft.folder} do not balance"
        )
    return draft.publish()


def _select_posting_activity(
    df: DataFrame, kind: Column, date_col: str, amount: Column
) -> DataFrame:
    month_end = F.last_day(F.col(date_col).cast("date"))
    return df.select(
        "property_id",
        month_end.alias("posting_date"),
        kind.alias("kind"),
        amount.alias("amount"),
    )


def _accounting_period(date_col: str) -> Column:
    """Return the month of a date as a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)
