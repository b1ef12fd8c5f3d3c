"""Reconciliation and data quality checks for the financial and leasing reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.functions.numbers import ONE_CENT, to_money, money_sum, shortfall
from rentroll.ledger.reconciliation import receivable_discrepancy
from rentroll.operators.combine import cross_join_aggregates

# The condition that each financial control verifies.
CONTROL_PURPOSES = {
    "gl_journal_balance": "Debits equal credits in each journal.",
    "ar_subledger_balance": "Each lease's receivable is its charges less credits, write-offs and cash.",
    "payment_allocation_control": "No posted payment is applied beyond its amount.",
    "collection_rate_bounds": "No property collects more in a month than it billed.",
    "cash_receipts_to_payments": "Cash debited in the ledger matches the posted payments.",
    "ar_control_account": "The ledger's receivables match tenant balances plus other income.",
    "rental_revenue_to_charges": "Rent revenue in the ledger matches the rent billed.",
    "financial_mart_to_gl": "Reported revenue and expense match the ledger.",
}

LEASING_CONTROL_LABELS = {
    "ar_reconciliation": "Tenant balances add up",
    "source_freshness": "Leases are up to date",
}


def financial_controls(
    *,
    ledger: DataFrame,
    charges: DataFrame,
    journals: DataFrame,
    receivables: DataFrame,
    payments: DataFrame,
    financials: DataFrame,
    collections: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Run eight control checks across the ledger, the three reconciliations and the financial marts.

    Each input is aggregated once to produce all the totals the checks need from it.
    """
    totals = cross_join_aggregates(
        _aggregate_ledger_totals(ledger, clock),
        journals.agg(
            _row_level_check(
                F.col("reconciliation_status") == "unbalanced",
                F.abs("balance_difference"),
            ).alias("journals")
        ),
        receivables.agg(
            _row_level_check(
                receivable_discrepancy() > ONE_CENT, receivable_discrepancy()
            ).alias("receivables"),
            money_sum("ending_ar_balance").alias("tenant_receivables"),
        ),
        payments.agg(
            _row_level_check(
                F.col("unapplied_amount") < 0, shortfall("unapplied_amount")
            ).alias("payments"),
            money_sum("payment_amount").alias("cash_received"),
        ),
        collections.agg(
            _row_level_check(
                ~F.col("collection_rate").between(0, 1),
                shortfall("outstanding_charge_balance"),
            ).alias("rates")
        ),
        charges.filter(
            (F.col("charge_type") == "rent")
            & (F.col("posted_at") <= timestamp_ntz_literal(clock.cutoff))
        ).agg(money_sum("net_charge_amount").alias("rent_billed")),
        financials.agg(
            money_sum("operating_revenue").alias("mart_revenue"),
            money_sum("operating_expense").alias("mart_expense"),
        ),
    )
    checks = {
        "gl_journal_balance": F.col("journals"),
        "ar_subledger_balance": F.col("receivables"),
        "payment_allocation_control": F.col("payments"),
        "collection_rate_bounds": F.col("rates"),
        "cash_receipts_to_payments": _control_total_check(
            "gl_cash_debits - cash_received"
        ),
        # Other income is included in ledger receivables but not in any tenant balance.
        "ar_control_account": _control_total_check(
            "gl_receivables - tenant_receivables - gl_other_income"
        ),
        "rental_revenue_to_charges": _control_total_check(
            "gl_rent - rent_billed", compared=3
        ),
        "financial_mart_to_gl": _control_total_check(
            "mart_revenue - gl_revenue", "mart_expense - gl_expense"
        ),
    }
    check_results = F.array(
        *(
            check.withField("check_id", F.lit(check_id))
            for check_id, check in checks.items()
        )
    )
    passed = (F.col("exception_count") == 0) & (F.col("difference_amount") <= ONE_CENT)
    return totals.select(F.inline(check_results)).select(
        "check_id",
        "checked_row_count",
        "exception_count",
        "difference_amount",
        F.when(passed, "pass").otherwise("fail").alias("check_status"),
    )


def leasing_controls(
    receivables: DataFrame, leases: DataFrame, clock: Clock
) -> DataFrame:
    """Check that every tenant balance reconciles and that the latest lease load falls on the as-of date."""
    mismatch_count = F.count_if(receivable_discrepancy() > ONE_CENT)
    balance_check = receivables.agg(
        F.lit("ar_reconciliation").alias("check_id"),
        F.when(mismatch_count == 0, "pass").otherwise("fail").alias("check_status"),
        F.count("*").alias("check_value"),
        F.format_string(
            "%d of %d lease balances differ from their components.",
            mismatch_count,
            F.count("*"),
        ).alias("detail"),
    )
    last_loaded_at = F.max("source_loaded_at")
    freshness_message = F.concat(
        F.lit("The newest lease arrived at "), last_loaded_at.cast("string"), F.lit(".")
    )
    freshness_check = leases.agg(
        F.lit("source_freshness").alias("check_id"),
        F.when(last_loaded_at.cast("date") == clock.as_of, "pass")
        .otherwise("warning")
        .alias("check_status"),
        F.lit(1).cast("long").alias("check_value"),
        F.coalesce(freshness_message, F.lit("No valid lease has arrived.")).alias(
            "detail"
        ),
    )
    return balance_check.unionByName(freshness_check)


def _aggregate_ledger_totals(ledger: DataFrame, clock: Clock) -> DataFrame:
    account_code = F.col("account_code")
    account_type = F.col("account_type")
    net_debit = F.col("debits") - F.col("credits")
    account_totals = (
        ledger.filter(F.col("posting_date") <= clock.as_of)
        .groupBy(account_code, account_type)
        .agg(
            money_sum("debit_amount").alias("debits"),
            money_sum("credit_amount").alias("credits"),
        )
    )
    return account_totals.agg(
        money_sum("debits", account_code == "ASSET_CASH").alias("gl_cash_debits"),
        money_sum(net_debit, account_code == "ASSET_AR").alias("gl_receivables"),
        money_sum(-net_debit, account_code == "REV_OTHER").alias("gl_other_income"),
        money_sum(-net_debit, account_code == "REV_RENT").alias("gl_rent"),
        money_sum(-net_debit, account_type == "revenue").alias("gl_revenue"),
        money_sum(net_debit, account_type == "expense").alias("gl_expense"),
    )


def _row_level_check(is_exception: Column, difference: Column) -> Column:
    """Build an aggregate expression for the result of a check evaluated on every row."""
    return _check_result(F.count("*"), F.count_if(is_exception), money_sum(difference))


def _control_total_check(*difference_exprs: str, compared: int = 2) -> Column:
    """Build the result of a control total check, with one exception if any difference exceeds one cent."""
    abs_differences = [F.abs(F.expr(expr)) for expr in difference_exprs]
    return _check_result(
        F.lit(compared),
        F.array_max(F.array(*abs_differences)) > ONE_CENT,
        sum(abs_differences),
    )


def _check_result(
    checked_count: Column, exception_count: Column, difference: Column
) -> Column:
    return F.struct(
        checked_count.cast("long").alias("checked_row_count"),
        exception_count.cast("long").alias("exception_count"),
        to_money(difference).alias("difference_amount"),
    )
