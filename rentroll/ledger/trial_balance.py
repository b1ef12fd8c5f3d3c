"""Compute the monthly trial balance from the general ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.dates import month_of, month_starts
from rentroll.functions.numbers import ONE_CENT, to_money, money_sum

_ACCOUNT_KEYS = ["property_id", "account_code"]
_MOVEMENT_COLUMNS = ("entry_count", "debit_amount", "credit_amount")


def monthly_trial_balance(ledger: DataFrame, clock: Clock) -> DataFrame:
    """Return each account's monthly balances from its first posting, and whether the property's accounts sum to zero.

    Entries before the history window form the opening balance of its first month, and balances are not reset
    at year end. The ledger is scanned and aggregated once, so each window partition holds only one row per
    month of an account, or one row per account code.
    """
    first_month = clock.history_month_ends[0].replace(day=1)
    in_history = F.col("posting_date") >= first_month
    net_debit = F.col("debit_amount") - F.col("credit_amount")
    monthly_totals = (
        ledger.filter(F.col("posting_date") <= clock.as_of)
        .groupBy(
            *_ACCOUNT_KEYS,
            F.greatest(month_of("posting_date"), F.lit(first_month)).alias(
                "posted_month"
            ),
        )
        .agg(
            F.count_if(in_history).alias("entry_count"),
            money_sum("debit_amount", in_history).alias("debit_amount"),
            money_sum("credit_amount", in_history).alias("credit_amount"),
            money_sum(net_debit).alias("change"),
        )
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("posted_month")
    valid_until = F.coalesce(
        F.date_sub(F.lead("posted_month").over(account_window), 1), F.lit(clock.as_of)
    )
    has_postings = F.col("period_month") == F.col("posted_month")
    monthly_balances = (
        monthly_totals.withColumns(
            {
                "closing_balance": to_money(F.sum("change").over(account_window)),
                "until": valid_until,
            }
        )
        .withColumn("period_month", F.explode(month_starts("posted_month", "until")))
        .withColumns(
            {
                name: F.when(has_postings, F.col(name)).otherwise(0)
                for name in _MOVEMENT_COLUMNS
            }
        )
    )
    imbalance = to_money(
        F.sum("closing_balance").over(Window.partitionBy("property_id", "period_month"))
    )
    return monthly_balances.select(
        *_ACCOUNT_KEYS,
        "period_month",
        "entry_count",
        to_money(F.col("closing_balance") - net_debit).alias("opening_balance"),
        "debit_amount",
        "credit_amount",
        "closing_balance",
        imbalance.alias("property_imbalance"),
    ).withColumn("is_balanced", F.abs("property_imbalance") <= ONE_CENT)
