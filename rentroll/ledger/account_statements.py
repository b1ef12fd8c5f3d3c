"""Tenant account statements: charges, write-offs and payments in date order, with a running balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.facts import is_writeoff
from rentroll.clock import Clock
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.functions.numbers import to_money
from rentroll.operators.combine import union_by_name
from rentroll.operators.running import with_running_maxima, with_running_sums

_ACCOUNT_KEYS = ["property_id", "tenant_id"]
# Sort order for items with the same date.
_ITEM_TYPES = ["charge", "writeoff", "payment"]


def account_statements(
    charges: DataFrame, payments: DataFrame, clock: Clock
) -> DataFrame:
    """Build numbered statement lines per property and tenant from the items posted by the cutoff.

    Payments count in full, whether or not they are allocated. While the balance is positive, `owing_since`
    is the date it last rose above zero. Large accounts are distributed across tasks to avoid skew.
    """
    charge_items = charges.withColumn(
        "item_type", F.when(is_writeoff(), "writeoff").otherwise("charge")
    ).selectExpr(
        "item_type",
        "charge_id AS record_id",
        *_ACCOUNT_KEYS,
        "lease_id",
        "due_date AS item_date",
        "net_charge_amount - writeoff_amount AS amount",
        "posted_at",
    )
    payment_items = payments.filter("payment_status = 'posted'").selectExpr(
        "'payment' AS item_type",
        "payment_id AS record_id",
        *_ACCOUNT_KEYS,
        "payment_date AS item_date",
        "-payment_amount AS amount",
        "posted_at",
    )
    is_posted = (F.col("item_date") <= clock.as_of) & (
        F.col("posted_at") <= timestamp_ntz_literal(clock.cutoff)
    )
    items = (
        union_by_name([charge_items, payment_items])
        .filter(is_posted)
        .dropna(subset=_ACCOUNT_KEYS)
        .drop("posted_at")
    )
    items = items.withColumns(
        {
            "turn": F.array_position(F.lit(_ITEM_TYPES), F.col("item_type")),
            "line": F.lit(1),
        }
    )
    lines = with_running_sums(
        items,
        _ACCOUNT_KEYS,
        ["item_date", "turn", "record_id"],
        line_number="line",
        balance="amount",
    )

    debt_start_date = F.expr(
        "if(balance > 0 AND balance - amount <= 0, item_date, NULL)"
    )
    forward_filled = with_running_maxima(
        lines.withColumn("since", debt_start_date),
        _ACCOUNT_KEYS,
        ["line_number"],
        since="since",
    )
    return forward_filled.select(
        "item_type",
        "record_id",
        *_ACCOUNT_KEYS,
        "lease_id",
        "line_number",
        "item_date",
        to_money("amount").alias("amount"),
        to_money("balance").alias("running_balance"),
        F.when(F.col("balance") > 0, F.col("since")).alias("owing_since"),
    )
