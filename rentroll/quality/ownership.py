"""Audit for records booked to a property outside its ownership period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import is_active_on
from rentroll.functions.numbers import to_money
from rentroll.operators.combine import broadcast_if_small, union_by_name


def ownership_periods(properties: DataFrame) -> DataFrame:
    """Return each property's ownership period, broadcast if small so records can be checked without a shuffle."""
    return broadcast_if_small(
        properties.select("property_id", "active_from", "active_to")
    )


def find_records_outside_ownership(
    df: DataFrame, periods: DataFrame, date_col: str
) -> DataFrame:
    """Return records dated outside their property's ownership period, with that period. Skips unknown properties."""
    return df.join(periods, "property_id").filter(~is_active_on(F.col(date_col)))


def inactive_property_activity(
    *,
    ledger: DataFrame,
    charges: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    periods: DataFrame
) -> DataFrame:
    """Return records of any type or status dated before a property's purchase or after its sale, with the gap in days."""
    activity_df = union_by_name(
        [
            _select_activity(
                ledger,
                "gl_facts",
                "gl_entry_id",
                "posting_date",
                "debit_amount - credit_amount",
                "journal_id",
            ),
            _select_activity(
                charges, "charge_facts", "charge_id", "charge_date", "charge_amount"
            ),
            _select_activity(
                payments,
                "payment_facts",
                "payment_id",
                "payment_date",
                "payment_amount",
            ),
            _select_activity(
                orders, "work_order_facts", "work_order_id", "opened_at", "total_cost"
            ),
        ]
    )
    days_early = F.datediff("active_from", "activity_date")
    days_late = F.datediff("activity_date", "active_to")
    return find_records_outside_ownership(activity_df, periods, "activity_date").select(
        *activity_df.columns,
        F.when(days_early > 0, "before_ownership")
        .otherwise("after_ownership")
        .alias("finding"),
        F.greatest(days_early, days_late).alias("days_outside"),
    )


def _select_activity(
    df: DataFrame,
    table_name: str,
    key_col: str,
    date_col: str,
    amount_expr: str,
    *extra_cols: str
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key_col).alias("record_id"),
        "property_id",
        *extra_cols,
        F.col(date_col).cast("date").alias("activity_date"),
        to_money(F.expr(amount_expr)).alias("amount"),
    )
