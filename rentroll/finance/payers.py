"""Approximate distinct counts of paying tenants per market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_property
from rentroll.clock import Clock
from rentroll.functions.dates import month_number, month_of
from rentroll.functions.numbers import money_sum

# 2^14 registers give a standard error below 1% in a sketch of at most 16 KB.
_HLL_LG_CONFIG_K = 14


def estimate_paying_tenants(
    payments: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Aggregate posted payments by market and month, and estimate monthly and trailing 12-month distinct payers.

    Each month is aggregated into a HyperLogLog sketch. The trailing estimate is the union of at most
    12 sketches, so no payment is read or shuffled more than once.
    """
    posted_payments = payments.filter(
        (F.col("payment_status") == "posted")
        & (F.col("payment_date") <= clock.as_of)
        & F.col("tenant_id").isNotNull()
    )
    monthly_totals = (
        join_property(posted_payments, properties, "market_id")
        .groupBy("market_id", month_of("payment_date").alias("payment_month"))
        .agg(
            F.count("*").alias("payment_count"),
            money_sum("payment_amount").alias("payment_amount"),
            F.hll_sketch_agg(F.xxhash64("tenant_id"), _HLL_LG_CONFIG_K).alias("payers"),
        )
    )
    trailing_12m_window = (
        Window.partitionBy("market_id")
        .orderBy(month_number("payment_month"))
        .rangeBetween(-11, 0)
    )
    return monthly_totals.withColumns(
        {
            "paying_tenants": F.hll_sketch_estimate("payers"),
            "paying_tenants_12m": F.hll_sketch_estimate(
                F.hll_union_agg("payers").over(trailing_12m_window)
            ),
        }
    ).drop("payers")
