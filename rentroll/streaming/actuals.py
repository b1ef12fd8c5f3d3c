"""Streaming aggregation of ledger lines into monthly actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.facts import EXCLUDED_JOURNALS, gl_facts
from rentroll.finance.statements import (
    PROPERTY_MONTH_KEYS,
    select_operating_lines,
    sum_for_account_type,
)
from rentroll.functions.numbers import to_money
from rentroll.sources.scratch import materialize
from rentroll.streaming.runner import MAX_BATCH_BYTES, StreamJob


def stream_ledger_actuals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    excluded_journals: Sequence[str] = EXCLUDED_JOURNALS,
) -> DataFrame:
    """Maintain revenue, expense and NOI per property and month. Late lines update the month they were posted to."""
    job = StreamJob("ledger_actuals", spark, source_dir, target_dir, max_batch_bytes)
    revenue = sum_for_account_type("actual_amount", "revenue")
    expense = sum_for_account_type("actual_amount", "expense")
    totals_df = (
        select_operating_lines(gl_facts(job.valid("gl_entries"), excluded_journals))
        .groupBy(PROPERTY_MONTH_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            revenue.alias("operating_revenue"),
            expense.alias("operating_expense"),
            to_money(revenue - expense).alias("noi"),
            F.max("source_loaded_at").alias("source_loaded_at"),
        )
    )
    actuals_table = job.table("ledger_actuals")

    def upsert_batch(updates_df: DataFrame, _batch_id: str) -> None:
        # Join to properties after aggregating, so a large property cannot skew the join. Materialize the
        # batch first because a join may stop reading early, which would leave the state uncommitted.
        matched_df = materialize(updates_df).join(
            job.portfolio.property_dim, "property_id", "left_semi"
        )
        actuals_table.upsert(matched_df, PROPERTY_MONTH_KEYS)

    job.run(totals_df, upsert_batch)
    return actuals_table.read()
