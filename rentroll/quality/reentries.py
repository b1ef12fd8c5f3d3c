"""Detect duplicate records re-entered under a new ID. Cleaning does not remove them, so reports double-count them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.numbers import to_money
from rentroll.operators.combine import join_aggregated, union_by_name
from rentroll.operators.screening import split_by_suspect_keys
from rentroll.sources.scratch import materialize


class DuplicateRule(NamedTuple):
    """A table's primary key, plus the columns and optional amount column that must match for rows to be duplicates."""

    key: str
    columns: Sequence[str]
    amount: str | None = None


DUPLICATE_RULES = {
    "charge_facts": DuplicateRule(
        "charge_id", ["lease_id", "charge_type", "due_date"], "charge_amount"
    ),
    "payment_facts": DuplicateRule(
        "payment_id",
        ["property_id", "tenant_id", "payment_date", "payment_status"],
        "payment_amount",
    ),
    "allocation_facts": DuplicateRule(
        "payment_allocation_id",
        ["payment_id", "charge_id", "allocation_date"],
        "allocated_amount",
    ),
    "status_event_facts": DuplicateRule(
        "status_event_id",
        ["work_order_id", "work_order_status", "event_at", "event_sequence"],
    ),
}


def find_duplicate_entries(df: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return each duplicate row with the ID of its original: the earliest loaded, with ties broken by smallest key.

    Rows with a null in any match column are ignored. To find candidates, only a hash of each row is shuffled;
    rows that share a hash are then compared exactly. There is no pairwise self-join: each group's original is
    found with map-side aggregation, and only groups with more than one row are joined back.
    """
    match_cols = [*rule.columns, *filter(None, [rule.amount])]
    selected_cols = dict.fromkeys(
        [rule.key, *match_cols, "property_id", "source_loaded_at"]
    )
    hashed_df = materialize(
        df.select(*selected_cols).dropna(subset=match_cols)
    ).withColumn("_hash", F.xxhash64(*match_cols))
    candidates_df = split_by_suspect_keys(
        hashed_df,
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
    ).suspect
    original_id = F.min(F.struct("source_loaded_at", rule.key))[rule.key].alias(
        "original_record_id"
    )
    groups_df = (
        candidates_df.groupBy(match_cols)
        .agg(original_id, F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        join_aggregated(candidates_df, groups_df, match_cols)
        .filter(F.col(rule.key) != F.col("original_record_id"))
        .select(
            F.col(rule.key).alias("record_id"),
            "original_record_id",
            "group_size",
            "property_id",
            to_money(rule.amount or F.lit(None)).alias("amount"),
            "source_loaded_at",
        )
    )


def reentered_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `DUPLICATE_RULES` to each table and union the duplicates, tagged by `table_name`. Empty if there are none."""
    duplicates_by_table = {
        name: find_duplicate_entries(df, DUPLICATE_RULES[name])
        for name, df in tables.items()
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in duplicates_by_table.items()
    )
