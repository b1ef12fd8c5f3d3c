"""Union, join and aggregation helpers that avoid cross joins and windows over unbounded partitions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Lookup entries take tens of bytes each, so this threshold keeps a broadcast within about 50 MB.
BROADCAST_ENTRIES = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row with all of their columns."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty ones, counted in a single stage."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = literal_table(
        spark, "table_name string, row_count int", [(name, 0) for name in tables]
    )
    row_markers = [df.select(F.lit(name), F.lit(1)) for name, df in tables.items()]
    return (
        reduce(DataFrame.union, row_markers, zero_counts)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def broadcast_if_small(
    lookup: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Count a narrow lookup table's entries and add a broadcast hint if it is small. Larger ones use a shuffle join."""
    entry_count = (
        lookup.count()
        if entries_per_row is None
        else lookup.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return F.broadcast(lookup) if entry_count <= BROADCAST_ENTRIES else lookup


def rows_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to a batch of keys. The table is shuffled only if the batch is too large to broadcast.

    The min/max key range is pushed down to the scan, which skips most of a table whose IDs increase over time.
    """
    keys, key_cols = keys.distinct(), keys.columns
    key_stats = keys.agg(
        F.count("*"),
        *(F.array(F.min(name), F.max(name)).alias(name) for name in key_cols),
    ).first()
    for name in key_cols:
        df = df.filter(F.col(name).between(*key_stats[name]))
    keys = F.broadcast(keys) if key_stats[0] <= BROADCAST_ENTRIES else keys
    return df.join(keys, key_cols, "left_semi").select(df.columns)


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the same keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but Spark would reuse the aggregation's partitioning. An extra join key, derived from the first,
    forces a new shuffle. It is almost always false, so it adds very little to the compressed shuffle size.
    """
    left, right = (
        df.withColumn("_derived", F.hash(keys[0]) == 0) for df in (rows, aggregated)
    )
    return left.join(right, [*keys, "_derived"], how).drop("_derived")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular key value.

    A window would send an entire group to one task, so the aggregates are combined map-side and joined
    back instead. The null-safe join condition also forces a separate shuffle of the aggregates, which lets
    Spark split a skewed group (see `join_aggregated`). `rows` is read twice.
    """
    group_keys = [F.col(key).alias(f"_group_{key}") for key in keys]
    group_totals = rows.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_group_{key}")) for key in keys]
    return rows.join(group_totals, join_condition).drop(
        *(f"_group_{key}" for key in keys)
    )
