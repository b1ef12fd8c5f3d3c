"""Pre-filters that avoid shuffling a whole large table when only a few of its rows need it."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators.combine import union_by_name
from rentroll.sources import files
from rentroll.sources.scratch import materialize

# Up to this total file size, shuffling or broadcasting a table is cheaper than the extra jobs needed to avoid it.
SMALL_BYTES = 4 << 20
# Broadcasting this many 64-bit hashes takes about 130 MB.
MOST_SUSPECT_KEYS = 2_000_000


class ScreenedRows(NamedTuple):
    """A DataFrame split into rows known to have no suspect key (`clear`) and all other rows (`suspect`)."""

    clear: DataFrame
    suspect: DataFrame


def is_small(rows: DataFrame) -> bool:
    """Return whether the input files total at most `SMALL_BYTES`, ignoring column pruning."""
    file_sizes = (files.size(rows.sparkSession, path) for path in rows.inputFiles())
    return all(total <= SMALL_BYTES for total in accumulate(file_sizes))


def shuffled_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a fact table, unless it is small.

    Spark decides whether to broadcast from the compressed size of the selected columns. IDs compress so
    well that it would otherwise broadcast millions of them through the driver.
    """
    return rows if is_small(rows) else rows.hint("merge")


def find_unmatched_keys(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys in `rows` that are missing from `parents`, with their row count as `occurrences`.

    An anti join would shuffle every row. Aggregating instead combines equal keys map-side, which avoids skew.
    """
    all_keys = union_by_name(
        [
            rows.select(*keys).dropna(),
            parents.select(*keys, F.lit(True).alias("_owned")),
        ]
    )
    key_counts = all_keys.groupBy(*keys).agg(
        F.count("*").alias("occurrences"), F.max("_owned").alias("_owned")
    )
    return key_counts.filter("_owned IS NULL").drop("_owned")


def split_by_suspect_keys(rows: DataFrame, *suspect_keys: DataFrame) -> ScreenedRows:
    """Split `rows`, without shuffling them, by whether they may match a key in any of `suspect_keys`.

    Each `suspect_keys` DataFrame contains only key columns, named as in `rows`; matching is null-safe. Keys are
    compared by hash, so suspect rows may be false positives and still need an exact check. If the table is
    small, or there are too many keys to broadcast, every row is returned as suspect.
    """
    all_suspect = ScreenedRows(rows.limit(0), rows)
    if is_small(rows):
        return all_suspect
    hashes = materialize(
        union_by_name(
            keys_df.select(F.xxhash64("*").alias("hash")) for keys_df in suspect_keys
        ).distinct()
    )
    if hashes.count() > MOST_SUSPECT_KEYS:
        return all_suspect
    joined = rows
    match_columns = [f"_suspect_{index}" for index in range(len(suspect_keys))]
    for match_column, keys_df in zip(match_columns, suspect_keys, strict=True):
        joined = joined.join(
            F.broadcast(hashes.toDF(match_column)),
            F.xxhash64(*keys_df.columns) == F.col(match_column),
            "left",
        )
    is_clear = F.coalesce(*match_columns).isNull()
    return ScreenedRows(
        joined.filter(is_clear).drop(*match_columns),
        materialize(joined.filter(~is_clear).drop(*match_columns)),
    )
