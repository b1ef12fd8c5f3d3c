"""Filter rows by their position in their source files, without shuffling document text.

An operator selects rows from a narrow table that holds each row's `place` (file hash and row index). The
selected positions are encoded as bitmaps, one bit per row of a file, and broadcast to the scans.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.documents import pack_document
from rentroll.sources.scratch import materialize

# A Spark bitmap covers this many rows in 4 KB, so one broadcast batch is 64 MB and covers up to half a billion rows.
_BITMAP_ROWS = 32_768
WAVE_BITMAPS = 16_384


def placed(documents: DataFrame) -> DataFrame:
    """Pack each row into a `document` struct and add `place`, a unique row position that is stable across reads.

    Input that is not a direct Parquet scan is materialized first.
    """
    parquet_df = documents if _is_parquet_scan(documents) else materialize(documents)
    metadata = parquet_df.metadataColumn("_metadata")
    return pack_document(
        parquet_df,
        place=F.struct(
            F.xxhash64(metadata.file_path).alias("file"),
            metadata.row_index.alias("row"),
        ),
    )


class RowBitmapFilter:
    """Filters rows by whether their `place` appears in a given DataFrame.

    The bitmaps are counted and broadcast in batches of about `WAVE_BITMAPS`. Each batch reads only its
    own files and is materialized before the next one starts.
    """

    def __init__(self, positions_df: DataFrame):
        bitmap = F.bitmap_construct_agg(F.col("place.row") % _BITMAP_ROWS)
        self._bitmaps = materialize(
            positions_df.groupBy(_bitmap_key().alias("stretch")).agg(
                bitmap.alias("bitmap")
            )
        )
        self._waves = self._bitmaps.count() // WAVE_BITMAPS + 1

    def marked(self, df: DataFrame) -> DataFrame:
        return self._filtered(df, _is_bit_set())

    def unmarked(self, df: DataFrame) -> DataFrame:
        return self._filtered(df, ~_is_bit_set())

    def _filtered(self, df: DataFrame, condition: Column) -> DataFrame:
        def filter_batch(start_hash: int, end_hash: int) -> DataFrame:
            in_batch = F.col("stretch.file").between(start_hash, end_hash - 1)
            batch_df = df.withColumn("stretch", _bitmap_key()).filter(in_batch)
            joined_df = batch_df.join(
                F.broadcast(self._bitmaps.filter(in_batch)), "stretch", "left"
            )
            return joined_df.filter(condition).select(df.columns)

        # Files are keyed by path hash, so splitting the 64-bit range evenly gives balanced batches.
        bounds = [2**64 * i // self._waves - 2**63 for i in range(self._waves + 1)]
        batches = [filter_batch(*hash_range) for hash_range in pairwise(bounds)]
        return (
            batches[0]
            if len(batches) == 1
            else reduce(DataFrame.union, map(materialize, batches))
        )


def _bitmap_key() -> Column:
    return F.struct(
        "place.file", F.expr(f"place.row div {_BITMAP_ROWS}").alias("number")
    )


def _is_bit_set() -> Column:
    byte_sql = f"int(conv(hex(substr(bitmap, int(place.row % {_BITMAP_ROWS} div 8) + 1, 1)), 16, 10))"
    return F.expr(f"getbit({byte_sql}, int(place.row % 8)) <=> 1")


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
