"""Append-only bucketed lookup tables. A lookup shuffles only the batch's keys, never the stored data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators.combine import union_by_name
from rentroll.sources import files
from rentroll.sources.tables import Manifest, Table

_BUCKET_COUNT_NAME = "_buckets"


class BucketedTable(Table):
    """An append-only table bucketed by `key`. Each write uses the current shuffle partition count as its bucket count."""

    def __init__(self, table: Table, key: str):
        super().__init__(table.spark, table.path, table.releases)
        self.key = key

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column DataFrame `keys_df`."""
        keys_df, schema_ddl = (
            keys_df.toDF(self.key).dropna().distinct(),
            self.read().schema.toDDL(),
        )

        def read_matching_rows(folder: str) -> DataFrame:
            num_buckets = int(
                files.read_text(self.spark, f"{folder}/{_BUCKET_COUNT_NAME}")
            )
            table_ddl = f"({schema_ddl}) USING parquet CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS"
            with _temporary_table_name(self.spark) as table_name:
                self.spark.sql(
                    f"CREATE TABLE {table_name} {table_ddl} LOCATION :folder",
                    args={"folder": folder},
                )
                bucketed_df = self.spark.table(table_name)
            return bucketed_df.join(
                keys_df.repartition(num_buckets, self.key).hint("shuffle_hash"),
                self.key,
                "left_semi",
            )

        return union_by_name(map(read_matching_rows, self.live_folders()))

    def _store(self, df: DataFrame, folder: str, manifest: Manifest) -> None:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(num_buckets, self.key).write.bucketBy(
            num_buckets, self.key
        )
        with _temporary_table_name(self.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder)
        files.write_text(self.spark, f"{folder}/{_BUCKET_COUNT_NAME}", str(num_buckets))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the data files.
    """
    table_name = f"rentroll_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
