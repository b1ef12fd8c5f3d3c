"""Shared source, checkpoint and sink handling for the streaming jobs."""

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.staging import normalize
from rentroll.cleaning.validation import filter_valid_rows
from rentroll.clock import DEFAULT_AS_OF
from rentroll.operators.combine import union_by_name
from rentroll.plans.portfolio import Portfolio
from rentroll.session import apply_defaults
from rentroll.sources import files
from rentroll.sources.extracts import stream_extract
from rentroll.sources.scratch import materialize, temporary_scratch
from rentroll.sources.tables import Table
from rentroll.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 64 * 1024**3

_LAYER = "streaming"

# Without a watermark, state grows with the number of keys, so store it on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A named streaming job over a folder of extracts. `portfolio` provides its small static lookup tables."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None,
        max_batch_bytes: int,
        as_of: date = DEFAULT_AS_OF,
    ):
        apply_defaults(spark, _STATE_STORE_DEFAULTS)
        self.spark = spark
        self.portfolio = Portfolio.from_folder(spark, source_dir, as_of)
        self._name = name
        self._source_dir = source_dir
        self._max_batch_bytes = max_batch_bytes
        self._warehouse = Warehouse(spark, target_dir)

    def staged(self, source: str, at_once: bool = False) -> DataFrame:
        """Return a stream of a source's normalized rows. With `at_once`, a run's first batch reads all new files."""
        max_bytes = None if at_once else self._max_batch_bytes
        return normalize(
            stream_extract(self.spark, self._source_dir, source, max_bytes), source
        )

    def valid(self, source: str, at_once: bool = False) -> DataFrame:
        """Return a stream of the rows that pass the source's validation rules."""
        return filter_valid_rows(self.staged(source, at_once), source)

    def table(self, name: str) -> Table:
        return self._warehouse.table(_LAYER, name)

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, str], None],
        checkpoint_name: str = "progress",
    ) -> None:
        """Process all available files, calling `sink` with each micro-batch's new or updated rows and its batch ID.

        After a failure, the last batch is replayed with the same ID, so the sink must be idempotent.
        If the first run finds no files, the sink is called once with an empty batch to create the tables.
        """
        checkpoint_dir, is_first_run = self._own_folder(checkpoint_name)
        processed_batches = []

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with temporary_scratch(self.spark):
                sink(batch_df, f"batch{batch_number}")
            processed_batches.append(batch_number)

        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if is_first_run and not processed_batches:
            sink(self._no_rows(stream), "")

    def run_together(
        self,
        streams: Mapping[str, DataFrame],
        sink: Callable[..., None],
        checkpoint_name: str = "progress",
    ) -> None:
        """Like `run`, for several streams in one query. `sink` gets the batch ID and each stream's rows by keyword."""

        def split_batch(batch_df: DataFrame, batch_id: str) -> None:
            # Read back in the main session: the stream's session has no AQE, so it cannot split skewed partitions.
            materialized_df = materialize(batch_df, self.spark)
            sink(
                batch_id,
                **{
                    name: materialized_df.filter(F.col(name).isNotNull()).select(
                        f"{name}.*"
                    )
                    for name in streams
                },
            )

        self.run(
            union_by_name(
                stream.select(F.struct("*").alias(name))
                for name, stream in streams.items()
            ),
            split_batch,
            checkpoint_name,
        )

    def relay(
        self, streams: Mapping[str, DataFrame], combine: Callable[..., DataFrame]
    ) -> DataFrame:
        """Run the streams in one query, apply `combine` to each micro-batch, and return the output as a new stream.

        Without watermarks a query supports only one stateful operator, so a second must read the first one's files.
        """
        output_dir, _ = self._own_folder("relayed")

        def write_batch(batch_id: str, **batch_dfs: DataFrame) -> None:
            if not files.glob_paths(self.spark, output_dir, f"of_{batch_id}"):
                temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
                combine(**batch_dfs).write.parquet(temp_path)
                files.rename(self.spark, temp_path, f"{output_dir}/of_{batch_id}")

        self.run_together(streams, write_batch, "relay_progress")
        schema = combine(
            **{name: self._no_rows(stream) for name, stream in streams.items()}
        ).schema
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self._max_batch_bytes
        )
        return reader.parquet(f"{output_dir}/of_*")

    def _own_folder(self, suffix: str) -> tuple[str, bool]:
        """Get or create a job folder that persists across runs. Return its path and whether it was just created."""
        versioned_folder = self._warehouse.folder(_LAYER, f"{self._name}_{suffix}")
        is_new = not versioned_folder.exists()
        if is_new:
            versioned_folder.commit(versioned_folder.next_folder())
        return versioned_folder.live_folders()[-1], is_new

    def _no_rows(self, stream: DataFrame) -> DataFrame:
        return self.spark.createDataFrame([], stream.schema)


def running_min_by_key(key: str, *streams: DataFrame) -> DataFrame:
    """Return the running minimum of every non-key column, for each key present in a micro-batch.

    The values are kept in the state store and fetched by key. Passing a stream of rows and a stream of keys thus
    gives a lookup that scans no history, and hot keys are partially aggregated before the shuffle.
    """
    union_df = union_by_name(streams).filter(F.col(key).isNotNull())
    return union_df.groupBy(key).agg(
        *(F.min(name).alias(name) for name in union_df.columns if name != key)
    )
