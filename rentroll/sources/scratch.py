"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import DataFrame, SparkSession

from rentroll.sources import files

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = f"{_shared_root(spark)}/rentroll-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. They must not be read afterwards."""
    token = _scoped_scratch_paths.set(folders := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in folders:
            files.remove_temporary_folder(spark, folder)


def materialize(table: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in the `reader` session if given or else its own.

    This truncates the lineage like a checkpoint. Because the copy is Parquet, downstream queries also
    get column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    spark = reader or table.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def checkpoint(table: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning and row order must be preserved exactly."""
    spark_context = table.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        # Use a fresh contextvars context, since this folder must outlive any `temporary_scratch` block.
        spark_context.setCheckpointDir(
            Context().run(scratch_folder, table.sparkSession)
        )
    return table.checkpoint()


def _shared_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*])?", spark_context.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
