"""Spark session defaults that the jobs depend on, and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BATCH_DEFAULTS = {
    # Adaptive query execution handles skewed join keys. Unless forced, Spark skips this optimization when
    # a downstream aggregation would reuse the join's partitioning, as most fact table rollups do.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

PORTFOLIO_DEFAULTS = {
    # Spark sizes partitions by compressed bytes, and ID-heavy rows are about 20x larger in memory.
    # With the defaults of 128 MB and 64 MB, a task's sort or hash table grows to gigabytes and spills to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Zstandard compresses IDs better than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Use only in a dedicated session, since this changes `upper` and `lower` for every query in it.
STANDALONE_SESSION_CONF = {
    # JVM case mapping is sufficient for code columns; ICU's tables take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

MAX_CONCURRENT_JOBS = 16


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default config value that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables do not leave the cluster idle.

    On failure, queued jobs are cancelled and the first exception is raised after running jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
