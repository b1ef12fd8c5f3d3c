"""Spark session defaults that the operators rely on. None of them affects results."""

from pyspark.sql import SparkSession

from rentroll.session import BATCH_DEFAULTS, apply_defaults

# The JVM and Python hold several off-heap copies of each Arrow batch, and text data fills batches to any size limit.
_ARROW_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def prepare_session(spark: SparkSession) -> None:
    """Apply the defaults for any settings that the user has not already configured."""
    apply_defaults(spark, BATCH_DEFAULTS | _ARROW_BATCH_DEFAULTS)
