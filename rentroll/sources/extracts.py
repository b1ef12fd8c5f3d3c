"""Readers for source extracts. Each extract is a single file or a directory at `<folder>/<source>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentroll.sources import files
from rentroll.sources.schemas import RENT_BENCHMARKS, SCHEMAS, SOURCES, get_column_types
from rentroll.sources.scratch import materialize


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing from `df`."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def list_delivered_sources(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Return the twelve required sources, plus rent benchmarks if that extract exists in `folder`."""
    return (
        (*SOURCES, RENT_BENCHMARKS)
        if files.glob_paths(spark, folder, f"{RENT_BENCHMARKS}.parquet")
        else SOURCES
    )


def read_extract(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return spark.read.schema(SCHEMAS[source]).parquet(f"{folder}/{source}.parquet")


def read_raw_extract(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read an extract using the merged schema of its files.

    Raises `MissingColumnsError`, naming the file or source and the columns, if a non-empty file lacks required columns.
    """
    path = f"{folder}/{source}.parquet"
    required_cols = list(get_column_types(source))
    raw_df = spark.read.option("mergeSchema", True).parquet(path)
    require_columns(raw_df, required_cols, source)
    if len(raw_df.inputFiles()) > 1 and (
        invalid_file := _find_file_with_missing_columns(
            raw_df.select(required_cols), path
        )
    ):
        raise MissingColumnsError(
            f"{invalid_file.file} lacks required columns: {', '.join(sorted(invalid_file.names))}"
        )
    return raw_df


def stream_extract(
    spark: SparkSession, folder: str, source: str, max_batch_bytes: int | None
) -> DataFrame:
    """Read an extract as a file stream. Each micro-batch contains at least one whole file."""
    if not files.glob_paths(spark, folder, f"{source}.parquet"):
        raise FileNotFoundError(
            f"{folder} has no extract {source}; an empty folder will do until files arrive"
        )
    # The braces turn the path into a glob; without one, the file stream source accepts only a directory.
    pattern = f"{folder}/{{{source}.parquet}}"
    rate_limit_options = (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS[source])
        .options(**rate_limit_options)
        .parquet(pattern)
    )


def get_file_metadata(df: DataFrame) -> DataFrame:
    """Return the `path`, `length` and `modified` time of each input file of `df`, without opening the files."""
    files_df = df.sparkSession.read.format("binaryFile").load(df.inputFiles())
    return files_df.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def compute_file_fingerprint(df: DataFrame) -> str:
    """Return a short hash that changes when an input file of `df` is added, removed or rewritten."""
    return str(
        get_file_metadata(df)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modified")))
        .first()[0]
    )


def conform_to_schema(df: DataFrame, source: str) -> DataFrame:
    """Cast any DataFrame to the source's schema, matching columns by name.

    A missing column raises immediately. A value that does not fit its target type fails the job that reads it.
    """
    column_types = get_column_types(source)
    require_columns(df, list(column_types), source)
    return df.select(
        *(
            _strict_cast(df.schema[name], data_type, source)
            for name, data_type in column_types.items()
        )
    )


def _find_file_with_missing_columns(df: DataFrame, path: str) -> Row | None:
    """Return the first `file` with missing columns and their `names`, or None. The check runs on the executors.

    Spark fills a column missing from a file with its default value, normally null. Re-reading only the all-null
    columns with non-null defaults distinguishes missing columns from those that really contain only nulls.
    """
    all_null_df = materialize(_find_all_null_columns(df))
    candidate_fields = [
        df.schema[name] for (name,) in all_null_df.select("name").distinct().collect()
    ]
    if not candidate_fields:
        return None
    reader_with_defaults = df.sparkSession.read.schema(
        StructType([_with_default(field) for field in candidate_fields])
    )
    missing_df = all_null_df.subtract(
        _find_all_null_columns(reader_with_defaults.parquet(path))
    )
    return (
        missing_df.groupBy("file")
        .agg(F.collect_list("name").alias("names"))
        .orderBy("file")
        .first()
    )


def _find_all_null_columns(df: DataFrame) -> DataFrame:
    """Return a (`file`, `name`) row for each column that is entirely null within a file."""
    counts_df = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *(F.count(c).alias(c) for c in df.columns)
    )
    return (
        counts_df.unpivot("file", df.columns, "name", "filled")
        .filter("filled = 0")
        .drop("filled")
    )


def _with_default(field: StructField) -> StructField:
    data_type = field.dataType.simpleString()
    default_expr = "CAST('{}' AS {})".format(
        "2000-01-01" if data_type.startswith(("date", "timestamp")) else "0", data_type
    )
    return StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": default_expr}
    )


def _strict_cast(field: StructField, target_type: str, source: str) -> Column:
    value = F.col(field.name)
    if field.dataType.simpleString() == target_type:
        return value
    converted = value.try_cast(target_type)
    if not isinstance(field.dataType, StringType):
        is_valid_cast = converted.try_cast(field.dataType) == value
    elif target_type.startswith("decimal"):
        is_valid_cast = converted == value.try_cast("decimal(38,18)")
    else:
        is_valid_cast = converted.isNotNull()
    error_message = F.concat(
        F.lit(f"{source}.{field.name} does not fit {target_type}: "),
        value.cast("string"),
    )
    return (
        F.when(value.isNull() | is_valid_cast, converted)
        .otherwise(F.raise_error(error_message))
        .alias(field.name)
    )
