"""Dimension table builders. Inputs must already have passed their source's row-level validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.dates import is_active_on, month_of
from rentroll.sources.schemas import LINEAGE_COLUMNS

PROPERTY_ATTRIBUTES = ("property_name", "market_id", "property_class")
_ACTIVE_RANGE = ("active_from", "active_to")
_BENCHMARK_DETAILS = {
    **dict.fromkeys(
        (
            "county_name",
            "state_code",
            "benchmark_label",
            "benchmark_source_url",
            *LINEAGE_COLUMNS,
        ),
        "string",
    ),
    "source_loaded_at": "timestamp_ntz",
}


def property_dim(properties: DataFrame, clock: Clock) -> DataFrame:
    """Build the property dimension, including sold and future properties, flagging those owned on the as-of date."""
    is_active = is_active_on(F.lit(clock.as_of)).alias("is_active")
    return properties.select(
        "property_id",
        *PROPERTY_ATTRIBUTES,
        "stated_unit_count",
        *_ACTIVE_RANGE,
        is_active,
        *LINEAGE_COLUMNS
    )


def known_units(units: DataFrame, properties: DataFrame) -> DataFrame:
    """Return units of valid properties, with all source columns plus the property name and market."""
    return join_property(units, properties, "property_name", "market_id")


def unit_dim(units: DataFrame) -> DataFrame:
    """Build the unit dimension from units of valid properties, including retired and unrentable units."""
    return units.select(
        "unit_id",
        "property_id",
        "unit_number",
        "market_rent",
        "is_rentable",
        *_ACTIVE_RANGE,
        *LINEAGE_COLUMNS
    )


def tenant_dim(tenants: DataFrame) -> DataFrame:
    """Build the tenant dimension, including tenants without a lease."""
    return tenants.select("tenant_id", "tenant_name", "created_date", *LINEAGE_COLUMNS)


def vendor_dim(vendors: DataFrame) -> DataFrame:
    """Build the vendor dimension, including inactive vendors."""
    return vendors.select("vendor_id", "vendor_name", *_ACTIVE_RANGE, *LINEAGE_COLUMNS)


def rent_benchmark_dim(benchmarks: DataFrame) -> DataFrame:
    """Build the rent benchmark dimension, keyed by market, fiscal year and bedrooms. Missing detail columns are null."""
    benchmark_key = F.concat_ws("|", "market_id", "fiscal_year", "bedrooms")
    detail_columns = [
        (
            F.col(name)
            if name in benchmarks.columns
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in _BENCHMARK_DETAILS.items()
    ]
    return benchmarks.select(
        benchmark_key.alias("benchmark_key"),
        "market_id",
        "bedrooms",
        "fiscal_year",
        "fmr_amount",
        *detail_columns
    )


def calendar_days(spark: SparkSession, clock: Clock) -> DataFrame:
    """Build the date dimension, with one row per day of the history and forecast periods."""
    day = F.col("date_key")
    day_count = (clock.forecast_end - clock.history_start).days + 1
    days = spark.range(day_count, numPartitions=1).select(
        F.date_add(F.lit(clock.history_start), F.col("id").cast("int")).alias(
            "date_key"
        )
    )
    return days.withColumns(
        {
            "calendar_year": F.year(day),
            "calendar_quarter": F.quarter(day),
            "month_number": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "month_start_date": month_of(day),
            "month_end_date": F.last_day(day),
            "iso_day_of_week": F.weekday(day) + 1,
            "is_weekend": F.weekday(day) >= 5,
            "is_analytics_cutoff": day == clock.as_of,
        }
    )


def join_property(df: DataFrame, properties: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to valid properties, adding the given property attributes."""
    return df.join(properties.select("property_id", *attributes), "property_id")


def join_unit(df: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join to known units on unit and property id, adding the unit number and property name."""
    join_keys = ["unit_id", "property_id"]
    return df.join(units.select(*join_keys, "unit_number", "property_name"), join_keys)


def join_tenant(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Inner join to valid tenants, adding the tenant name."""
    return df.join(tenants.select("tenant_id", "tenant_name"), "tenant_id")
