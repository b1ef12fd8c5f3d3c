"""Comparison of active lease rents with benchmarks by market and bedroom count."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import rent_benchmark_dim
from rentroll.clock import Clock
from rentroll.functions.numbers import zero_if_null, ratio
from rentroll.operators.ranking import exact_quantile
from rentroll.sources.tables import Table

# Fair market rents are conventionally set at the 40th percentile of a market's rents.
BENCHMARK_QUANTILE = Fraction(2, 5)

_SEGMENT_KEYS = ["market_id", "bedrooms"]


def build_asking_rent_benchmarks(known_units: DataFrame, clock: Clock) -> DataFrame:
    """Build a benchmark dimension from the portfolio's asking rents, as a fallback for published benchmarks."""
    units = known_units.filter("market_id IS NOT NULL AND bedrooms >= 0")
    rents = exact_quantile(
        units, _SEGMENT_KEYS, "market_rent", BENCHMARK_QUANTILE, row_id="unit_id"
    )
    metadata_cols = {
        "fiscal_year": F.lit(clock.as_of.year),
        "benchmark_label": F.lit("Own asking rents"),
    }
    return rent_benchmark_dim(
        rents.withColumnRenamed("market_rent", "fmr_amount").withColumns(metadata_cols)
    )


def publish_benchmarks(benchmarks: DataFrame, target_table: Table) -> DataFrame:
    """Overwrite the benchmark dimension and return the stored rows. Raise ValueError on duplicate keys."""
    draft = target_table.draft(benchmarks)
    if not draft.rows.groupBy("benchmark_key").count().filter("count > 1").isEmpty():
        raise ValueError(
            f"The benchmarks in {draft.folder} repeat a market, fiscal year and bedroom count"
        )
    return draft.publish()


def rent_benchmark_comparison(
    benchmarks: DataFrame, known_units: DataFrame, leases: DataFrame, clock: Clock
) -> DataFrame:
    """Compare each benchmark for the as-of year with the rents of active leases in its segment."""
    benchmarks = benchmarks.filter(F.col("fiscal_year") == clock.as_of.year)
    active_leases = leases.filter(
        F.lit(clock.as_of).between(F.col("lease_start_date"), F.col("lease_end_date"))
    )
    rents = active_leases.join(known_units, "unit_id").join(benchmarks, _SEGMENT_KEYS)
    totals = rents.groupBy("benchmark_key").agg(
        F.count("*").alias("lease_count"),
        F.count_if(F.col("monthly_rent") > F.col("fmr_amount")).alias(
            "leases_above_benchmark"
        ),
        ratio(F.sum("monthly_rent"), F.count("*")).alias("average_rent"),
    )
    return benchmarks.join(totals, "benchmark_key", "left").select(
        *_SEGMENT_KEYS,
        "benchmark_key",
        "fiscal_year",
        F.col("fmr_amount").alias("benchmark_rent"),
        zero_if_null("lease_count").alias("lease_count"),
        zero_if_null("leases_above_benchmark").alias("leases_above_benchmark"),
        "average_rent",
        ratio("average_rent", "fmr_amount").alias("rent_to_benchmark"),
    )
