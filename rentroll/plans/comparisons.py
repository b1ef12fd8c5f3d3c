"""Jobs that build the same report more than once and compare the stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.finance.statements import PROPERTY_MONTH_KEYS
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.operators.combine import union_by_name
from rentroll.operators.snapshots import (
    FLOAT_TOLERANCE,
    changed_values,
    compare_snapshots,
)
from rentroll.plans.builds import publish_tables
from rentroll.plans.portfolio import Portfolio
from rentroll.session import run_concurrently
from rentroll.sources.warehouse import QUALITY_LAYER, Warehouse

# Key columns of the reports with floating-point aggregates, which are the most likely to vary between runs.
REPEATABILITY_REPORT_KEYS = {
    "backlog_monthly": ("property_id", "month_start_date"),
    "cost_bridge": ("property_id", "month_start_date"),
    "vendor_scorecard": ("vendor_id", "category", "priority"),
}
RESTATEMENT_COLUMNS = (
    "operating_revenue",
    "operating_expense",
    "noi",
    "budget_noi",
    "prior_year_noi",
)


class NotRepeatableError(RuntimeError):
    """Raised when two builds from the same sources produce different reports."""


def rebuild_repeatability_check(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    tolerance: float = FLOAT_TOLERANCE,
) -> DataFrame:
    """Verify that an in-place rebuild and a build into a fresh target both reproduce the maintenance reports.

    The comparison is written to the target first, and any mismatch then raises `NotRepeatableError`.
    """
    target = Warehouse(spark, target_dir)

    def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
        publish_tables(
            Portfolio.from_folder(spark, source_dir, as_of),
            warehouse,
            REPEATABILITY_REPORT_KEYS,
        )
        return {name: warehouse.read(name) for name in REPEATABILITY_REPORT_KEYS}

    # A rebuild adds a new version without modifying the old one, so these DataFrames still read the baseline.
    baseline = build_reports(target)
    same_target, fresh_target = run_concurrently(
        spark, build_reports, [target, Warehouse(spark)]
    )
    comparisons = union_by_name(
        compare_snapshots(baseline[name], rebuilt[name], keys, tolerance).select(
            F.lit(comparison).alias("comparison"), F.lit(name).alias("table_name"), "*"
        )
        for comparison, rebuilt in {
            "same_target": same_target,
            "fresh_target": fresh_target,
        }.items()
        for name, keys in REPEATABILITY_REPORT_KEYS.items()
    )
    results_table = target.table(QUALITY_LAYER, "rebuild_repeatability")
    results = results_table.replace(comparisons)
    if not results.filter(
        "NOT schema_equal OR mismatched_rows > 0 OR baseline_rows != candidate_rows"
    ).isEmpty():
        raise NotRepeatableError(
            f"A rebuild differs from the baseline; the comparison is in {results_table.path}"
        )
    return results.drop("float_gaps")


def restatement_diff(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the monthly financial figures restated by ledger and budget rows loaded after the cutoff."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)

    def read_source_at_cutoff(source: str) -> DataFrame:
        df = portfolio.raw(source)
        loaded_by_cutoff = F.col("source_loaded_at") <= timestamp_ntz_literal(
            portfolio.clock.cutoff
        )
        return (
            df.filter(loaded_by_cutoff) if source in ("gl_entries", "budgets") else df
        )

    warehouse = Warehouse(spark, target_dir)
    snapshots = {
        "financials_at_cutoff": Portfolio(spark, read_source_at_cutoff, as_of),
        "financials_restated": portfolio,
    }
    baseline, candidate = run_concurrently(
        spark,
        lambda name: warehouse.table("snapshots", name).replace(
            snapshots[name].property_financials
        ),
        snapshots,
    )
    return changed_values(baseline, candidate, PROPERTY_MONTH_KEYS, RESTATEMENT_COLUMNS)
