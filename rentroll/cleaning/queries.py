"""Cleaning jobs. Each runs on a directory of raw extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentroll.cleaning import quarantine
from rentroll.cleaning.facts import EXCLUDED_JOURNALS
from rentroll.clock import DEFAULT_AS_OF
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.warehouse import QUALITY_LAYER, Warehouse


def property_dim(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return valid properties, flagging those active on the as-of date."""
    return Portfolio.from_folder(spark, source_dir, as_of).property_dim


def unit_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid units that belong to valid properties."""
    return Portfolio.from_folder(spark, source_dir).unit_dim


def tenant_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid tenants."""
    return Portfolio.from_folder(spark, source_dir).tenant_dim


def vendor_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid vendors, which determine the work orders that are accepted."""
    return Portfolio.from_folder(spark, source_dir).vendor_dim


def rent_benchmark_dim(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return keyed rent benchmarks from the benchmark extract, falling back to the portfolio's asking rents."""
    return Portfolio.from_folder(spark, source_dir, as_of).rent_benchmark_dim


def lease_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid leases that do not overlap an earlier lease of the same unit."""
    return Portfolio.from_folder(spark, source_dir).lease_facts


def charge_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid, deduplicated charges on accepted leases, with net and write-off amounts."""
    return Portfolio.from_folder(spark, source_dir).charge_facts


def payment_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid payments."""
    return Portfolio.from_folder(spark, source_dir).payment_facts


def allocation_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return allocations that link a valid payment to an accepted charge with the same tenant and property."""
    return Portfolio.from_folder(spark, source_dir).allocation_facts


def gl_facts(
    spark: SparkSession,
    source_dir: str,
    excluded_journals: Sequence[str] = EXCLUDED_JOURNALS,
) -> DataFrame:
    """Return valid general ledger entries, excluding voided journals."""
    return Portfolio.from_folder(
        spark, source_dir, excluded_journals=excluded_journals
    ).gl_facts


def budget_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid budget lines, with dates truncated to the first of the month."""
    return Portfolio.from_folder(spark, source_dir).budget_facts


def work_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid work orders of valid vendors, with their total cost."""
    return Portfolio.from_folder(spark, source_dir).work_order_facts


def status_event_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid status events of accepted work orders."""
    return Portfolio.from_folder(spark, source_dir).status_event_facts


def source_load_status(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row count and latest load time of each source before cleaning."""
    return Portfolio.from_folder(spark, source_dir, as_of).source_load_status


def cleaning_loss_audit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected source rows with their reasons and return the duplicate, accepted and rejected counts."""
    portfolio = Portfolio.from_folder(spark, source_dir)
    _write_quarantine(portfolio, target_dir)
    return quarantine.build_loss_audit(portfolio.cleaning_tally)


def quarantined_records(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected source rows in raw form and return each record's id, rejection reason and lineage."""
    return _write_quarantine(Portfolio.from_folder(spark, source_dir), target_dir).drop(
        "record"
    )


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected records by source and cleaning rule, to help prioritize fixes to upstream feeds."""
    return quarantine.count_rejection_reasons(
        Portfolio.from_folder(spark, source_dir).rejected_rows
    )


def _write_quarantine(portfolio: Portfolio, target_dir: str | None) -> DataFrame:
    """Overwrite the whole quarantine table, so that reruns add no duplicates and corrected records are removed."""
    return (
        Warehouse(portfolio.spark, target_dir)
        .table(QUALITY_LAYER, "quarantine")
        .replace(portfolio.rejected_rows)
    )
