"""Audit and quarantine the rows dropped during cleaning."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.staging import normalize
from rentroll.cleaning.validation import first_failed_rule
from rentroll.clock import Clock
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.functions.numbers import zero_if_null
from rentroll.operators.combine import join_aggregated, literal_table, union_by_name
from rentroll.operators.screening import split_by_suspect_keys
from rentroll.session import run_concurrently
from rentroll.sources.schemas import LINEAGE_COLUMNS, get_id_column


class TargetTable(NamedTuple):
    """The cleaned table for a source, and the parent sources that its foreign keys reference.

    `other_reason` is the rejection reason for a row that is dropped despite being valid and having accepted parents.
    """

    table: str
    parents: Sequence[str] = ()
    other_reason: str | None = None


TARGET_TABLES = {
    "rental_properties": TargetTable("property_dim"),
    "rental_units": TargetTable("unit_dim", ["rental_properties"]),
    "tenants": TargetTable("tenant_dim"),
    "leases": TargetTable("lease_facts", other_reason="overlapping_lease"),
    "charges": TargetTable("charge_facts", ["leases"], "parent_mismatch"),
    "payments": TargetTable("payment_facts"),
    "payment_allocations": TargetTable(
        "allocation_facts", ["payments", "charges"], "parent_mismatch"
    ),
    "gl_entries": TargetTable("gl_facts", other_reason="excluded_journal"),
    "budgets": TargetTable("budget_facts"),
    "service_vendors": TargetTable("vendor_dim"),
    "work_orders": TargetTable("work_order_facts", ["service_vendors"]),
    "work_order_status_history": TargetTable(
        "status_event_facts", ["work_orders"], "before_opening"
    ),
}


def source_load_status(extracts: Mapping[str, DataFrame], clock: Clock) -> DataFrame:
    """Return the row count and latest load time of each raw extract."""
    latest_loaded_at = F.max("source_loaded_at")
    aggregations = [
        F.count("*").alias("raw_record_count"),
        latest_loaded_at.alias("raw_loaded_at"),
        latest_loaded_at.eqNullSafe(timestamp_ntz_literal(clock.cutoff)).alias(
            "loaded_at_cutoff"
        ),
    ]
    return union_by_name(
        raw_df.agg(F.lit(source).alias("affected_table"), *aggregations)
        for source, raw_df in extracts.items()
    )


def reconcile_ids(
    extracts: Mapping[str, DataFrame], cleaned_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile raw and cleaned ids per source, returning one row per rejected id and one for all accepted ids.

    Only ids are shuffled, and the result is small enough to reuse for both the audit and the quarantine.
    """
    all_ids = union_by_name(
        df.selectExpr(
            f"'{source}' AS table_name",
            f"{get_id_column(source)} AS id",
            f"{is_raw} AS is_raw",
        )
        for is_raw, tables in ((True, extracts), (False, cleaned_tables))
        for source, df in tables.items()
    )
    is_rejected = F.col("kept") == 0
    return (
        all_ids.groupBy("table_name", "id")
        .agg(
            F.count_if("is_raw").alias("delivered"),
            F.count_if(~F.col("is_raw")).alias("kept"),
        )
        .groupBy("table_name", F.when(is_rejected, F.col("id")).alias("rejected_id"))
        .agg(
            F.sum("delivered").alias("raw_rows"),
            F.sum(F.col("delivered") - 1).alias("repeated_rows"),
            F.sum("kept").alias("kept_rows"),
            F.count_if(is_rejected).alias("rejected_rows"),
        )
    )


def build_loss_audit(reconciliation: DataFrame) -> DataFrame:
    """Return raw, duplicate, accepted and rejected row counts for every source, including empty ones."""
    source_names = literal_table(
        reconciliation.sparkSession,
        "table_name string",
        [(source,) for source in TARGET_TABLES],
    )
    count_columns = ("raw_rows", "repeated_rows", "kept_rows", "rejected_rows")
    return (
        union_by_name([source_names, reconciliation])
        .groupBy("table_name")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_columns))
    )


def rejected_rows(
    extracts: Mapping[str, DataFrame], reconciliation: DataFrame
) -> DataFrame:
    """Return each distinct rejected record with its raw row as JSON and the first applicable rejection reason.

    Precedence: `missing_value`, `out_of_range` and `reversed_dates` for row-level validation failures;
    `missing_parent` and `rejected_parent` for foreign key violations; then the source's `other_reason`.
    Only rejected rows are shuffled, and they are joined only against their parents' ids.
    """

    def get_rejected_ids(source: str) -> DataFrame:
        return reconciliation.filter(F.col("table_name") == source).select(
            F.col("rejected_id").alias(get_id_column(source))
        )

    def get_parent_status(parent: str, child_rows: DataFrame) -> DataFrame:
        id_column = get_id_column(parent)
        referenced_ids = split_by_suspect_keys(
            extracts[parent].select(id_column), child_rows.select(id_column)
        ).suspect
        parent_ids = union_by_name(
            [
                referenced_ids,
                get_rejected_ids(parent).withColumn("is_rejected", F.lit(True)),
            ]
        )
        return parent_ids.groupBy(id_column).agg(
            (F.count("is_rejected") > 0).alias(f"rejected_{parent}")
        )

    def build_quarantine_rows(source: str) -> DataFrame:
        id_column, (_, parents, other_reason) = (
            get_id_column(source),
            TARGET_TABLES[source],
        )
        record_json = F.to_json(
            F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        candidates = split_by_suspect_keys(
            extracts[source], get_rejected_ids(source)
        ).suspect
        rejected_df = (
            candidates.join(get_rejected_ids(source), id_column, "left_semi")
            .distinct()
            .withColumn("record", record_json)
        )
        for parent in parents:
            rejected_df = join_aggregated(
                rejected_df,
                get_parent_status(parent, candidates),
                [get_id_column(parent)],
                "left",
            )
        parent_rejected_flags = [F.col(f"rejected_{parent}") for parent in parents]
        reason = F.coalesce(
            first_failed_rule(source),
            *(
                F.when(is_rejected.isNull(), "missing_parent")
                for is_rejected in parent_rejected_flags
            ),
            *(
                F.when(is_rejected, "rejected_parent")
                for is_rejected in parent_rejected_flags
            ),
            F.lit(other_reason),
        )
        return normalize(rejected_df, source).select(
            F.lit(source).alias("table_name"),
            F.col(id_column).alias("record_id"),
            reason.alias("reason"),
            *LINEAGE_COLUMNS,
            "record",
        )

    return union_by_name(
        run_concurrently(reconciliation.sparkSession, build_quarantine_rows, extracts)
    )


def count_rejection_reasons(rejected_df: DataFrame) -> DataFrame:
    """Count rejected records by source and reason."""
    return rejected_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("rejected_rows")
    )
