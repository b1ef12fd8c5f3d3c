"""Conformed fact table builders. Inputs have passed row-level validation; cross-row and referential checks run here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.numbers import to_money
from rentroll.operators.combine import join_aggregated, union_by_name
from rentroll.operators.screening import (
    ScreenedRows,
    split_by_suspect_keys,
    find_unmatched_keys,
)
from rentroll.sources.schemas import LINEAGE_COLUMNS

# Journals voided by accounting.
EXCLUDED_JOURNALS = ("DQ-J-INACTIVE-001", "JR-VOID-1")

# A charge matches a lease only if the tenant and unit also match.
LEASE_JOIN_KEYS = ["lease_id", "tenant_id", "unit_id"]
# A payment settles a charge only if the tenant and property also match.
CHARGE_JOIN_KEYS = ["charge_id", "property_id", "tenant_id"]
# A status event is valid only if it occurs at or after its work order's opening time.
NOT_BEFORE_OPENED_CONDITION = "event_at >= opened_at"

ACCOUNT_COLUMNS = ("account_code", "account_name", "account_type")
COST_COLUMNS = ("labor_cost", "material_cost", "vendor_cost")


def contested_start_days(leases: DataFrame) -> DataFrame:
    """Find start dates on which a unit is already leased, or on which several multi-day leases of the unit start.

    This detects overlaps without a pairwise self-join. Each unit and start date only needs the latest
    end date among earlier starts and the smallest id among its multi-day leases, so the window runs
    over one row per unit and day.
    """
    start = F.col("lease_start_date")
    end = F.col("lease_end_date")
    start_days = (
        leases.filter("unit_id IS NOT NULL")
        .groupBy(F.col("unit_id").alias("contested_unit"), start.alias("day"))
        .agg(
            F.max(end).alias("last_end"),
            F.count_if(end > start).alias("longer_leases"),
            F.min(F.when(end > start, F.col("lease_id"))).alias("first_longer_lease"),
        )
    )
    prior_days_window = (
        Window.partitionBy("contested_unit")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_already_leased = F.max("last_end").over(prior_days_window) > F.col("day")
    return start_days.withColumn("already_let", is_already_leased).filter(
        "already_let OR longer_leases > 1"
    )


def lease_facts(leases: DataFrame, start_conflicts: DataFrame) -> DataFrame:
    """Build lease facts, dropping leases that overlap an earlier lease of the same unit, even a rejected one.

    Leases are ordered by start date, then id. Sharing only a boundary day does not count as an overlap.
    """
    overlap_condition = F.expr(
        "unit_id = contested_unit AND lease_start_date = day "
        "AND (already_let OR (lease_end_date > day AND lease_id > first_longer_lease))"
    )
    return leases.join(start_conflicts, overlap_condition, "left_anti").select(
        "lease_id",
        "property_id",
        "unit_id",
        "tenant_id",
        "lease_start_date",
        "lease_end_date",
        "move_in_date",
        "move_out_date",
        "signed_date",
        "monthly_rent",
        "renewal_of_lease_id",
        "lease_outcome",
        *LINEAGE_COLUMNS,
    )


def deduplicate_charges(charges: DataFrame) -> DataFrame:
    """Return one row per charge. Duplicates from billing are always exact copies, which a release test verifies.

    Deduplicating on just the allocation join keys lets downstream column pruning reach the scan, and
    lets the allocation join reuse this shuffle.
    """
    return charges.dropDuplicates(CHARGE_JOIN_KEYS)


def is_writeoff() -> Column:
    """Return whether a charge is a write-off, or null if its type is null."""
    return F.col("charge_type") == "writeoff"


def net_charge_amount() -> Column:
    """Return the amount owed on a charge: zero for a write-off, otherwise the amount minus approved credit."""
    return to_money(
        F.when(is_writeoff(), 0).otherwise(
            F.col("charge_amount") - F.col("approved_credit_amount")
        )
    )


def filter_charges_with_lease(charges: DataFrame, leases: DataFrame) -> DataFrame:
    """Return the charges that match an accepted lease, without deduplicating them."""
    return charges.join(leases, LEASE_JOIN_KEYS, "left_semi")


def screen_charges(charges: DataFrame, leases: DataFrame) -> ScreenedRows:
    """Split off the charges that may be duplicated or have no matching lease. Only key columns are shuffled."""
    charges_with_keys = charges.dropna(subset=LEASE_JOIN_KEYS)
    unmatched_keys = find_unmatched_keys(
        charges_with_keys, leases, LEASE_JOIN_KEYS
    ).select(LEASE_JOIN_KEYS)
    duplicate_ids = (
        charges_with_keys.groupBy("charge_id")
        .count()
        .filter("count > 1")
        .select("charge_id")
    )
    return split_by_suspect_keys(charges_with_keys, unmatched_keys, duplicate_ids)


def charge_facts(charges: DataFrame, leases: DataFrame) -> DataFrame:
    """Build deduplicated charge facts for accepted leases, with net and write-off amounts."""
    return _select_charge_amounts(
        deduplicate_charges(filter_charges_with_lease(charges, leases))
    )


def build_screened_charge_facts(charges: ScreenedRows, leases: DataFrame) -> DataFrame:
    """Build `charge_facts` from screened charges, shuffling only the suspect rows."""
    return union_by_name(
        [_select_charge_amounts(charges.clear), charge_facts(charges.suspect, leases)]
    )


def _select_charge_amounts(charges: DataFrame) -> DataFrame:
    return charges.select(
        "charge_id",
        "property_id",
        "unit_id",
        "lease_id",
        "tenant_id",
        "charge_date",
        "due_date",
        "charge_type",
        "charge_amount",
        "approved_credit_amount",
        to_money(F.when(is_writeoff(), F.abs("charge_amount")).otherwise(0)).alias(
            "writeoff_amount"
        ),
        net_charge_amount().alias("net_charge_amount"),
        "posted_at",
        *LINEAGE_COLUMNS,
    )


def payment_facts(payments: DataFrame) -> DataFrame:
    """Build payment facts from all valid payments, regardless of status."""
    return payments.select(
        "payment_id",
        "property_id",
        "tenant_id",
        "payment_date",
        "payment_amount",
        "payment_status",
        "posted_at",
        *LINEAGE_COLUMNS,
    )


def paid_allocations(allocations: DataFrame, payments: DataFrame) -> DataFrame:
    """Join allocations to valid payments, adding the payment's property and tenant. Charges are not checked yet."""
    return allocations.join(
        payments.select("payment_id", "property_id", "tenant_id"), "payment_id"
    )


def allocation_facts(allocations: DataFrame, charges: DataFrame) -> DataFrame:
    """Build allocation facts by joining `paid_allocations` rows to accepted charges, adding the unit and lease."""
    return join_aggregated(
        allocations,
        charges.select(*CHARGE_JOIN_KEYS, "unit_id", "lease_id"),
        CHARGE_JOIN_KEYS,
    ).select(
        "payment_allocation_id",
        "payment_id",
        "charge_id",
        "property_id",
        "unit_id",
        "lease_id",
        "tenant_id",
        "allocated_amount",
        "allocation_date",
        *LINEAGE_COLUMNS,
    )


def filter_matched_allocations(
    allocations: DataFrame, charges: ScreenedRows, leases: DataFrame
) -> DataFrame:
    """Return the `allocation_facts` rows without charge columns, using a semi join to avoid deduplicating charges."""
    return allocations.join(
        union_by_name(
            [charges.clear, filter_charges_with_lease(charges.suspect, leases)]
        ),
        CHARGE_JOIN_KEYS,
        "left_semi",
    )


def gl_facts(
    entries: DataFrame, excluded_journals: Sequence[str] = EXCLUDED_JOURNALS
) -> DataFrame:
    """Build general ledger facts, dropping entries in the excluded journals."""
    return entries.filter(~F.col("journal_id").isin(list(excluded_journals))).select(
        "gl_entry_id",
        "journal_id",
        "property_id",
        "posting_date",
        *ACCOUNT_COLUMNS,
        "debit_amount",
        "credit_amount",
        "entry_description",
        *LINEAGE_COLUMNS,
    )


def budget_facts(budgets: DataFrame) -> DataFrame:
    """Build budget facts. Lines with the same property, month and account are not aggregated."""
    return budgets.select(
        "budget_id",
        "property_id",
        "budget_month",
        *ACCOUNT_COLUMNS,
        "budget_amount",
        *LINEAGE_COLUMNS,
    )


def work_order_facts(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Build work order facts for valid vendors, adding the total cost."""
    return orders.join(vendors, "vendor_id", "left_semi").select(
        "work_order_id",
        "property_id",
        "unit_id",
        "vendor_id",
        "opened_at",
        "first_response_at",
        "closed_at",
        "work_order_status",
        "priority",
        "category",
        "maintenance_type",
        *COST_COLUMNS,
        to_money(
            F.col("labor_cost") + F.col("material_cost") + F.col("vendor_cost")
        ).alias("total_cost"),
        *LINEAGE_COLUMNS,
    )


def status_event_facts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Build status event facts for accepted work orders, adding property and unit and dropping events before opening."""
    order_headers = orders.select(
        "work_order_id", "opened_at", "property_id", "unit_id"
    )
    return (
        events.join(order_headers, "work_order_id")
        .filter(NOT_BEFORE_OPENED_CONDITION)
        .select(
            "status_event_id",
            "work_order_id",
            "property_id",
            "unit_id",
            "work_order_status",
            "event_at",
            "event_sequence",
            *LINEAGE_COLUMNS,
        )
    )
