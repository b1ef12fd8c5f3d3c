"""Incrementally update the collections mart by merging loads instead of rebuilding it."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.facts import LEASE_JOIN_KEYS, net_charge_amount
from rentroll.cleaning.staging import normalize
from rentroll.cleaning.validation import filter_valid_rows
from rentroll.clock import DEFAULT_AS_OF, Clock, add_months
from rentroll.finance.statements import (
    PROPERTY_MONTH_KEYS,
    compute_billed_amounts,
    aggregate_collections,
)
from rentroll.operators.combine import rows_with_keys, union_by_name
from rentroll.plans.deliveries import DeliveryTracker, Load, LoadsByFile
from rentroll.plans.lookups import lease_lookup
from rentroll.plans.portfolio import Portfolio
from rentroll.session import run_concurrently
from rentroll.sources.buckets import BucketedTable
from rentroll.sources.extracts import compute_file_fingerprint
from rentroll.sources.schemas import get_id_column
from rentroll.sources.scratch import materialize, temporary_scratch
from rentroll.sources.tables import Draft, Table, release
from rentroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LAYER = "incremental"
_LOADED_SOURCES = ("charges", "payments", "payment_allocations")
_CHARGE, _PAYMENT, _ALLOCATION = _LOADED_SOURCES
_RECORD_COLUMNS = ["key", "property_id", "tenant_id", "performance_month"]
_BILLING_COLUMNS = ["charge_count", "charges_net_of_credits", "approved_credit_amount"]
_UNASSIGNED_COLUMNS = [*_RECORD_COLUMNS, "lease_id", "unit_id", *_BILLING_COLUMNS]
_ALLOCATION_COLUMNS = ["payment", "charge", "allocated_amount"]
_MEASURES = (
    "charge_count",
    "allocation_count",
    "charges_net_of_credits",
    "allocated_payment_amount",
    "outstanding_charge_balance",
    "collection_rate",
)


class IncrementalCollections:
    """Maintain the collections mart and its state between loads, based on the files delivered so far.

    Loads are append-only and every measure is additive, so a merge adds the load's amounts to the affected
    months. A ledger tracks processed files so they can be skipped, and a record of each merged row is used to
    deduplicate redelivered rows. An allocation stays pending until its payment and then its charge arrive.
    Merged records, pending allocations and leases are bucketed, so a load only shuffles rows for its own keys.
    All changes from a load are committed in one atomic release, so an interrupted merge has no effect.

    A charge with an unknown lease or property is held in `unplaced` and retried whenever the lease or property
    files change. A merged charge is never retracted, even if its lease is later found to be invalid.
    """

    def __init__(self, portfolio: Portfolio, warehouse: Warehouse):
        self.portfolio = portfolio
        self._as_of = portfolio.clock.as_of
        self._warehouse = warehouse
        self.mart = warehouse.table(_LAYER, "collections")
        self.first_publication = warehouse.table(_LAYER, "collections_at_first")
        self.unplaced = warehouse.table(_LAYER, "unplaced_charges")
        self._records = BucketedTable(warehouse.table(_LAYER, "merged_records"), "key")
        self._waiting = BucketedTable(
            warehouse.table(_LAYER, "unmerged_allocations"), "key"
        )
        sources = {source: portfolio.raw(source) for source in _LOADED_SOURCES}
        self._deliveries = DeliveryTracker(
            sources, warehouse.table(_LAYER, "merged_files")
        )

    def applied_loads(self) -> list[Load]:
        """Return the loads already merged into the mart, earliest first."""
        ledger = self._deliveries.ledger
        bounds = (
            ledger.read().select("start", "end").distinct().collect()
            if ledger.exists()
            else []
        )
        return sorted(Load(*row) for row in bounds)

    def merge(self, load: Load) -> None:
        """Upsert the property months affected by a load's unmerged rows, including those in late-arriving files."""
        loads_by_file = self._deliveries.pending(load)
        if loads_by_file or not self.mart.exists() or self._registers_changed():
            self._apply(loads_by_file, afresh=not self.mart.exists())

    def restate(self) -> None:
        """Rebuild the mart from the applied loads if they were merged with a different as-of date.

        Extract files may be deleted once merged. In that case a rebuild would lose data, so this raises ValueError.
        """
        ledger = self._deliveries.ledger
        if (
            not ledger.exists()
            or ledger.read().filter(F.col("as_of") != self._as_of).isEmpty()
        ):
            return
        source_keys = union_by_name(
            self.portfolio.raw(source).select(_namespaced_key(source))
            for source in _LOADED_SOURCES
        )
        if not self._records.read().join(source_keys, "key", "left_anti").isEmpty():
            raise ValueError(
                f"{self.mart.path} must be merged afresh, but rows that it includes are no longer there."
            )
        log.warning("%s is merged afresh as of %s.", self.mart.path, self._as_of)
        self._apply(
            dict.fromkeys(self._deliveries.files(), self.applied_loads()), afresh=True
        )

    @cached_property
    def _leases(self) -> BucketedTable:
        return lease_lookup(
            self.portfolio, self._warehouse.table(_LAYER, "leases_of_merge")
        )

    @cached_property
    def _registers(self) -> str:
        """Fingerprint of the lease and property files, used as the batch ID for each write to `unplaced`."""
        return "/".join(
            compute_file_fingerprint(self.portfolio.raw(source))
            for source in ("leases", "rental_properties")
        )

    def _registers_changed(self) -> bool:
        return self.unplaced.batches()[-1:] not in ([], [self._registers])

    def _apply(self, loads_by_file: LoadsByFile, afresh: bool) -> None:
        retry_unmatched = self._registers_changed() and not afresh

        def stage_changes(table: Table) -> Draft:
            if table is self.unplaced:
                return (
                    table.draft if afresh or retry_unmatched else table.draft_addition
                )(changes[table], self._registers)
            keys = PROPERTY_MONTH_KEYS if table is self.mart else ()
            return (
                table.draft(changes[table])
                if afresh
                else table.draft_addition(changes[table], keys=keys)
            )

        with temporary_scratch(self.portfolio.spark):
            incoming = materialize(
                self._arrived(loads_by_file, afresh, retry_unmatched)
            )
            mergeable = incoming.filter("is_unplaced IS NOT TRUE")
            changes = (
                self._changes(mergeable, afresh)
                if afresh or not mergeable.isEmpty()
                else {}
            )
            changes[self.unplaced] = incoming.filter("is_unplaced").select(
                _UNASSIGNED_COLUMNS
            )
            changes[self._deliveries.ledger] = self._deliveries.entries(
                loads_by_file, self._as_of
            )
            drafts = dict(
                zip(
                    changes,
                    run_concurrently(self.portfolio.spark, stage_changes, changes),
                    strict=True,
                )
            )
            snapshot_drafts = (
                []
                if self.mart.exists()
                else [self.first_publication.draft(drafts[self.mart].rows)]
            )
            release([*drafts.values(), *snapshot_drafts])
        self._deliveries.note_merged(loads_by_file)

    def _arrived(
        self, loads_by_file: LoadsByFile, afresh: bool, retry_unmatched: bool
    ) -> DataFrame:
        """Union the charges, payments and allocations eligible for merging, each identified by a namespaced `key`."""
        charges, payments, allocations = (
            filter_valid_rows(
                normalize(self._deliveries.rows(source, loads_by_file), source), source
            )
            for source in _LOADED_SOURCES
        )
        billed = compute_billed_amounts(
            charges.withColumn("net_charge_amount", net_charge_amount()),
            self.portfolio.clock,
        )
        billed = billed.dropna(subset=[*LEASE_JOIN_KEYS, "property_id"]).select(
            _namespaced_key(_CHARGE), *_UNASSIGNED_COLUMNS[1:]
        )
        eligible_allocations = allocations.filter(
            F.col("allocation_date") <= self._as_of
        ).dropna(subset=["payment_id", "charge_id"])
        return union_by_name(
            [
                self._judged(
                    (
                        billed.unionByName(self.unplaced.read())
                        if retry_unmatched
                        else billed
                    ),
                    afresh,
                ),
                payments.select(_namespaced_key(_PAYMENT), "property_id", "tenant_id"),
                eligible_allocations.select(
                    _namespaced_key(_ALLOCATION),
                    _namespaced_key(_PAYMENT),
                    _namespaced_key(_CHARGE),
                    "allocated_amount",
                ).toDF("key", *_ALLOCATION_COLUMNS),
            ]
        )

    def _judged(self, charges: DataFrame, afresh: bool) -> DataFrame:
        """Deduplicate charges and set `is_unplaced` on those missing a matching cleaned lease or valid property."""
        leases = (
            self._leases.read()
            if afresh
            else self._leases.rows_with(charges.select("lease_id"))
        )
        return (
            charges.dropDuplicates(["key"])
            .join(
                leases.selectExpr(*LEASE_JOIN_KEYS, "true AS has_lease"),
                LEASE_JOIN_KEYS,
                "left",
            )
            .join(
                self.portfolio.property_dim.selectExpr(
                    "property_id", "true AS has_property"
                ),
                "property_id",
                "left",
            )
            .selectExpr(
                *_UNASSIGNED_COLUMNS,
                "has_lease IS NULL OR has_property IS NULL AS is_unplaced",
            )
        )

    def _changes(self, arrived: DataFrame, afresh: bool) -> dict[Table, DataFrame]:
        """Return the rows to write to each table.

        An allocation is processed when its `key` is first seen. That is its own key or, for a pending
        allocation, the key of the missing payment or charge.
        """
        new_rows, allocations = (
            arrived,
            arrived.select("key", *_ALLOCATION_COLUMNS).dropna(),
        )
        records = arrived.filter("payment IS NULL").select(_RECORD_COLUMNS)
        if not afresh:
            allocations = materialize(
                allocations.unionByName(self._waiting.rows_with(records.select("key")))
            )
            referenced_keys = arrived.select("key").union(
                allocations.select(F.explode(F.array("payment", "charge")))
            )
            existing_records = materialize(self._records.rows_with(referenced_keys))
            new_rows, allocations, records = (
                df.join(existing_records, "key", "left_anti")
                for df in (new_rows, allocations, records)
            )
            records = records.unionByName(existing_records)

        is_charge = F.col("performance_month").isNotNull()
        payments = records.filter(~is_charge).selectExpr(
            "key AS payment", "struct(property_id, tenant_id) AS payer"
        )
        charges = records.filter(is_charge).withColumnRenamed("key", "charge")
        joined = materialize(
            allocations.drop("key")
            .join(payments, "payment", "left")
            .join(charges, "charge", "left")
        )
        missing_key = F.expr(
            "CASE WHEN payer IS NULL THEN payment WHEN performance_month IS NULL THEN charge END"
        )
        collected = joined.filter(
            "payer.property_id = property_id AND payer.tenant_id = tenant_id"
        ).selectExpr(
            *PROPERTY_MONTH_KEYS,
            "1 AS allocation_count",
            "allocated_amount AS allocated_payment_amount",
        )
        amounts = union_by_name(
            [
                new_rows.filter("charge_count > 0").select(
                    *PROPERTY_MONTH_KEYS, *_BILLING_COLUMNS
                ),
                collected,
            ]
        )
        if not afresh:
            amounts = materialize(
                aggregate_collections(amounts, self.portfolio.property_dim)
            )
            amounts = union_by_name(
                [
                    amounts,
                    rows_with_keys(
                        self.mart.read(), amounts.select(PROPERTY_MONTH_KEYS)
                    ),
                ]
            )
        return {
            self.mart: aggregate_collections(amounts, self.portfolio.property_dim),
            self._records: new_rows.select(_RECORD_COLUMNS),
            self._waiting: joined.select(
                missing_key.alias("key"), *_ALLOCATION_COLUMNS
            ).dropna(),
        }


def _namespaced_key(source: str) -> Column:
    """Prefix a source's ID column with the source index so that IDs cannot collide across sources."""
    return F.concat(
        F.lit(f"{_LOADED_SOURCES.index(source)}:"), get_id_column(source)
    ).alias("key")


def loads_around_close(clock: Clock) -> list[Load]:
    """Return three loads: everything before the as-of month, the month itself, and late arrivals after it."""
    next_month = add_months(clock.as_of_month, 1)
    return [
        Load(end=clock.as_of_month),
        Load(clock.as_of_month, next_month),
        Load(start=next_month),
    ]


def incremental_collections_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    loads: Sequence[Load] = (),
) -> DataFrame:
    """Publish collections from the initial load, merge later loads, and return the mart with each row's merge action."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    collections = IncrementalCollections(portfolio, Warehouse(spark, target_dir))
    collections.restate()
    for load in loads or loads_around_close(portfolio.clock):
        collections.merge(load)
    measures = F.struct(*_MEASURES)
    initial_measures = F.col("at_first")
    initial_snapshot = collections.first_publication.read().select(
        *PROPERTY_MONTH_KEYS, measures.alias("at_first")
    )
    action = (
        F.when(initial_measures.isNull(), "inserted")
        .when(initial_measures == measures, "unchanged")
        .otherwise("updated")
    )
    merged = collections.mart.read().join(initial_snapshot, PROPERTY_MONTH_KEYS, "left")
    return merged.select(*PROPERTY_MONTH_KEYS, *_MEASURES, action.alias("merge_action"))
