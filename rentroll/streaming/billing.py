"""Streaming ingestion of charges, payments and allocations.

Each micro-batch is joined to the earlier rows for its keys in a regular batch query, where Spark can split
partitions skewed by a hot lease or payment key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.facts import LEASE_JOIN_KEYS, net_charge_amount
from rentroll.cleaning.validation import first_failed_rule
from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.operators.combine import union_by_name
from rentroll.plans.lookups import lease_lookup
from rentroll.sources.scratch import materialize
from rentroll.streaming.runner import MAX_BATCH_BYTES, StreamJob, running_min_by_key

_PAYMENT_COLUMNS = ["payment_id", "property_id", "tenant_id", "payment_date"]
_ALLOCATION_COLUMNS = [
    "payment_allocation_id",
    "payment_id",
    "charge_id",
    "allocated_amount",
    "allocation_date",
]
_LOADED_AT_COLUMN = "source_loaded_at"


def stream_charge_intake(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Store each incoming charge exactly once, as accepted or quarantined, and return every charge's disposition.

    To deduplicate, the state store counts rows per charge ID. A charge is new if its batch count equals that total.
    """
    job = StreamJob("charge_intake", spark, source_dir, target_dir, max_batch_bytes)
    accepted_table = job.table("accepted_charges")
    quarantine_table = job.table("set_aside_charges")
    leases = lease_lookup(job.portfolio, job.table("leases_of_intake"))
    row_count = F.count("*").alias("copies")

    def ingest_batch(batch_id: str, arrived: DataFrame, ever_seen: DataFrame) -> None:
        deduplicated_df = arrived.groupBy("charge_id").agg(
            F.first(F.struct(arrived.columns)).alias("charge"), row_count
        )
        new_charges_df = deduplicated_df.join(
            ever_seen, ["charge_id", "copies"]
        ).select("charge.*")
        classified_df = materialize(
            _with_disposition(
                new_charges_df, leases.rows_with(arrived.select("lease_id"))
            )
        )
        accepted_table.append(
            classified_df.filter("disposition = 'accepted'"), batch_id
        )
        quarantine_table.append(
            classified_df.filter("disposition != 'accepted'"), batch_id
        )

    charges_df = job.staged("charges")
    job.run_together(
        dict(
            arrived=charges_df, ever_seen=charges_df.groupBy("charge_id").agg(row_count)
        ),
        ingest_batch,
    )
    return union_by_name([accepted_table.read(), quarantine_table.read()]).select(
        "charge_id",
        "disposition",
        "property_id",
        "due_date",
        "net_charge_amount",
        "source_loaded_at",
    )


def stream_payment_matching(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Match allocations to payments in either arrival order, and return all allocations, matched or pending.

    The state store holds each payment and the earliest load time of any allocation that references it. Allocations
    that precede their payment are buffered. When the payment arrives, the buffer is scanned from that load time on.
    """
    job = StreamJob("payment_matching", spark, source_dir, target_dir, max_batch_bytes)
    matched_table = job.table("matched_allocations")
    buffer_table = job.table("early_allocations")

    def match_batch(
        batch_id: str,
        new_allocations: DataFrame,
        new_payments: DataFrame,
        named: DataFrame,
    ) -> None:
        candidates_df = new_allocations.withColumn("has_waited", F.lit(False))
        if buffer_table.exists() and (
            since := named.join(new_payments, "payment_id")
            .agg(F.min(_LOADED_AT_COLUMN))
            .first()[0]
        ):
            retry_df = (
                buffer_table.read()
                .filter(F.col(_LOADED_AT_COLUMN) >= timestamp_ntz_literal(since))
                .join(new_payments, "payment_id")
            )
            candidates_df = candidates_df.unionByName(
                retry_df.withColumn("has_waited", F.lit(True))
            )
        joined_df = materialize(
            candidates_df.join(named.select(_PAYMENT_COLUMNS), "payment_id", "left")
        )
        matched_table.append(joined_df.filter("payment_date IS NOT NULL"), batch_id)
        buffer_table.append(
            joined_df.filter("payment_date IS NULL").select(new_allocations.columns),
            batch_id,
        )

    payments_df = job.valid("payments").select(_PAYMENT_COLUMNS)
    allocations_df = job.valid("payment_allocations").select(
        *_ALLOCATION_COLUMNS, _LOADED_AT_COLUMN
    )
    payment_state_df = running_min_by_key(
        "payment_id",
        payments_df,
        allocations_df.select("payment_id", _LOADED_AT_COLUMN),
    )
    job.run_together(
        dict(
            new_allocations=allocations_df,
            new_payments=payments_df.select("payment_id"),
            named=payment_state_df,
        ),
        match_batch,
    )
    pending_df = buffer_table.read().join(
        matched_table.read().filter("has_waited"), "payment_allocation_id", "left_anti"
    )
    return union_by_name([matched_table.read(), pending_df]).select(
        "payment_allocation_id",
        "payment_id",
        "charge_id",
        "allocated_amount",
        F.col("payment_date").isNotNull().alias("is_matched"),
        "property_id",
        "tenant_id",
        "payment_date",
        F.datediff("allocation_date", "payment_date").alias("days_to_apply"),
    )


def _with_disposition(charges_df: DataFrame, leases_df: DataFrame) -> DataFrame:
    disposition = (
        F.when(first_failed_rule("charges").isNotNull(), "invalid")
        .when(F.col("has_lease"), "accepted")
        .otherwise("no_lease")
    )
    net_amount = F.when(disposition == "accepted", net_charge_amount())
    return (
        charges_df.join(
            leases_df.select(*LEASE_JOIN_KEYS, F.lit(True).alias("has_lease")),
            LEASE_JOIN_KEYS,
            "left",
        )
        .withColumns({"disposition": disposition, "net_charge_amount": net_amount})
        .drop("has_lease")
    )
