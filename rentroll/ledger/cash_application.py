"""Cash application: allocate each tenant's unapplied payments to their open charges in FIFO order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.clock import Clock
from rentroll.functions.numbers import to_money, money_sum, zero_if_null
from rentroll.ledger.reconciliation import is_booked, is_received
from rentroll.operators.combine import union_by_name
from rentroll.operators.running import with_running_maxima, with_running_sums
from rentroll.operators.screening import shuffled_if_large
from rentroll.sources.scratch import materialize
from rentroll.sources.tables import Table

TENANT_ACCOUNT_KEYS = ["property_id", "tenant_id"]
_ALLOCATION_ID = "payment_allocation_id"


def get_open_items(
    payments: DataFrame, charges: DataFrame, allocations: DataFrame, clock: Clock
) -> DataFrame:
    """Return received payments and booked charges with a positive balance after all allocations, of any date."""
    allocations = materialize(
        allocations.select("payment_id", "charge_id", "allocated_amount")
    )

    def compute_balances(
        items: DataFrame, key: str, amount_col: str, date_col: str, *extra_cols: str
    ) -> DataFrame:
        applied = allocations.groupBy(key).agg(
            money_sum("allocated_amount").alias("applied")
        )
        remainder = to_money(F.col(amount_col) - zero_if_null("applied")).alias(
            "remainder"
        )
        with_applied = items.dropna(subset=TENANT_ACCOUNT_KEYS).join(
            shuffled_if_large(applied), key, "left"
        )
        return with_applied.select(
            *TENANT_ACCOUNT_KEYS,
            key,
            *extra_cols,
            F.col(date_col).alias("item_date"),
            remainder,
        )

    payment_balances = compute_balances(
        payments.filter(is_received(clock)),
        "payment_id",
        "payment_amount",
        "payment_date",
    )
    charge_balances = compute_balances(
        charges.filter(is_booked(clock)),
        "charge_id",
        "net_charge_amount",
        "due_date",
        "lease_id",
    )
    return union_by_name([payment_balances, charge_balances]).filter("remainder > 0")


def allocate_payments_fifo(items: DataFrame, clock: Clock) -> DataFrame:
    """Allocate payments to charges FIFO, returning one row per matched pair with both remaining balances.

    Running sums map an account's payments, and separately its charges, to consecutive intervals of
    cumulative amount. Each overlap between a payment and a charge is an allocation, and it starts where
    one of the two intervals starts. Forward-filling the current payment and charge at each interval start
    therefore avoids a range join and lets a large account be distributed across tasks.
    """
    is_payment = F.col("is_payment")
    intervals = with_running_sums(
        materialize(items).withColumn("is_payment", F.col("payment_id").isNotNull()),
        within=[*TENANT_ACCOUNT_KEYS, "is_payment"],
        order=["item_date", "payment_id", "charge_id"],
        end="remainder",
    )
    interval_starts = intervals.groupBy(
        *TENANT_ACCOUNT_KEYS, (F.col("end") - F.col("remainder")).alias("start")
    ).agg(
        F.max(F.when(is_payment, F.struct("end", "payment_id"))).alias("payment"),
        F.max(F.when(~is_payment, F.struct("end", "charge_id", "lease_id"))).alias(
            "charge"
        ),
    )
    forward_filled = with_running_maxima(
        interval_starts,
        TENANT_ACCOUNT_KEYS,
        ["start"],
        payment="payment",
        charge="charge",
    )
    start = F.col("start")
    end = F.least("payment.end", "charge.end")
    return forward_filled.filter(
        F.col("payment").isNotNull() & F.col("charge").isNotNull() & (end > start)
    ).select(
        "payment.payment_id",
        "charge.charge_id",
        *TENANT_ACCOUNT_KEYS,
        "charge.lease_id",
        to_money(end - start).alias("allocated_amount"),
        F.lit(clock.as_of).alias("allocation_date"),
        to_money(F.col("payment.end") - end).alias("payment_remaining"),
        to_money(F.col("charge.end") - end).alias("charge_remaining"),
    )


def union_pending_allocations(
    allocations: DataFrame, issued_table: Table, extract: DataFrame
) -> DataFrame:
    """Union the allocations with those issued by earlier runs whose IDs are not yet in the extract."""
    if not issued_table.exists():
        return allocations
    return union_by_name(
        [allocations, issued_table.read().join(extract, _ALLOCATION_ID, "left_anti")]
    )


def write_allocations(allocations: DataFrame, issued_table: Table) -> DataFrame:
    """Append the allocations with generated IDs for posting, and return the stored rows without the ID column."""
    run_id = f"run-{len(issued_table.batches()) + 1}"
    hash_input = F.to_json(
        F.struct(
            F.lit(run_id).alias("run"), "allocation_date", "payment_id", "charge_id"
        )
    )
    with_ids = allocations.withColumn(
        _ALLOCATION_ID, F.concat(F.lit("AUTO-"), F.sha2(hash_input, 256))
    )
    return issued_table.draft_addition(with_ids, run_id).publish().drop(_ALLOCATION_ID)
