"""Test cash application against hand-computed allocations and a sequential FIFO reference implementation."""

import random
from collections import deque

from rentroll import Warehouse
from rentroll.ledger.queries import cash_application_run
from tests.comparison import listed
from tests.extracts import write_extract_file, rows, write_extracts

ALLOCATION_COLUMNS = (
    "payment_id",
    "charge_id",
    "allocated_amount",
    "payment_remaining",
    "charge_remaining",
)


def test_allocates_payments_to_charges_fifo_across_leases(jobs_over):
    run_job = jobs_over(
        leases=rows("lease_id unit_id", ("L1", "U1"), ("L2", "U2")),
        charges=rows(
            "charge_id lease_id unit_id due_date charge_type amount approved_credit_amount",
            ("C3", "L1", "U1", "2026-04-01", "rent", 120, 20),
            ("C1", "L2", "U2", "2026-06-30", None, 50, 0),
            ("C1", "L2", "U2", "2026-06-30", None, 50, 0),
            ("C2", "L1", "U1", "2026-06-30", "other_income", 80, 0),
        ),
        payments=rows(
            "payment_id payment_date amount",
            ("P3", "2026-03-01", 60),
            ("P1", "2026-05-01", 90),
            ("P2", "2026-05-01", 30),
        ),
    )
    allocations_df = run_job("cash_application_run")
    assert listed(allocations_df, *ALLOCATION_COLUMNS, "lease_id") == [
        ("P1", "C1", 50, 0, 0, "L2"),
        ("P1", "C3", 40, 50, 0, "L1"),
        ("P2", "C2", 30, 0, 50, "L1"),
        ("P3", "C3", 60, 0, 40, "L1"),
    ]
    assert set(
        listed(allocations_df, "property_id", "tenant_id", "allocation_date")
    ) == {("P1", "T1", "2026-06-30")}


def test_allocates_only_positive_balances_within_same_account(jobs_over):
    run_job = jobs_over(
        leases=[{"lease_id": "L1"}],
        charges=[
            {"charge_id": "open", "amount": 100},
            {"charge_id": "overpaid", "amount": 10},
            {"charge_id": "written-off", "charge_type": "writeoff"},
            {"charge_id": "not-due", "due_date": "2026-07-01"},
            {"charge_id": "not-posted", "posted_at": "2026-07-01"},
            {"charge_id": "no-property", "property_id": None},
        ],
        payments=[
            {"payment_id": "spare", "amount": 500},
            {"payment_id": "overdrawn", "amount": 10},
            {"payment_id": "reversed", "status": "reversed"},
            {"payment_id": "not-posted", "posted_at": "2026-07-01"},
            {"payment_id": "elsewhere", "property_id": "P2"},
            {"payment_id": "no-property", "property_id": None},
        ],
        payment_allocations=rows(
            "payment_id charge_id allocated_amount allocation_date",
            ("overdrawn", "overpaid", 40, "2026-06-02"),
            ("spare", "open", 30, "2026-07-05"),
            ("spare", "not-due", 200, "2026-06-02"),
            ("spare", "unknown", 100, "2026-06-02"),
            ("reversed", "open", 5, "2026-06-02"),
        ),
    )
    assert listed(run_job("cash_application_run"), *ALLOCATION_COLUMNS) == [
        ("spare", "open", 65, 205, 0)
    ]


def test_rerun_is_idempotent_before_and_after_allocations_are_reingested(
    spark, tmp_path
):
    source_dir = write_extracts(
        tmp_path / "extracts",
        leases=[{"lease_id": "L1"}],
        charges=[{"charge_id": "C1", "amount": 100}],
        payments=[{"payment_id": "P1", "amount": 40}],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_cash_application():
        return listed(
            cash_application_run(spark, source_dir, warehouse.root), *ALLOCATION_COLUMNS
        )

    assert run_cash_application() == [("P1", "C1", 40, 0, 60)]
    assert run_cash_application() == []
    write_extract_file(
        source_dir,
        "payment_allocations",
        [row.asDict() for row in warehouse.read("cash_applications").collect()],
    )
    assert cash_application_run(spark, source_dir).isEmpty()
    write_extract_file(source_dir, "payments", [{"payment_id": "P2", "amount": 70}])
    assert run_cash_application() == [("P2", "C1", 60, 10, 0)]
    assert listed(
        warehouse.read("cash_applications"), "payment_id", "allocated_amount"
    ) == [("P1", 40), ("P2", 60)]


def test_account_spanning_many_partitions_matches_sequential_fifo(jobs_over, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    payments = [(f"P{n:03d}", rng.choice([1, 2, 3, 60])) for n in range(150)]
    charges = [(f"C{n:03d}", rng.choice([1, 2, 5, 40])) for n in range(250)]
    expected, open_charges = [], deque(charges)
    for payment_id, payment_balance in payments:
        while payment_balance and open_charges:
            charge_id, charge_balance = open_charges.popleft()
            allocated = min(payment_balance, charge_balance)
            payment_balance -= allocated
            expected.append(
                (
                    payment_id,
                    charge_id,
                    allocated,
                    payment_balance,
                    charge_balance - allocated,
                )
            )
            if charge_balance > allocated:
                open_charges.appendleft((charge_id, charge_balance - allocated))
    run_job = jobs_over(
        leases=[{"lease_id": "L1"}],
        payments=rows("payment_id amount", *payments),
        charges=rows("charge_id amount", *charges),
    )
    assert listed(run_job("cash_application_run"), *ALLOCATION_COLUMNS) == expected
