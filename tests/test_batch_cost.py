"""Test that read and shuffle volumes scale with batch size rather than with the stored history."""

from hashlib import sha256

import pytest

from rentroll.operators import combine
from rentroll.plans.incremental import Load, incremental_collections_merge
from rentroll.streaming.billing import stream_charge_intake, stream_payment_matching
from rentroll.streaming.work_orders import (
    stream_sla_breach_alerts,
    stream_work_order_state,
)
from tests.event_log import logged_work
from tests.extracts import MASTER_DATA, write_extract_file, rows, write_extracts


def merge_all(spark, source_dir, target_dir):
    return incremental_collections_merge(spark, source_dir, target_dir, loads=[Load()])


JOBS = [
    merge_all,
    stream_charge_intake,
    stream_payment_matching,
    stream_work_order_state,
    stream_sla_breach_alerts,
]


def write_daily_extracts(source_dir: str, day: int, count: int) -> None:
    """Write `count` each of paid charges, opened work orders and orphan allocations, with incompressible ids."""
    id_columns = ("charge_id", "payment_id", "work_order_id")
    ids = [sha256(f"{day}/{i}".encode()).hexdigest() for i in range(count)]
    new_rows = [
        dict.fromkeys(id_columns, record_id) | {"source_loaded_at": f"2026-07-0{day}"}
        for record_id in ids
    ]
    for source in (
        "charges",
        "payments",
        "payment_allocations",
        "work_orders",
        "work_order_status_history",
    ):
        write_extract_file(source_dir, source, new_rows)
    write_extract_file(
        source_dir,
        "payment_allocations",
        [row | {"payment_id": row["payment_id"][::-1]} for row in new_rows],
    )


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(combine, "BROADCAST_ENTRIES", 0)


@pytest.mark.parametrize("job", JOBS)
def test_batch_cost_stays_flat_when_history_grows_tenfold(
    spark, tmp_path, nothing_is_small, job
):
    source_dir = write_extracts(
        tmp_path / "extracts", **MASTER_DATA, leases=[{"lease_id": "L1"}]
    )
    shuffle_bytes, input_bytes = [], []
    for day, count in enumerate([1000, 50, 9000, 50], 1):
        write_daily_extracts(source_dir, day, count)
        with logged_work(spark, tmp_path / f"day{day}") as metrics:
            job(spark, source_dir, str(tmp_path / "warehouse"))
        shuffle_bytes.append(
            metrics.task_total("Shuffle Write Metrics", "Shuffle Bytes Written")
        )
        input_bytes.append(metrics.task_total("Input Metrics", "Bytes Read"))
    assert shuffle_bytes[3] < 1.3 * shuffle_bytes[1] < shuffle_bytes[2] / 10
    # The merge is exempt because it scans its buckets, whereas the streaming jobs look up state by key.
    assert job is merge_all or input_bytes[3] < 1.3 * input_bytes[1]


# Once the lease arrives, the merge also counts the two pending charges. The intake stream never retries rejected rows.
@pytest.mark.parametrize(
    ("job", "accepted", "at_last"),
    [
        (merge_all, "sum(charge_count)", 3),
        (stream_charge_intake, "count(net_charge_amount)", 1),
    ],
)
def test_leases_are_shuffled_only_when_their_files_change(
    spark, tmp_path, nothing_is_small, job, accepted, at_last
):
    ids = [sha256(str(i).encode()).hexdigest() for i in range(10_000)]
    source_dir = write_extracts(
        tmp_path / "extracts",
        **MASTER_DATA,
        leases=rows("lease_id unit_id", *zip(ids, ids)),
    )

    def run_batch(day: int) -> tuple[int, int]:
        write_extract_file(source_dir, "charges", [{"charge_id": f"C{day}"}])
        with logged_work(spark, tmp_path / f"day{day}") as metrics:
            result_df = job(spark, source_dir, str(tmp_path / "warehouse"))
        return (
            metrics.task_total("Shuffle Write Metrics", "Shuffle Bytes Written"),
            result_df.selectExpr(accepted).first()[0],
        )

    (first_shuffle_bytes, _), (second_shuffle_bytes, accepted_without_lease) = (
        run_batch(1),
        run_batch(2),
    )
    write_extract_file(source_dir, "leases", [{"lease_id": "L1"}])
    assert (
        second_shuffle_bytes < first_shuffle_bytes / 100
        and not accepted_without_lease
        and run_batch(3)[1] == at_last
    )


@pytest.mark.parametrize("job", [stream_work_order_state, stream_sla_breach_alerts])
def test_restart_without_new_files_reads_no_rows(spark, tmp_path, job):
    source_dir = write_extracts(tmp_path / "extracts", **MASTER_DATA)
    write_daily_extracts(source_dir, 1, 10)
    job(spark, source_dir, str(tmp_path / "warehouse"))
    with logged_work(spark, tmp_path / "restart") as metrics:
        job(spark, source_dir, str(tmp_path / "warehouse"))
    assert metrics.task_total("Input Metrics", "Records Read") == 0
