"""Arrival order, batch sizes and restarts must not change a stream's final output."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from rentroll.sources.schemas import SOURCES
from rentroll.sources.tables import Draft
from rentroll.streaming.actuals import stream_ledger_actuals
from rentroll.streaming.billing import stream_charge_intake, stream_payment_matching
from rentroll.streaming.work_orders import (
    stream_sla_breach_alerts,
    stream_work_order_state,
)
from tests.comparison import assert_matches_definition, collect_by_key
from tests.extracts import MASTER_DATA, write_extract_file, write_extracts
from tests.messy import generate_messy_portfolio

STREAMED_SOURCES = {
    stream_charge_intake: ["charges"],
    stream_payment_matching: ["payments", "payment_allocations"],
    stream_ledger_actuals: ["gl_entries"],
    stream_work_order_state: ["work_order_status_history"],
    stream_sla_breach_alerts: ["work_order_status_history"],
}


@pytest.mark.parametrize("job", STREAMED_SOURCES, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_messy_portfolio()
    events = {source: tables.pop(source) for source in STREAMED_SOURCES[job]}
    for source_rows in events.values():
        random.Random(1).shuffle(source_rows)
    source_dir = write_extracts(
        tmp_path / "extracts",
        **tables,
        **{name: rows[::3] for name, rows in events.items()},
    )
    target_dir = str(tmp_path / "warehouse")
    job(spark, source_dir, target_dir)

    for source, source_rows in events.items():
        write_extract_file(source_dir, source, source_rows[1::3])
        write_extract_file(source_dir, source, source_rows[2::3])
    original_publish = Draft.publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise InterruptedError(
            "stopped after a write, before the batch was recorded as done"
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a write"
    ):
        patch.setattr(Draft, "publish", publish_then_crash)
        job(spark, source_dir, target_dir, max_batch_bytes=1)
    assert_matches_definition(
        job(spark, source_dir, target_dir, max_batch_bytes=1), job.__name__, source_dir
    )


def test_streams_require_source_directory_but_allow_it_to_be_empty(spark, tmp_path):
    for source in ("rental_properties", "leases", "service_vendors", "work_orders"):
        write_extract_file(tmp_path, source, [])
    with pytest.raises(FileNotFoundError, match="gl_entries"):
        stream_ledger_actuals(spark, str(tmp_path))
    for source in SOURCES:
        (tmp_path / f"{source}.parquet").mkdir(exist_ok=True)
    with ThreadPoolExecutor() as pool:
        assert set(
            pool.map(lambda job: job(spark, str(tmp_path)).count(), STREAMED_SOURCES)
        ) == {0}


def test_late_arriving_close_event_within_sla_retracts_alert(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path / "extracts",
        **MASTER_DATA,
        work_orders=[{"work_order_id": "W1"}],
        work_order_status_history=[{}],
    )
    target_dir = str(tmp_path / "warehouse")
    alerts_df = stream_sla_breach_alerts(spark, source_dir, target_dir)
    assert collect_by_key(
        alerts_df, "work_order_id", "deadline_at", "first_closed_at"
    ) == {"W1": ("2026-06-04 08:00:00", None)}
    write_extract_file(
        source_dir,
        "work_order_status_history",
        [{"status": "closed", "event_at": "2026-06-04 08:00"}],
    )
    assert stream_sla_breach_alerts(spark, source_dir, target_dir).count() == 0
