"""Tests for large-table optimizations, run on small inputs. The optimizations must not change the results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentroll import Portfolio, Warehouse
from rentroll.cleaning import facts
from rentroll.cli import discover_jobs
from rentroll.operators import screening
from rentroll.operators.asof import with_totals_before
from rentroll.operators.combine import join_aggregated
from rentroll.plans.builds import publish_tables
from rentroll.quality.checks import Expect, QualityGate
from rentroll.quality.gates import build_gates
from rentroll.quality.reentries import DUPLICATE_RULES, find_duplicate_entries
from tests.comparison import collect_by_key
from tests.event_log import logged_work
from tests.extracts import rows, write_extracts
from tests.test_quarantine import INVALID_ROWS, IDS_BY_REASON

NO_SIZE_THRESHOLD = -1


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(screening, "SMALL_BYTES", NO_SIZE_THRESHOLD)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that builds and collects a DataFrame, returning its rows and the event log of both steps."""

    def collect_with_event_log(build_df):
        with logged_work(spark, tmp_path_factory.mktemp("work") / "log") as event_log:
            actual = Counter(build_df().collect())
        return actual, event_log

    return collect_with_event_log


@pytest.fixture
def small_and_large(run, monkeypatch):
    """Provide a helper that asserts the small- and large-table paths yield the same rows and returns both event logs."""

    def compare_code_paths(build_df):
        expected, small_log = run(build_df)
        monkeypatch.setattr(screening, "SMALL_BYTES", NO_SIZE_THRESHOLD)
        actual, large_log = run(build_df)
        assert actual and actual == expected
        return small_log, large_log

    return compare_code_paths


def shuffled(event_log, unit="Bytes"):
    return event_log.task_total("Shuffle Write Metrics", f"Shuffle {unit} Written")


def get_broadcast_join_keys(event_log):
    return set(
        re.findall(r"BroadcastHashJoin \[(\w+)#", " ".join(event_log.operators()))
    )


@pytest.mark.parametrize("most_keys", [screening.MOST_SUSPECT_KEYS, 0])
def test_screening_returns_same_charges_regardless_of_suspect_key_limit(
    spark, messy_dir, large, monkeypatch, most_keys
):
    monkeypatch.setattr(screening, "MOST_SUSPECT_KEYS", most_keys)
    portfolio = Portfolio.from_folder(spark, messy_dir)
    expected_df = facts.charge_facts(portfolio.valid("charges"), portfolio.lease_facts)
    assert Counter(portfolio.charge_facts.collect()) == Counter(expected_df.collect())
    assert portfolio.screened_charges().clear.isEmpty() == (most_keys == 0)


def test_shuffles_full_rows_only_for_suspect_charges(spark, tmp_path, large, run):
    suspect_charges = rows(
        "charge_id lease_id",
        ("copy", "L1"),
        ("copy", "L1"),
        ("stray", "L9"),
        ("loose", None),
    )
    source_dir = write_extracts(
        tmp_path / "100% new",
        leases=[{"lease_id": "L1"}],
        charges=[{}] * 500 + suspect_charges,
    )
    charges_df = Portfolio.from_folder(spark, source_dir).charge_facts
    actual, event_log = run(lambda: charges_df)
    assert actual.total() == 501 and shuffled(event_log, "Records") < 10


def test_screening_detects_conflicting_charges_with_same_id(portfolio_of, large):
    charges = rows(
        "charge_id source_record_id amount",
        ("copy", "1", 5),
        ("copy", "1", 5),
        ("clash", "2", 5),
        ("clash", "2", 6),
    )
    gate = build_gates(portfolio_of(charges=[*charges, {}]))["validated"]
    assert gate.violations("repeats_are_copies", "charges").collect() == [("clash", 2)]


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_session_overrides_it(
    spark, messy_dir, tmp_path, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse = Warehouse(session, str(tmp_path))
    publish_tables(
        Portfolio.from_folder(session, messy_dir), warehouse, ["payment_facts"]
    )
    assert {
        path.split(".")[-2] for path in warehouse.read("payment_facts").inputFiles()
    } == {chosen or "zstd"}


def test_uniqueness_check_does_not_coalesce_millions_of_ids_into_one_partition(
    spark, messy_dir, run
):
    session = spark.newSession()
    # A quality gate's many shuffles share the available cores, so each may get a parallelism as low as one.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    Portfolio.from_folder(session, messy_dir)
    ids_df = session.range(3_000_000, numPartitions=8).select(
        F.hex(F.xxhash64("id")).alias("id")
    )
    (result,), event_log = run(
        QualityGate([Expect("ids").unique("id")], lambda _: ids_df).results
    )
    shuffle_reads = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in event_log.events
        if "Task Metrics" in event
    ]
    assert (
        result.passed
        and max(metrics["Total Records Read"] for metrics in shuffle_reads) < 1_000_000
    )


def test_mart_quality_gate_scans_charges_once(spark, messy_dir, settings, run):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    _, event_log = run(lambda: discover_jobs()["mart_test_gate"](spark, messy_dir))
    assert len(event_log.scans("charges")) == 1


def test_shared_cash_matching_preserves_reconciliation_results(spark, messy_dir):
    baseline, optimized = (Portfolio.from_folder(spark, messy_dir) for _ in range(2))
    optimized.prepare_reconciliations()
    assert not optimized.matched_cash.filter("is_stray").isEmpty()
    for name in ("charge_balances", "payment_reconciliation"):
        assert Counter(optimized[name].collect()) == Counter(baseline[name].collect())


def test_financial_refresh_scans_charges_once(spark, messy_dir, settings, run):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    _, event_log = run(
        lambda: discover_jobs()["financial_product_refresh"](spark, messy_dir)
    )
    assert len(event_log.scans("charges")) == 1


def test_hash_based_duplicate_detection_reduces_shuffle_size(
    portfolio_of, small_and_large
):
    payments = [{"tenant_id": f"T{n}", "amount": n} for n in (*range(5000), 7, 7)]
    portfolio = portfolio_of(payments=payments)
    small_log, large_log = small_and_large(
        lambda: find_duplicate_entries(
            portfolio.payment_facts, DUPLICATE_RULES["payment_facts"]
        )
    )
    assert shuffled(large_log) < shuffled(small_log) * 0.7


def test_financial_controls_scan_charges_once(spark, messy_dir, settings, run):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    _, event_log = run(lambda: discover_jobs()["financial_controls"](spark, messy_dir))
    assert len(event_log.scans("charges")) == 1


def test_counts_foreign_key_violations_without_shuffling_every_row(
    spark, settings, run
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = {
        "stays": spark.range(10_000, numPartitions=2).selectExpr(
            "nullif(id % 5, 4) AS room"
        ),
        "rooms": spark.range(4, numPartitions=1).selectExpr("id % 2 AS room"),
    }
    (result,), event_log = run(
        QualityGate([Expect("stays").refers_to("rooms", "room")], tables.get).results
    )
    assert result.violation_count == 4_000 and shuffled(event_log, "Records") < 100


def test_prior_running_totals_are_joined_only_for_requested_days(spark, settings, run):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = spark.range(5_000).selectExpr(
        "id % 10 AS key", "id AS day", "1 AS total"
    )
    requested_df = events_df.filter("day = 4999").drop("total")
    actual, event_log = run(
        lambda: with_totals_before(requested_df, events_df, "key", "day")
    )
    assert list(actual) == [(9, 4999, 499)] and shuffled(event_log, "Records") < 11_000


def test_cash_application_does_not_broadcast_large_tables(
    spark, messy_dir, small_and_large
):
    small_log, large_log = small_and_large(
        lambda: discover_jobs()["cash_application_run"](spark, messy_dir)
    )
    assert {"payment_id", "charge_id"} <= get_broadcast_join_keys(
        small_log
    ) - get_broadcast_join_keys(large_log)


def test_rejected_rows_are_fetched_without_shuffling_valid_rows(
    portfolio_of, settings, large, run
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rejected_df = portfolio_of(**INVALID_ROWS, budgets=[{}] * 2_000).rejected_rows
    assert shuffled(run(lambda: rejected_df)[1], "Records") < 500
    expected = {
        record_id: reason
        for reason, record_ids in IDS_BY_REASON.items()
        for record_id in record_ids.split()
    }
    assert collect_by_key(rejected_df, "record_id", "reason") == expected


def test_extra_key_in_aggregated_join_adds_little_shuffle_overhead(
    spark, settings, run
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df, right_df = (
        spark.range(start, start + 50_000, numPartitions=2) for start in (0, 49_999)
    )
    _, baseline_log = run(lambda: left_df.join(right_df, "id"))
    actual, event_log = run(lambda: join_aggregated(left_df, right_df, ["id"]))
    assert (
        list(actual) == [(49_999,)]
        and shuffled(event_log) < shuffled(baseline_log) * 1.25
    )


def test_parent_lookup_is_limited_to_rejected_rows(portfolio_of, large, run):
    allocations = rows(
        "payment_id charge_id allocated_amount", ("R7", "C9", 1), ("R8", "C9", -1)
    )
    payments = [{"payment_id": f"R{n}"} for n in range(2_000)]
    rejected_df = portfolio_of(
        payments=payments, payment_allocations=allocations
    ).rejected_rows
    actual, event_log = run(lambda: rejected_df)
    assert {row.reason for row in actual} == {"missing_parent", "out_of_range"}
    assert shuffled(event_log, "Records") < 500
