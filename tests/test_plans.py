"""Test that physical plans are suitable for large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll import Portfolio
from rentroll.cli import discover_jobs
from rentroll.operators.combine import (
    join_aggregated,
    rows_with_keys,
    with_group_totals,
)
from rentroll.plans.builds import LAYER_BY_TABLE
from rentroll.session import BATCH_DEFAULTS
from rentroll.sources.scratch import materialize
from tests.event_log import logged_work


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, messy_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}

    def capture_plan_and_materialize(name, df):
        plans[name] = get_physical_plan(df)
        return materialize(df)

    Portfolio.from_folder(spark, messy_dir).share(
        *LAYER_BY_TABLE, write=capture_plan_and_materialize
    )
    assert plans.keys() == LAYER_BY_TABLE.keys()
    for name, plan in plans.items():
        assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan), name
        # A window spec lists its partition columns first, and they have no sort direction.
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specified)", plan
        ), name


def test_scans_use_column_pruning_and_predicate_pushdown(spark, messy_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    portfolio = Portfolio.from_folder(spark, messy_dir)
    financials_plan = get_physical_plan(portfolio.property_financials)
    collections_plan = get_physical_plan(portfolio.monthly_collections)
    assert "LessThanOrEqual(posting_date,2026-06-30)" in financials_plan
    assert "LessThanOrEqual(allocation_date,2026-06-30)" in collections_plan
    assert not re.search(
        "description|source_record_id", financials_plan + collections_plan
    )
    assert collections_plan.count("charges.parquet") == 1
    assert "work_order_status_history" not in get_physical_plan(portfolio.cost_bridge)


@pytest.fixture
def work_of(spark, messy_dir, settings, tmp_path):
    """Return a function that runs one job in isolation and captures its event log, including intermediate writes."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def run_job(job):
        with logged_work(spark, tmp_path / "log") as event_log:
            discover_jobs()[job](spark, messy_dir).collect()
        return event_log

    return run_job


@pytest.mark.parametrize("job", ["financial_review_queue"])
def test_single_month_reports_push_date_range_down_to_charges_scan(work_of, job):
    scans = work_of(job).scans("charges")
    assert scans and all(
        "GreaterThanOrEqual(due_date,2026-06-01)" in scan for scan in scans
    )
    assert all("LessThanOrEqual(due_date,2026-06-30)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("recurring_issues", {"work_orders": 1, "work_order_status_history": 1}),
        ("repeat_repair_chains", {"work_orders": 1, "work_order_status_history": 1}),
        ("occupancy_scenario", {"leases": 2}),
        ("monthly_trial_balance", {"gl_entries": 1}),
        (
            "financial_mart_freshness",
            {"gl_entries": 1, "budgets": 1, "charges": 1, "payments": 0},
        ),
        (
            "inactive_property_activity",
            {"gl_entries": 1, "charges": 1, "payments": 1, "work_orders": 1},
        ),
        ("sla_policy_revision", {"work_order_status_history": 1}),
        ("unit_rent_roll", {"charges": 1, "payments": 1, "payment_allocations": 1}),
    ],
)
def test_fact_sources_are_not_rescanned_per_consumer(work_of, job, scans):
    event_log = work_of(job)
    assert {source: len(event_log.scans(source)) for source in scans} == scans


def test_category_movers_aggregate_two_months_and_never_shuffle_by_month_alone(work_of):
    event_log = work_of("category_movers")
    filtered_scans = [
        scan
        for scan in event_log.scans("work_orders")
        if "GreaterThanOrEqual(opened_at,2026-05-01" in scan
    ]
    assert (
        len(filtered_scans) == 1
        and "LessThan(opened_at,2026-07-01" in filtered_scans[0]
    )
    assert not re.search(
        r"hashpartitioning\(month_start_date#\d+, \d+\)",
        " ".join(event_log.operators()),
    )


def test_portfolio_does_not_override_icu_case_mapping_config(spark, messy_dir):
    session = spark.newSession()
    config_key = "spark.sql.icu.caseMappings.enabled"
    session.conf.unset(config_key)
    Portfolio.from_folder(session, messy_dir)
    assert session.conf.get(config_key) == "true"


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_totals(df, ["key"], size=F.count("*")),
        lambda df: join_aggregated(df, df.groupBy("key").count(), ["key"]),
        lambda df: rows_with_keys(df, df.select("key")),
    ],
    ids=["group_totals", "aggregated_join", "rows_with_keys"],
)
def test_skewed_key_is_split_across_partitions(spark, settings, operator):
    # Scale Spark's size thresholds down to match the test data.
    settings(
        BATCH_DEFAULTS
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 999)) AS key"
    )
    partition_stats = (
        operator(skewed_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("id"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == 60_000
    assert max(partition.rows for partition in partition_stats) < 6_000
