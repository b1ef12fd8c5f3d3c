"""Tests for building, releasing, comparing and serving the warehouse."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from rentroll import Selection, Warehouse, cli
from rentroll.leasing import scenario
from rentroll.maintenance import vendors
from rentroll.maintenance.service_levels import ServiceLevel
from rentroll.operators.combine import count_rows
from rentroll.plans import builds, comparisons, loading, serving
from rentroll.sources.extracts import MissingColumnsError
from tests.comparison import assert_same_rows, collect_by_key, collect_sorted_rows
from tests.event_log import logged_work
from tests.extracts import MASTER_DATA, write_extract_file, rows, write_extracts
from tests.sound import build_valid_portfolio


@pytest.fixture(scope="module")
def build(spark, sample_dir, tmp_path_factory):
    """Build a warehouse from the sample portfolio and return it with each table's reported layer and row count."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    report_df = builds.warehouse_full_build(spark, sample_dir, warehouse.root)
    return warehouse, collect_by_key(report_df, "table_name", "layer", "row_count")


@pytest.fixture(scope="module")
def views(build):
    return serving.register_views(build[0])


def test_detail_views_add_columns_and_preserve_row_counts(spark, build, views):
    row_counts_df = count_rows({name: spark.table(f"{name}_detail") for name in views})
    assert collect_by_key(row_counts_df, "table_name", "row_count") == {
        name: row_count for name, (_, row_count) in build[1].items()
    }
    review_row = spark.table("financial_review_queue_detail").first()
    assert review_row.noi - review_row.budget_noi == review_row.noi_favorable_variance
    assert review_row.analytics_as_of_date == date(2026, 6, 30)


@pytest.mark.usefixtures("views")
@pytest.mark.parametrize(
    ("mart", "column", "values"),
    [
        ("work_order_performance", "policy_version", ["standard-1"]),
        ("maintenance_action_queue", "policy_version", ["standard-1"]),
        ("receivables_reconciliation", "reconciliation_status", ["reconciled"]),
        ("occupancy_scenario", "base_scenario_method", [scenario.METHOD_DESCRIPTION]),
        (
            "leasing_controls",
            "check_label",
            ["Leases are up to date", "Tenant balances add up"],
        ),
    ],
)
def test_detail_views_include_policy_status_and_method_labels(
    spark, mart, column, values
):
    assert [
        value
        for (value,) in collect_sorted_rows(
            spark.table(f"{mart}_detail").select(column).distinct()
        )
    ] == values


@pytest.mark.usefixtures("views")
@pytest.mark.parametrize(
    ("mart", "law"),
    [
        (
            "property_financials",
            "operating_revenue - prior_year_operating_revenue <=> revenue_year_over_year_change",
        ),
        (
            "property_financials",
            "operating_expense - prior_year_operating_expense <=> expense_year_over_year_change",
        ),
        (
            "cost_bridge",
            "total_maintenance_cost - prior_total_maintenance_cost <=> total_cost_change",
        ),
        ("peer_performance", "peer_property_count = cohort_size - 1"),
    ],
)
def test_detail_views_include_consistent_baseline_columns(spark, mart, law):
    assert collect_sorted_rows(
        spark.table(f"{mart}_detail").selectExpr(law).distinct()
    ) == [(True,)]


@pytest.mark.parametrize("mart", ["ledger_drillthrough", "category_monthly"])
def test_monthly_query_reads_only_requested_month(spark, build, tmp_path, mart):
    warehouse = build[0]
    month_column = builds.MONTH_COLUMN_BY_TABLE[mart]
    with logged_work(spark, tmp_path / "log") as metrics:
        result_df = serving.query_monthly_mart(
            warehouse,
            mart,
            Selection(date(2026, 3, 15)),
            [month_column, "property_id"],
            month_column,
        )
        actual_rows = collect_sorted_rows(result_df)
    assert metrics.task_total("Input Metrics", "Records Read") == len(actual_rows) > 0
    assert actual_rows == collect_sorted_rows(
        warehouse.read(mart).filter(f"{month_column} = '2026-03-01'"),
        *result_df.columns,
    )
    assert (
        serving.query_monthly_mart(
            warehouse, mart, Selection(date(2001, 1, 1)), [month_column], month_column
        ).count()
        == 0
    )


@pytest.mark.usefixtures("views")
def test_mart_queries_bind_parameters_and_are_read_only(spark, build):
    query = "SELECT market_id, recommended_action FROM leasing_action_queue_detail WHERE priority_tier = :tier;"
    assert (
        serving.query_marts(spark, query, {"tier": "high"})
        .filter("recommended_action IS NOT NULL")
        .count()
        > 0
    )
    assert serving.query_marts(spark, query, {"tier": "high' OR 'a' = 'a"}).count() == 0
    with pytest.raises(MissingColumnsError, match="noi"):
        serving.query_marts(
            spark, query, {"tier": "high"}, required_columns=["market_id", "noi"]
        )
    for statement in (
        "DROP VIEW unit_dim",
        "SELECT 1; DROP VIEW unit_dim",
        "SELECT 1); DROP VIEW unit_dim; (",
        "",
    ):
        with pytest.raises(ParseException):
            serving.query_marts(spark, statement)
    with pytest.raises(MissingColumnsError, match="rent_roll"):
        serving.query_monthly_mart(
            build[0], "property_financials", Selection(), ["noi", "rent_roll"]
        )


def test_release_is_published_only_when_all_tests_pass(spark, tmp_path):
    source_dir = write_extracts(tmp_path / "extracts", **build_valid_portfolio())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    results_df = builds.full_release_test_suite(spark, source_dir, warehouse.root)
    assert collect_sorted_rows(results_df.filter("release_blocked OR NOT passed")) == []
    assert {name for (name,) in collect_sorted_rows(results_df, "table_name")} >= set(
        builds.LAYER_BY_TABLE
    )
    published_rows = collect_sorted_rows(warehouse.read("property_financials"))

    write_extract_file(
        source_dir, "gl_entries", [{"journal_id": "one-sided", "credit_amount": 5}]
    )
    arguments = [
        "run",
        "full_release_test_suite",
        "--source-dir",
        source_dir,
        "--target-dir",
        warehouse.root,
    ]
    assert cli.main(arguments) == 1
    assert ("journal_balanced",) in collect_sorted_rows(
        warehouse.read("release_tests").filter("NOT passed"), "test_name"
    )
    assert collect_sorted_rows(warehouse.read("property_financials")) == published_rows


def test_custom_as_of_date_shifts_all_date_boundaries(spark, messy_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    kpis = builds.leasing_product_refresh(
        spark, messy_dir, warehouse.root, date(2025, 2, 28)
    ).first()

    def get_date_range(table, column):
        return tuple(
            map(str, warehouse.read(table).agg(F.min(column), F.max(column)).first())
        )

    assert get_date_range("daily_occupancy", "occupancy_date") == (
        "2022-03-01",
        "2025-02-28",
    )
    assert get_date_range("occupancy_scenario", "forecast_month_end") == (
        "2025-03-31",
        "2026-02-28",
    )
    assert get_date_range("delinquency_aging", "due_date")[1] <= "2025-02-28"
    exposure = (
        warehouse.read("leasing_action_queue")
        .agg(F.sum("financial_exposure"))
        .first()[0]
    )
    assert kpis.unmitigated_monthly_rent + kpis.delinquent_balance == exposure


def test_build_accepts_custom_sla_policy(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, **MASTER_DATA, work_orders=[{"priority": "routine", "status": "open"}]
    )
    policy = [ServiceLevel("ours", "routine", 24, 240, date(2026, 1, 1))]
    assert (
        builds.maintenance_product_refresh(spark, source_dir, policy=policy)
        .first()
        .open_order_count
        == 1
    )


def test_rebuilds_are_identical(spark, messy_dir):
    results = comparisons.rebuild_repeatability_check(
        spark, messy_dir, tolerance=0
    ).collect()
    assert len({row[:2] for row in results}) == 6
    assert all(
        row.baseline_rows == row.candidate_rows > 0 and row[4:] == (True, 0, 0.0)
        for row in results
    )


def test_nondeterministic_report_fails_repeatability_check(
    spark, tmp_path, monkeypatch
):
    original_scorecard = vendors.vendor_scorecard
    call_counter = count()

    def nondeterministic_scorecard(orders_df):
        return original_scorecard(orders_df).withColumn(
            "cost_per_order_delta", F.lit(next(call_counter) / 1e6)
        )

    monkeypatch.setattr(vendors, "vendor_scorecard", nondeterministic_scorecard)
    with pytest.raises(comparisons.NotRepeatableError):
        comparisons.rebuild_repeatability_check(
            spark, write_extracts(tmp_path, **build_valid_portfolio())
        )


@pytest.mark.parametrize("from_raw_layer", [False, True])
def test_late_arriving_rows_restate_and_add_months(spark, tmp_path, from_raw_layer):
    entries = rows(
        "posting_date credit_amount source_loaded_at",
        ("2026-04-30", 70, "2026-06-30 23:59:59"),
        ("2026-05-31", 100, "2026-06-01"),
        ("2026-05-31", 20, "2026-07-01"),
    )
    source_dir = write_extracts(
        tmp_path,
        **MASTER_DATA,
        gl_entries=entries,
        budgets=[{"source_loaded_at": "2026-07-02"}],
    )
    if from_raw_layer:
        loading.raw_layer_load(
            spark, source_dir, source_dir := str(tmp_path / "warehouse")
        )
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    assert_same_rows(
        comparisons.restatement_diff(spark, source_dir).drop("property_id").collect(),
        [(may, metric, "changed", 100, 120) for metric in ("operating_revenue", "noi")]
        + [
            (june, metric, "added", None, 0)
            for metric in (
                "operating_revenue",
                "operating_expense",
                "noi",
                "budget_noi",
            )
        ],
    )
