"""Test that the models beat a naive baseline on holdout data and have no target leakage."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rentroll import Portfolio
from rentroll.models.late_rent import (
    late_rent_features,
    late_rent_risk_model,
    rent_outcomes,
)
from rentroll.models.renewal import renewal_likelihood_model
from rentroll.models.repair_cost import repair_cost_model
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
)
from tests.extracts import MASTER_DATA, rows, write_extracts
from tests.messy import generate_messy_portfolio


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def test_late_rent_model_meets_auc_threshold_with_injected_nulls(spark, data_dir):
    if not os.path.isdir(source_dir := os.path.join(data_dir, "odd")):
        pytest.skip("The samples have no copy with injected nulls.")
    assert (
        area_under_roc(
            collect_sorted_rows(
                late_rent_risk_model(spark, source_dir), "is_late", "late_probability"
            )
        )
        >= 0.65
    )


def test_repair_cost_model_beats_median_baseline(spark, sample_dir, tmp_path):
    predictions_df = repair_cost_model(spark, sample_dir, str(tmp_path))
    assert_matches_definition(
        predictions_df.drop("expected_cost", "excess_cost"),
        "orders_to_score",
        sample_dir,
    )
    predictions = predictions_df.collect()
    assert all(
        row.expected_cost >= 0 and math.isfinite(row.expected_cost)
        for row in predictions
    )
    train_df = Portfolio.from_folder(spark, sample_dir).work_order_facts.filter(
        "year(opened_at) < 2026"
    )
    median = train_df.agg(F.median("total_cost")).first()[0]
    baseline_error = sum(abs(float(row.total_cost) - median) for row in predictions)
    assert sum(abs(row.excess_cost) for row in predictions) <= 0.9 * baseline_error


def test_holdout_labels_do_not_affect_predictions(spark, messy_dir, tmp_path):
    tables = generate_messy_portfolio()
    for lease in tables["leases"]:
        if str(lease["lease_end_date"]) >= "2026" and lease["outcome"] == "renewed":
            lease["outcome"] = "turned_over"
    for order in tables["work_orders"]:
        if str(order["opened_at"]) >= "2026" and order["labor_cost"]:
            order["labor_cost"] = 99999
    modified_dir = write_extracts(tmp_path, **tables)
    for model, *columns in (
        (renewal_likelihood_model, "lease_id", "renewal_probability"),
        (repair_cost_model, "work_order_id", "expected_cost"),
    ):
        assert_same_rows(
            collect_sorted_rows(model(spark, modified_dir), *columns),
            collect_sorted_rows(model(spark, messy_dir), *columns),
        )


def test_late_rent_features_exclude_payments_on_or_after_due_date(spark, messy_dir):
    portfolio = Portfolio.from_folder(spark, messy_dir)
    portfolio.share("charge_facts", "paid_allocations")

    def collect_features(allocations_df):
        features_df = late_rent_features(
            rent_outcomes(portfolio.charge_facts, allocations_df, portfolio.lease_facts)
        )
        return collect_sorted_rows(
            features_df.filter("due_date <= '2026-03-01'").drop("is_late")
        )

    all_allocations_df = portfolio.paid_allocations
    assert collect_features(all_allocations_df) == collect_features(
        all_allocations_df.filter("allocation_date < '2026-03-01'")
    )


def test_models_predict_defaults_when_training_set_is_empty(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, **MASTER_DATA, leases=[{}], work_orders=[{"category": None}]
    )
    renewals_df = renewal_likelihood_model(spark, source_dir)
    assert collect_sorted_rows(renewals_df, "score_group", "renewal_probability") == [
        ("upcoming", 0.75)
    ]
    assert collect_sorted_rows(
        repair_cost_model(spark, source_dir), "expected_cost"
    ) == [(0,)]


def test_rent_unpaid_after_30_days_is_labeled_late_with_single_training_row(
    spark, tmp_path
):
    source_dir = write_extracts(
        tmp_path,
        leases=[{"lease_id": "L1"}],
        charges=rows(
            "charge_id due_date",
            ("trained", "2025-11-30"),
            ("day-30", "2026-01-01"),
            ("day-31", "2026-01-01"),
        ),
        payments=[{"payment_id": "Y1"}],
        payment_allocations=rows(
            "payment_id charge_id allocation_date",
            ("Y1", "day-30", "2026-01-31"),
            ("Y1", "day-31", "2026-02-01"),
        ),
    )
    predictions_df = late_rent_risk_model(spark, source_dir).filter(
        "late_probability BETWEEN 0 AND 1"
    )
    assert collect_by_key(predictions_df, "charge_id", "is_late") == {
        "day-30": False,
        "day-31": True,
    }
