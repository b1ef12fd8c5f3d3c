"""Predict a work order's cost from features available when it is opened."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.functions.numbers import clamp
from rentroll.models.training import ModelStore, holdout_start
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

FEATURES = ("category", "priority", "maintenance_type", "vendor_id", "opening_month")

# Cap predictions at the upper limit of the money type so that they stay finite.
_MAX_COST = 1e16


def build_cost_pipeline() -> Pipeline:
    """Build a linear regression pipeline for log cost, so each feature has a multiplicative effect on cost.

    Feature hashing avoids fitting a vocabulary, and null or unseen values contribute nothing.
    """
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=2**15
            ),
            LinearRegression(
                solver="l-bfgs",
                regParam=1e-3,
                standardization=False,
                maxIter=15,
                tol=1e-4,
            ),
        ]
    )


def repair_cost_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on orders opened before the six-month holdout, then compute expected and excess cost for later ones."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    opened_on = F.col("opened_at").cast("date")
    orders = portfolio.work_order_facts.withColumn(
        "opening_month", F.month(opened_on).cast("string")
    )
    in_training = opened_on < holdout_start(portfolio.clock)
    training = materialize(orders.filter(in_training).select(*FEATURES, "total_cost"))

    store = ModelStore(Warehouse(spark, target_dir), "repair_cost")
    store.train(
        build_cost_pipeline(), training, F.log1p("total_cost"), default_prediction=0.0
    )
    expected_cost = clamp(F.expm1("prediction"), 0.0, _MAX_COST)
    scores = store.scores.replace(
        store.predict(orders.filter(~in_training)).select(
            "work_order_id",
            "vendor_id",
            "total_cost",
            expected_cost.alias("expected_cost"),
            (F.col("total_cost") - expected_cost).alias("excess_cost"),
        )
    )
    store.report(_evaluate_cost_model(scores, training))
    return scores


def _evaluate_cost_model(
    scores: DataFrame, training: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training median."""
    median = training.select(
        F.percentile_approx(F.col("total_cost").cast("double"), 0.5)
    ).scalar()
    errors = scores.select(
        F.abs("excess_cost").alias("model"),
        F.abs(F.col("total_cost") - median).alias("median"),
    )
    metrics = errors.agg(
        F.count("*").alias("holdout_rows"),
        F.avg("model").alias("mean_absolute_error"),
        F.avg("median").alias("mean_absolute_error_of_median"),
    )
    return metrics.first().asDict()
