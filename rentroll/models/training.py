"""Model training, persistence and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.clock import Clock, add_months
from rentroll.operators.combine import literal_table
from rentroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 6

_LAYER = "models"


def holdout_start(clock: Clock) -> date:
    """Return the first day of the holdout period, the most recent months that are excluded from training."""
    return add_months(clock.as_of_month, 1 - HOLDOUT_MONTHS)


class ModelStore:
    """Warehouse storage for a model's versions, scores and holdout metrics."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.versions = warehouse.folder(_LAYER, name)
        self.scores = warehouse.table(_LAYER, f"{name}_scores")
        self.quality = warehouse.table(_LAYER, f"{name}_quality")

    def train(
        self,
        pipeline: Pipeline,
        examples: DataFrame,
        label: Column,
        default_prediction: float,
    ) -> None:
        """Fit the pipeline and save it as a new version. If `examples` is empty, save a constant predictor."""
        if examples.isEmpty():
            pipeline = Pipeline(
                stages=[
                    SQLTransformer(
                        statement=f"SELECT *, {default_prediction}D AS prediction FROM __THIS__"
                    )
                ]
            )
        version_dir = self.versions.next_folder()
        pipeline.fit(examples.withColumn("label", label.cast("double"))).save(
            version_dir
        )
        self.versions.commit(version_dir)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column using the latest saved model."""
        return PipelineModel.load(self.versions.live_folders()[-1]).transform(df)

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Write the holdout metrics to the quality table and log them."""
        self.quality.replace(
            literal_table(
                self.quality.spark, "metric string, value double", metrics.items()
            )
        )
        log.info("Holdout quality of %s: %s", self.name, dict(metrics))


def build_logistic_pipeline(feature_cols: Sequence[str]) -> Pipeline:
    """Build a logistic regression pipeline whose `prediction` is a probability. It converges in a few iterations."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", regParam=1e-4, maxIter=10, tol=1e-3
            ),
        ]
    )


def evaluate_classifier(
    holdout: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the holdout's row count, base rate and ROC AUC. The AUC is None unless both classes are present."""
    scored = holdout.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(probability_col).alias("rawPrediction"),
    )
    row_count, base_rate = scored.agg(F.count("*"), F.avg("label")).first()
    auc = (
        BinaryClassificationEvaluator().evaluate(scored)
        if row_count and 0 < base_rate < 1
        else None
    )
    return {"holdout_rows": row_count, "base_rate": base_rate, "area_under_roc": auc}
