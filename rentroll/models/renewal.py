"""Predict lease renewal probability from features available on the lease start date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF
from rentroll.functions.numbers import clamp, ratio
from rentroll.leasing.scenario import DEFAULT_RENEWAL_RATE
from rentroll.models.training import (
    ModelStore,
    holdout_start,
    build_logistic_pipeline,
    evaluate_classifier,
)
from rentroll.operators.asof import with_totals_before
from rentroll.operators.combine import union_by_name
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

FEATURES = (
    "is_short_term",
    "log_term",
    "rent_premium",
    "bedrooms",
    "log_earlier_leases",
    "property_renewal_rate",
)

_SHORT_TERM_DAYS = 100
# Smoothing weight: a property's observed renewal rate outweighs the default beyond this many ended leases.
_PRIOR_LEASES = 50


def renewal_features(
    target_leases: DataFrame,
    leases: DataFrame,
    units: DataFrame,
    known_outcomes: DataFrame,
) -> DataFrame:
    """Add non-null model features to `target_leases`, joined on `lease_id`.

    The tenant's earlier leases are counted from `leases`. The property's renewal rate uses only the
    leases in `known_outcomes` that ended before the target lease started.
    """
    start_col = "lease_start_date"
    lease_terms = leases.select(
        "lease_id",
        "property_id",
        "unit_id",
        "tenant_id",
        start_col,
        "lease_end_date",
        "monthly_rent",
    )
    tenant_history = leases.select(
        "tenant_id", start_col, F.lit(1).alias("earlier_leases")
    )
    renewal_history = known_outcomes.select(
        "property_id",
        F.col("lease_end_date").alias(start_col),
        F.lit(1).alias("finished"),
        F.col("is_renewal").cast("int").alias("renewed"),
    )
    with_tenure = with_totals_before(
        lease_terms, tenant_history, "tenant_id", start_col
    )
    with_history = with_totals_before(
        with_tenure, renewal_history, "property_id", start_col
    )
    term_days = F.datediff("lease_end_date", start_col) + 1
    rent_premium = F.coalesce(ratio("monthly_rent", "market_rent") - 1, F.lit(0.0))
    return (
        target_leases.join(with_history, "lease_id")
        .join(units.select("unit_id", "market_rent", "bedrooms"), "unit_id", "left")
        .select(
            *target_leases.columns,
            "property_id",
            (term_days <= _SHORT_TERM_DAYS).alias("is_short_term"),
            F.log(term_days).alias("log_term"),
            clamp(rent_premium, -0.5, 0.5).alias("rent_premium"),
            clamp(F.coalesce("bedrooms", F.lit(1)), 0, 5).alias("bedrooms"),
            F.log1p(F.least("earlier_leases", F.lit(10))).alias("log_earlier_leases"),
            ratio(
                F.col("renewed") + _PRIOR_LEASES * DEFAULT_RENEWAL_RATE,
                F.col("finished") + _PRIOR_LEASES,
            ).alias("property_renewal_rate"),
        )
    )


def renewal_likelihood_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on leases that ended before the six-month holdout, then score holdout and soon-to-expire leases."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    portfolio.share("renewal_turnover")
    in_training = F.col("lease_end_date") < holdout_start(portfolio.clock)
    ended_leases = portfolio.renewal_turnover.select(
        "lease_id",
        F.when(in_training, "training").otherwise("holdout").alias("score_group"),
        "is_renewal",
    )
    expiring_leases = portfolio.expiration_exposure.filter("NOT is_mitigated").select(
        "lease_id", F.lit("upcoming").alias("score_group")
    )
    known_outcomes = portfolio.renewal_turnover.filter(in_training)
    examples = materialize(
        renewal_features(
            union_by_name([ended_leases, expiring_leases]),
            portfolio.lease_facts,
            portfolio.known_units,
            known_outcomes,
        )
    )

    store = ModelStore(Warehouse(spark, target_dir), "renewal_likelihood")
    training = examples.filter("score_group = 'training'")
    store.train(
        build_logistic_pipeline(FEATURES),
        training,
        F.col("is_renewal"),
        DEFAULT_RENEWAL_RATE,
    )
    scores = store.scores.replace(
        store.predict(examples.filter("score_group != 'training'")).select(
            "lease_id",
            "property_id",
            "score_group",
            "is_renewal",
            F.col("prediction").alias("renewal_probability"),
        )
    )
    store.report(
        evaluate_classifier(
            scores.filter("score_group = 'holdout'"),
            "is_renewal",
            "renewal_probability",
        )
    )
    return scores
