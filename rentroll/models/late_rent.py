"""Predict which rent charges will be unpaid 30 days past due, using charge and tenant features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.clock import DEFAULT_AS_OF, add_months
from rentroll.functions.columns import is_true
from rentroll.ledger.reconciliation import balance_on, with_receipts
from rentroll.models.training import (
    ModelStore,
    holdout_start,
    build_logistic_pipeline,
    evaluate_classifier,
)
from rentroll.operators.asof import with_totals_before
from rentroll.operators.combine import union_by_name
from rentroll.operators.screening import shuffled_if_large
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

LATE_AFTER_DAYS = 30
TENANT_FEATURES = (
    "log_late_share",
    "log_slow_share",
    "log_early_share",
    "log_charges_judged",
)
CHARGE_FEATURES = ("has_no_property", "has_other_property", "differs_from_rent")

# Being unpaid a few days past due is a weaker signal than being late, but it is available weeks sooner.
_SLOW_AFTER_DAYS = 5
# Additive smoothing: each tenant starts with this many pseudo-charges at these late, slow and early rates.
_PRIOR_CHARGES = 3
_PRIOR_LATE_SHARE = 0.05
_PRIOR_SLOW_SHARE = 0.2
_PRIOR_EARLY_SHARE = 0.2


def rent_outcomes(
    charges: DataFrame, allocations: DataFrame, leases: DataFrame
) -> DataFrame:
    """Flag whether each positive rent charge had a balance 1 day before, 5 days after and 30 days after its due date.

    Also flags early payments and mismatches between the charge and its lease, because payments cannot
    settle a charge billed to the wrong property.
    """
    lease_terms = leases.select(
        "lease_id", F.col("property_id").alias("leased_property_id"), "monthly_rent"
    )
    rent_charges = charges.filter(
        "charge_type = 'rent' AND net_charge_amount > 0"
    ).join(shuffled_if_large(lease_terms), "lease_id")
    mismatch_conditions = (
        "property_id IS NULL",
        "property_id != leased_property_id",
        "charge_amount != monthly_rent",
    )
    mismatch_flags = [
        is_true(F.expr(condition)).alias(name)
        for name, condition in zip(CHARGE_FEATURES, mismatch_conditions, strict=True)
    ]
    horizons = {"is_open": -1, "is_slow": _SLOW_AFTER_DAYS, "is_late": LATE_AFTER_DAYS}
    unpaid_flags = [
        (balance_on(F.date_add("due_date", days)) > 0).alias(name)
        for name, days in horizons.items()
    ]
    is_early = (
        balance_on(F.date_sub("due_date", 1)) < F.col("net_charge_amount")
    ).alias("is_early")
    charges_with_receipts = with_receipts(rent_charges, allocations)
    return charges_with_receipts.select(
        "charge_id",
        "tenant_id",
        "charge_date",
        "due_date",
        *mismatch_flags,
        is_early,
        *unpaid_flags,
    )


def late_rent_features(outcomes: DataFrame) -> DataFrame:
    """Add non-null, point-in-time features from the tenant's payment history before each charge's due date.

    To prevent data leakage, an earlier charge enters the history only on the date its outcome is known,
    so nothing dated on or after the due date is used.
    """

    def build_outcome_events(outcome: str, after_days: int) -> DataFrame:
        return outcomes.select(
            "tenant_id",
            F.greatest(F.date_add("due_date", after_days), "charge_date").alias(
                "due_date"
            ),
            F.lit(1).alias(f"{outcome}_judged"),
            F.col(f"is_{outcome}").cast("int").alias(f"{outcome}_count"),
        )

    payment_history = union_by_name(
        [
            build_outcome_events("late", LATE_AFTER_DAYS),
            build_outcome_events("slow", _SLOW_AFTER_DAYS),
            build_outcome_events("early", 0),
        ]
    )
    priors = {
        "late": _PRIOR_LATE_SHARE,
        "slow": _PRIOR_SLOW_SHARE,
        "early": _PRIOR_EARLY_SHARE,
    }
    log_shares = {
        f"log_{outcome}_share": F.log(
            (F.col(f"{outcome}_count") + _PRIOR_CHARGES * prior)
            / (F.col(f"{outcome}_judged") + _PRIOR_CHARGES)
        )
        for outcome, prior in priors.items()
    }
    return (
        with_totals_before(outcomes, payment_history, "tenant_id", "due_date")
        .withColumns(
            {
                **log_shares,
                "log_charges_judged": F.log1p(F.least("late_judged", F.lit(36))),
            }
        )
        .select(
            "charge_id",
            "tenant_id",
            "due_date",
            "is_open",
            "is_late",
            *TENANT_FEATURES,
            *CHARGE_FEATURES,
        )
    )


def late_rent_risk_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on earlier rent charges and score those due in the five months before the as-of month.

    Training ends one month before the scoring period, so every training label is known before the first
    scored charge is due. Prepaid charges cannot be late, so they are excluded from training and scored 0.
    """
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    outcomes = materialize(
        rent_outcomes(
            portfolio.charge_facts, portfolio.paid_allocations, portfolio.lease_facts
        )
    )
    examples = materialize(late_rent_features(outcomes))
    due_date = F.col("due_date")
    scoring_start = holdout_start(portfolio.clock)

    store = ModelStore(Warehouse(spark, target_dir), "late_rent_risk")
    training = examples.filter(
        F.col("is_open") & (due_date < add_months(scoring_start, -1))
    )
    store.train(
        build_logistic_pipeline(TENANT_FEATURES + CHARGE_FEATURES),
        training,
        F.col("is_late"),
        _PRIOR_LATE_SHARE,
    )
    probability = F.when(F.col("is_open"), F.col("prediction")).otherwise(0.0)
    scores = store.scores.replace(
        store.predict(
            examples.filter(
                (due_date >= scoring_start) & (due_date < portfolio.clock.as_of_month)
            )
        ).select(
            "charge_id",
            "tenant_id",
            "due_date",
            "is_late",
            probability.alias("late_probability"),
        )
    )
    store.report(evaluate_classifier(scores, "is_late", "late_probability"))
    return scores
