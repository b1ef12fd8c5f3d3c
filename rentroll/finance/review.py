"""Scoring and prioritization of properties for financial review."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.finance.comparisons import peer_gaps, portfolio_contribution
from rentroll.finance.statements import PROPERTY_MONTH_KEYS
from rentroll.functions.numbers import zero_if_null, ratio, shortfall
from rentroll.operators.ranking import number_rows

# Weight of each adverse signal in the review score. Ties for the strongest signal are broken in this order.
SIGNAL_WEIGHTS = {"budget_gap": 35, "trend": 30, "collection": 20, "peer": 15}


def financial_review_queue(
    month_financials: DataFrame,
    collections: DataFrame,
    weights: Mapping[str, int] = SIGNAL_WEIGHTS,
    high_threshold: float = 10,
    medium_threshold: float = 4,
) -> DataFrame:
    """Score and rank the properties in a single month of the financial report.

    Each signal is a shortfall relative to its baseline: the budget, prior-year NOI, a 100% collection
    rate or the peer average. Properties with too few peers are excluded.
    """
    peers = peer_gaps(month_financials).select(
        "property_id", "noi_per_unit_vs_peer", "peer_average_noi_per_unit"
    )
    contributions = portfolio_contribution(month_financials).select(
        "property_id", "noi_portfolio_contribution", "adverse_trend_scope"
    )
    signals = (
        month_financials.join(peers, "property_id")
        .join(contributions, "property_id")
        .join(
            collections.select(*PROPERTY_MONTH_KEYS, "collection_rate"),
            PROPERTY_MONTH_KEYS,
            "left",
        )
        .select(
            "property_id",
            "property_name",
            "performance_month",
            "noi",
            "noi_favorable_variance",
            "noi_portfolio_contribution",
            "adverse_trend_scope",
            _relative_shortfall("noi_favorable_variance", "budget_noi").alias(
                "budget_gap_component"
            ),
            _relative_shortfall("noi_year_over_year_change", "prior_year_noi").alias(
                "trend_component"
            ),
            shortfall(F.col("collection_rate") - 1)
            .cast("double")
            .alias("collection_component"),
            _relative_shortfall(
                "noi_per_unit_vs_peer", "peer_average_noi_per_unit"
            ).alias("peer_component"),
        )
    )
    weighted_sum = sum(
        zero_if_null(f"{signal}_component") * weight
        for signal, weight in weights.items()
    )
    # The first cast removes floating-point error so that the second rounds exact halves correctly.
    scored = signals.withColumn(
        "review_score", weighted_sum.cast("decimal(24,10)").cast("decimal(18,4)")
    )
    score = F.col("review_score")
    ranked = number_rows(
        scored,
        "review_rank",
        [score.desc(), F.abs("noi_favorable_variance").desc(), "property_id"],
    )
    priority = (
        F.when(score >= high_threshold, "high")
        .when(score >= medium_threshold, "medium")
        .otherwise("monitor")
    )
    return ranked.withColumns(
        {"review_priority": priority, "action_signal": _strongest_signal()}
    )


def _relative_shortfall(variance_col: str, baseline_col: str) -> Column:
    return ratio(shortfall(variance_col), F.abs(baseline_col))


def _strongest_signal() -> Column:
    """Return the name of the largest positive signal, first on ties. "collection" requires a non-null peer signal."""
    budget_gap, trend, collection, peer = (
        F.col(f"{signal}_component") for signal in SIGNAL_WEIGHTS
    )
    max_signal = F.greatest(budget_gap, trend, collection, peer)
    return (
        F.when(max_signal <= 0, "monitor")
        .when(budget_gap == max_signal, "budget_gap")
        .when(trend == max_signal, "trend")
        .when(peer.isNull(), "monitor")
        .when(collection == max_signal, "collection")
        .otherwise("peer")
    )
