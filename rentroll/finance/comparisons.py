"""Compare each property with its peer cohort and with the whole portfolio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import PROPERTY_ATTRIBUTES
from rentroll.finance.statements import PROPERTY_MONTH_KEYS
from rentroll.functions.numbers import to_money, rounded_ratio, shortfall
from rentroll.operators.combine import with_group_totals
from rentroll.operators.ranking import number_rows

COHORT_KEYS = ("performance_month", "market_id", "property_class")
MIN_COHORT_SIZE = 3

# Per-unit values are summed as high-precision decimals and reported with two fewer decimal places, so a
# property equal to its peers has a gap of exactly zero. With doubles, rounding error could give either sign.
_WORKING_PRECISION = "decimal(36,20)"
_REPORTED_PRECISION = "decimal(36,18)"


def peer_gaps(
    financials: DataFrame, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Compare NOI and revenue per unit with the average of other properties in the same market, class and month."""
    per_unit_df = financials.withColumns(
        {"own_noi": _per_unit("noi"), "own_revenue": _per_unit("operating_revenue")}
    )
    cohort_df = with_group_totals(
        per_unit_df,
        COHORT_KEYS,
        cohort_size=F.count("*"),
        cohort_noi=F.sum("own_noi").cast(_WORKING_PRECISION),
        cohort_revenue=F.sum("own_revenue").cast(_WORKING_PRECISION),
    )
    return cohort_df.filter(F.col("cohort_size") >= min_cohort_size).select(
        *PROPERTY_MONTH_KEYS,
        *PROPERTY_ATTRIBUTES,
        "cohort_size",
        *_peer_comparison_columns("noi"),
        *_peer_comparison_columns("revenue"),
    )


def peer_performance(gaps: DataFrame) -> DataFrame:
    """Add each property's cohort rank to the peer gaps, ordered by descending NOI per unit."""
    return number_rows(
        gaps,
        "cohort_noi_rank",
        [F.desc("noi_per_unit"), "property_id"],
        within=COHORT_KEYS,
    )


def portfolio_contribution(financials: DataFrame) -> DataFrame:
    """Compute each property's share of monthly NOI and budget shortfall, and whether NOI decline is portfolio-wide."""
    budget_shortfall = shortfall("noi_favorable_variance")
    monthly_totals = financials.groupBy("performance_month").agg(
        to_money(F.sum("noi")).alias("portfolio_noi"),
        to_money(F.sum("noi_favorable_variance")).alias(
            "portfolio_noi_favorable_variance"
        ),
        to_money(F.sum("noi_year_over_year_change")).alias(
            "portfolio_noi_year_over_year_change"
        ),
        F.count("*").alias("portfolio_property_count"),
        F.count_if(F.col("noi_year_over_year_change") < 0).alias(
            "properties_with_noi_decline"
        ),
        F.sum(budget_shortfall).alias("portfolio_shortfall"),
    )
    is_portfolio_wide = F.col("properties_with_noi_decline") * 2 >= F.col(
        "portfolio_property_count"
    )
    # One row per calendar month is small enough to broadcast at any portfolio size.
    return financials.join(F.broadcast(monthly_totals), "performance_month").select(
        *PROPERTY_MONTH_KEYS,
        "noi",
        "noi_favorable_variance",
        "portfolio_noi",
        "portfolio_noi_favorable_variance",
        "portfolio_noi_year_over_year_change",
        "portfolio_property_count",
        "properties_with_noi_decline",
        rounded_ratio("noi", "portfolio_noi").alias("noi_portfolio_contribution"),
        rounded_ratio(budget_shortfall, "portfolio_shortfall").alias(
            "unfavorable_variance_contribution"
        ),
        F.when(is_portfolio_wide, "portfolio_wide")
        .otherwise("isolated_or_limited")
        .alias("adverse_trend_scope"),
    )


def _per_unit(amount_column: str) -> Column:
    # Spark's decimal division by an integer column adds 11 to the dividend's scale.
    return F.try_divide(
        F.col(amount_column).cast("decimal(27,11)"), F.col("stated_unit_count")
    ).cast(_WORKING_PRECISION)


def _peer_comparison_columns(measure: str) -> list[Column]:
    property_value = F.col(f"own_{measure}")
    peer_average = F.try_divide(
        F.col(f"cohort_{measure}") - property_value, F.col("cohort_size") - 1
    )
    columns = {
        f"{measure}_per_unit": property_value,
        f"peer_average_{measure}_per_unit": peer_average,
        f"{measure}_per_unit_vs_peer": property_value - peer_average,
    }
    return [
        value.cast(_REPORTED_PRECISION).cast("double").alias(name)
        for name, value in columns.items()
    ]
