"""Row-level data freshness for the financial marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_property
from rentroll.cleaning.facts import ACCOUNT_COLUMNS, is_writeoff
from rentroll.clock import Clock
from rentroll.finance.comparisons import COHORT_KEYS, MIN_COHORT_SIZE
from rentroll.finance.statements import PROPERTY_MONTH_KEYS, union_actuals_and_budgets
from rentroll.functions.columns import is_true
from rentroll.functions.dates import timestamp_ntz_literal, month_of
from rentroll.ledger.reconciliation import is_booked
from rentroll.operators.combine import union_by_name, with_group_totals
from rentroll.sources.scratch import materialize


def build_mart_freshness(
    ledger: DataFrame,
    budgets: DataFrame,
    charges: DataFrame,
    properties: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return the latest ledger or charge load timestamp for each row of the six financial marts.

    Budget-only rows have a null load timestamp. Mart keys can be derived without computing any metrics, so each
    source is read once, with no ranking or payment matching. `charges` may contain duplicates.
    """
    account_loads = _aggregate_latest_load_time(
        union_actuals_and_budgets(ledger, budgets, clock), *ACCOUNT_COLUMNS
    )
    account_loads = materialize(
        join_property(account_loads, properties, "market_id", "property_class")
    )
    billed = charges.filter(~is_writeoff() & is_booked(clock)).withColumn(
        "performance_month", month_of("due_date")
    )
    marts = [
        _expand_property_month_marts(
            _aggregate_latest_load_time(account_loads, "market_id", "property_class")
        ),
        account_loads.filter("account_type = 'expense'").withColumn(
            "mart_name", F.lit("expense_drivers")
        ),
        join_property(_aggregate_latest_load_time(billed), properties).withColumn(
            "mart_name", F.lit("monthly_collections")
        ),
    ]
    loads = union_by_name(marts).select(
        "mart_name",
        *PROPERTY_MONTH_KEYS,
        "account_code",
        "account_name",
        "source_loaded_at"
    )
    return loads.withColumn(
        "loaded_after_cutoff",
        is_true(F.col("source_loaded_at") > timestamp_ntz_literal(clock.cutoff)),
    )


def _aggregate_latest_load_time(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*PROPERTY_MONTH_KEYS, *extra_keys).agg(
        F.max("source_loaded_at").alias("source_loaded_at")
    )


def _expand_property_month_marts(property_months: DataFrame) -> DataFrame:
    """Explode each property-month into one row per mart that includes it."""
    has_peers = F.col("cohort_size") >= MIN_COHORT_SIZE
    mart_names = F.array(
        F.lit("property_financials"),
        F.lit("portfolio_contribution"),
        F.when(has_peers, "peer_performance"),
        F.when(
            has_peers & (F.col("performance_month") == F.col("newest_month")),
            "financial_review_queue",
        ),
    )
    return (
        with_group_totals(property_months, COHORT_KEYS, cohort_size=F.count("*"))
        .withColumn(
            "newest_month", property_months.agg(F.max("performance_month")).scalar()
        )
        .withColumn("mart_name", F.explode(F.array_compact(mart_names)))
    )
