"""Entry points that run the quality gates and audits on a directory of extracts.

Gates report violation counts. Use `rentroll.quality.gates.build_gates` to get the violating rows for a check.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentroll.cleaning import facts
from rentroll.clock import DEFAULT_AS_OF
from rentroll.plans.portfolio import Portfolio
from rentroll.quality import gates, ownership, reentries


def staging_test_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of the not-null, uniqueness and accepted-value checks on every source."""
    return gates.staging_results(Portfolio.from_folder(spark, source_dir))


def conformed_test_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of the referential integrity, unique-key and non-empty checks on the conformed tables."""
    return gates.conformed_results(Portfolio.from_folder(spark, source_dir))


def mart_test_gate(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count violations of the range and accounting-identity checks on the marts."""
    return gates.mart_results(Portfolio.from_folder(spark, source_dir, as_of))


def cross_mart_assertions(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count violations of the cross-mart consistency assertions."""
    return gates.assertion_results(Portfolio.from_folder(spark, source_dir, as_of))


def inactive_property_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ledger lines, charges, payments and work orders booked to a property outside its ownership period."""
    portfolio = Portfolio.from_folder(spark, source_dir)
    periods = ownership.ownership_periods(portfolio.property_dim)
    # Filter first: only the few out-of-period charges need to be joined to leases and deduplicated.
    out_of_period_charges = ownership.find_records_outside_ownership(
        portfolio.valid("charges"), periods, "charge_date"
    )
    return ownership.inactive_property_activity(
        ledger=portfolio.gl_facts,
        charges=facts.charge_facts(out_of_period_charges, portfolio.lease_facts),
        payments=portfolio.payment_facts,
        orders=portfolio.work_order_facts,
        periods=periods,
    )


def reentered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate charges, payments, allocations and status events that were re-entered under a new ID."""
    portfolio = Portfolio.from_folder(spark, source_dir)
    return reentries.reentered_records(
        {name: portfolio[name] for name in reentries.DUPLICATE_RULES}
    )
