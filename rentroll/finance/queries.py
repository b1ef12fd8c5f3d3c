"""Entry points that build the financial reports from a directory of source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning.facts import filter_charges_with_lease
from rentroll.clock import DEFAULT_AS_OF
from rentroll.finance import baselines, freshness, payers, waterfall
from rentroll.ledger.posting import bill_monthly_rent
from rentroll.operators.selection import SELECT_ALL, Selection
from rentroll.plans.portfolio import Portfolio


def property_financials(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly revenue, expense and NOI per property, compared with budget, prior month and prior year."""
    return Portfolio.from_folder(spark, source_dir, as_of).property_financials


def expense_drivers(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly expense per property and account, compared with budget and prior year."""
    return Portfolio.from_folder(spark, source_dir, as_of).expense_drivers


def monthly_collections(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return billed, collected and outstanding amounts per property and due month."""
    return Portfolio.from_folder(spark, source_dir, as_of).monthly_collections


def peer_performance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each property's NOI and revenue per unit with peers in the same market and class."""
    return Portfolio.from_folder(spark, source_dir, as_of).peer_performance


def portfolio_contribution(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each property's share of portfolio NOI and of the budget shortfall."""
    return Portfolio.from_folder(spark, source_dir, as_of).portfolio_contribution


def financial_review_queue(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score and rank properties for review using budget, trend, collection and peer signals."""
    return Portfolio.from_folder(spark, source_dir, as_of).financial_review_queue


def ledger_drillthrough(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the signed ledger lines underlying the financial reports."""
    return Portfolio.from_folder(spark, source_dir, as_of).ledger_drillthrough


def paying_tenant_estimates(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct paying tenants per market."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return payers.estimate_paying_tenants(
        portfolio.payment_facts, portfolio.property_dim, portfolio.clock
    )


def financial_mart_freshness(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest source load timestamp for each row of the six financial marts, flagging post-cutoff loads."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    charges = filter_charges_with_lease(
        portfolio.valid("charges"), portfolio.lease_facts
    )
    return freshness.build_mart_freshness(
        portfolio.gl_facts,
        portfolio.budget_facts,
        charges,
        portfolio.property_dim,
        portfolio.clock,
    )


def comparison_baselines(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return prior-year revenue and expense, peer count and prior-month maintenance per property and month."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    portfolio.share("property_financials")
    financials = portfolio.property_financials
    maintenance = portfolio.maintenance_monthly
    return baselines.comparison_baselines(financials, portfolio.peer_gaps, maintenance)


def rent_revenue_waterfall(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly potential rent per property, less vacancy, loss to lease, unbilled rent, concessions and arrears."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    bills = bill_monthly_rent(portfolio.lease_facts, portfolio.clock)
    return waterfall.rent_revenue_waterfall(
        portfolio.property_dim,
        portfolio.unit_dim,
        bills,
        portfolio.charge_balances,
        portfolio.clock,
    )
