"""Accounting jobs, each of which reads a directory of source extracts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rentroll.clock import DEFAULT_AS_OF
from rentroll.ledger import (
    account_statements,
    cash_application,
    invoices,
    posting,
    trial_balance,
)
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.warehouse import Warehouse


def journal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether the debits and credits of each journal balance."""
    return Portfolio.from_folder(spark, source_dir).journal_reconciliation


def receivables_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ending receivable balance for each tenant and lease."""
    return Portfolio.from_folder(spark, source_dir, as_of).receivables_reconciliation


def payment_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how much of each posted payment is applied, unapplied or overallocated."""
    return Portfolio.from_folder(spark, source_dir, as_of).payment_reconciliation


def financial_controls(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the eight reconciliation checks between the ledger, subledgers and marts."""
    return Portfolio.from_folder(spark, source_dir, as_of).financial_controls


def leasing_controls(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Whether tenant balances add up and the lease source is fresh."""
    return Portfolio.from_folder(spark, source_dir, as_of).leasing_controls


def rent_billing_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Bill each leased unit for every unbilled month in the history window and return all bills."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    bills = posting.bill_monthly_rent(portfolio.lease_facts, portfolio.clock)
    return posting.insert_new_bills(
        bills, Warehouse(spark, target_dir).table("ledger", "rent_bills")
    )


def month_end_journal_posting(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Post each month's billing, cash and repairs as balanced journals and return the posted lines."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    journal_lines = posting.month_end_journals(
        portfolio.valid("charges"),
        portfolio.payment_facts,
        portfolio.work_order_facts,
        portfolio.clock,
    )
    return posting.post_journals(
        journal_lines,
        Warehouse(spark, target_dir).table("ledger", "month_end_journals"),
    )


def monthly_trial_balance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly running balances per property and account, and check that the books balance."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    return trial_balance.monthly_trial_balance(portfolio.gl_facts, portfolio.clock)


def cash_application_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Allocate unapplied cash to the same tenant's open charges, oldest first, and return this run's allocations.

    Allocations are appended to the `cash_applications` table, and later runs treat them as applied. Book them
    under the `payment_allocation_id` stored there so they can be deduplicated when they appear in a later extract.
    """
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    target_table = Warehouse(spark, target_dir).table("ledger", "cash_applications")
    allocations = cash_application.union_pending_allocations(
        portfolio.applied_cash, target_table, portfolio.raw("payment_allocations")
    )
    open_items = cash_application.get_open_items(
        portfolio.payment_facts, portfolio.charge_facts, allocations, portfolio.clock
    )
    return cash_application.write_allocations(
        cash_application.allocate_payments_fifo(open_items, portfolio.clock),
        target_table,
    )


def repair_invoice_matching(
    spark: SparkSession,
    source_dir: str,
    threshold: Decimal = invoices.INVOICE_THRESHOLD,
) -> DataFrame:
    """Match repair invoices to work orders, flagging missing or unsupported invoices and property or amount mismatches."""
    portfolio = Portfolio.from_folder(spark, source_dir)
    invoice_lines = invoices.select_invoice_lines(
        portfolio.valid("gl_entries"), portfolio.excluded_journals
    )
    return invoices.repair_invoice_matching(
        invoice_lines,
        portfolio.work_order_facts,
        portfolio.raw("work_orders"),
        threshold,
    )


def tenant_account_statements(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each tenant's account statement with running balances and return the statement lines."""
    portfolio = Portfolio.from_folder(spark, source_dir, as_of)
    statement_lines = account_statements.account_statements(
        portfolio.charge_facts, portfolio.payment_facts, portfolio.clock
    )
    return (
        Warehouse(spark, target_dir)
        .table("ledger", "account_statements")
        .replace(statement_lines)
    )
