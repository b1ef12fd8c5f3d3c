"""Quality gates that run the expectations and audits against a portfolio's tables."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.staging import standardize_values
from rentroll.operators.combine import count_rows, union_by_name
from rentroll.plans.portfolio import Portfolio
from rentroll.quality import audits, expectations
from rentroll.quality.checks import QualityGate
from rentroll.session import run_concurrently
from rentroll.sources.scratch import materialize


def build_gates(portfolio: Portfolio) -> dict[str, QualityGate]:
    """Build all quality gates, keyed by name. `build_gates(portfolio)[name].violations(...)` returns failing rows."""
    resolve_table = portfolio.__getitem__
    return {
        "staging": QualityGate(
            expectations.source_expectations(portfolio.sources),
            lambda source: standardize_values(portfolio.raw(source), source),
        ),
        "validated": QualityGate(
            expectations.validated_key_expectations(portfolio.sources), portfolio.valid
        ),
        "integrity": QualityGate(
            expectations.conformed_integrity_expectations(), resolve_table
        ),
        "conformed": QualityGate(
            expectations.conformed_table_expectations(portfolio.clock), resolve_table
        ),
        "core": QualityGate(expectations.core_table_expectations(), resolve_table),
        "identities": QualityGate(
            expectations.mart_identity_expectations(), resolve_table
        ),
        "financial": QualityGate(
            expectations.financial_mart_expectations(), resolve_table
        ),
        "leasing": QualityGate(expectations.leasing_mart_expectations(), resolve_table),
        "operations": QualityGate(
            expectations.operations_mart_expectations(), resolve_table
        ),
    }


def staging_results(portfolio: Portfolio) -> DataFrame:
    """Run the not-null, uniqueness and accepted-value checks on the sources, before any rows are dropped."""
    return build_gates(portfolio)["staging"].results().drop("checked_rows")


def conformed_results(portfolio: Portfolio) -> DataFrame:
    """Run the referential integrity, unique-key and non-empty checks on the dimension and fact tables."""
    allocation_keys_df = portfolio.allocation_facts.select("payment_id", "charge_id")
    if not portfolio.is_shared("allocation_facts"):
        allocation_keys_df = materialize(allocation_keys_df)

    def resolve_table(name: str) -> DataFrame:
        return allocation_keys_df if name == "allocation_facts" else portfolio[name]

    return (
        QualityGate(expectations.conformed_integrity_expectations(), resolve_table)
        .results()
        .drop("checked_rows")
    )


def mart_results(portfolio: Portfolio) -> DataFrame:
    """Run the range and accounting-identity checks on the marts."""
    write_jobs = [
        portfolio.prepare_reconciliations,
        partial(portfolio.share, "repeat_repairs"),
    ]
    run_concurrently(portfolio.spark, call, write_jobs)
    return build_gates(portfolio)["identities"].results().drop("column_name")


def audit_findings(portfolio: Portfolio) -> dict[str, DataFrame]:
    """Return the violations found by each cross-mart audit, keyed by audit name."""
    portfolio.share(
        "charge_balances",
        "status_event_facts",
        "work_order_performance",
        "property_financials",
    )
    return {
        "overallocated_charges": audits.overallocated_charges(
            portfolio.charge_balances
        ),
        "delinquency_receivables_audit": audits.delinquency_receivables_audit(
            portfolio.delinquency_aging, portfolio.receivables_reconciliation
        ),
        "backlog_queue_audit": audits.backlog_queue_audit(
            portfolio.backlog_monthly, portfolio.open_orders, portfolio.clock
        ),
        "review_queue_current": audits.stale_review_queue(
            portfolio.property_financials, portfolio.financial_review_queue
        ),
        "contribution_totals": audits.unbalanced_contributions(
            portfolio.portfolio_contribution
        ),
        "work_order_state": audits.misstated_work_orders(
            portfolio.work_order_performance,
            portfolio.status_event_facts,
            portfolio.clock,
        ),
    }


def assertion_results(portfolio: Portfolio) -> DataFrame:
    """Return the violation count and pass/fail status of each cross-mart audit."""
    return count_rows(audit_findings(portfolio)).select(
        F.col("table_name").alias("assertion_name"),
        F.col("row_count").alias("violation_count"),
        (F.col("row_count") == 0).alias("passed"),
    )


def release_results(portfolio: Portfolio) -> DataFrame:
    """Run all gates and audits and union the results. Each gate runs as a separate job to keep query plans small."""
    jobs = {name: gate.results for name, gate in build_gates(portfolio).items()}
    jobs["audits"] = lambda: assertion_results(portfolio).withColumnRenamed(
        "assertion_name", "test_name"
    )
    result_dfs = run_concurrently(
        portfolio.spark,
        lambda name: materialize(jobs[name]().withColumn("gate", F.lit(name))),
        jobs,
    )
    return union_by_name(result_dfs).select(
        "gate", "test_name", "table_name", "column_name", "violation_count", "passed"
    )
