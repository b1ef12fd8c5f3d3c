"""Reconcile repair invoices in the ledger against the work orders they reference."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.columns import is_true
from rentroll.functions.numbers import ONE_CENT, to_money, money_sum
from rentroll.operators.combine import union_by_name

# Repairs below this amount are posted as monthly totals and have no individual invoice.
INVOICE_THRESHOLD = Decimal("700.00")


def select_invoice_lines(
    entries: DataFrame, excluded_journals: Sequence[str]
) -> DataFrame:
    """Return repair expense lines that reference a work order, skipping the excluded journals."""
    is_included = ~F.col("journal_id").isin(list(excluded_journals))
    return entries.filter(is_included).filter(
        "account_code = 'EXP_REPAIRS' AND work_order_id IS NOT NULL"
    )


def repair_invoice_matching(
    invoice_lines: DataFrame,
    valid_orders: DataFrame,
    source_orders: DataFrame,
    threshold: Decimal = INVOICE_THRESHOLD,
) -> DataFrame:
    """Return each work order that is invoiced or costs at least `threshold`, with its first failed check as the status.

    `valid_orders` passed cleaning; `source_orders` distinguishes rejected orders from those missing in the source.
    The three inputs are unioned and aggregated once rather than joined, so an order with many lines is not a hot key.
    """
    line_amounts = invoice_lines.selectExpr(
        "work_order_id",
        "property_id AS booked_to",
        "debit_amount - credit_amount AS net",
    )
    order_costs = valid_orders.select(
        "work_order_id", "property_id", "vendor_id", "total_cost"
    )
    known_order_ids = source_orders.selectExpr("work_order_id", "true AS is_known")
    totals = (
        union_by_name([line_amounts, order_costs, known_order_ids])
        .groupBy("work_order_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("property_id", "vendor_id", "total_cost", "is_known")
            ),
            F.count("net").alias("line_count"),
            money_sum("net").alias("invoiced_amount"),
            F.expr(
                "if(count(booked_to) = count(net) AND min(booked_to) = max(booked_to), min(booked_to), NULL) AS payer"
            ),
        )
    )
    cost = F.col("total_cost")
    difference = to_money(F.col("invoiced_amount") - cost)
    status = (
        F.when(F.col("is_known").isNull(), "unknown_order")
        .when(cost.isNull(), "rejected_order")
        .when(F.col("line_count") == 0, "not_invoiced")
        .when(~is_true(F.col("payer") == F.col("property_id")), "property_differs")
        .when(F.abs(difference) > ONE_CENT, "amount_differs")
        .otherwise("matched")
    )
    reportable_orders = totals.filter((F.col("line_count") > 0) | (cost >= threshold))
    return reportable_orders.withColumns(
        {"cost_difference": difference, "match_status": status}
    ).drop("is_known", "payer")
