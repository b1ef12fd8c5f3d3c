"""Monthly revenue, expense, budget and collections per property."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import PROPERTY_ATTRIBUTES, join_property
from rentroll.cleaning.facts import ACCOUNT_COLUMNS, is_writeoff
from rentroll.clock import Clock
from rentroll.functions.dates import month_of
from rentroll.functions.numbers import to_money, money_sum, zero_if_null, rounded_ratio
from rentroll.ledger.reconciliation import is_booked
from rentroll.operators.combine import union_by_name
from rentroll.sources.schemas import LINEAGE_COLUMNS

PROPERTY_MONTH_KEYS = ["property_id", "performance_month"]

# Lag offsets count rows, not calendar months, so a missing month shifts the comparison period.
ROWS_PER_YEAR = 12


def select_operating_lines(ledger: DataFrame) -> DataFrame:
    """Filter to revenue and expense lines, adding the month and an amount signed by the account's normal balance."""
    net_credit = F.col("credit_amount") - F.col("debit_amount")
    return ledger.filter(F.col("account_type").isin("revenue", "expense")).withColumns(
        {
            "performance_month": month_of("posting_date"),
            "actual_amount": to_money(
                F.when(F.col("account_type") == "revenue", net_credit).otherwise(
                    -net_credit
                )
            ),
        }
    )


def sum_for_account_type(amount_col: str, account_type: str) -> Column:
    """Return an aggregate expression that sums `amount_col` for the given account type."""
    return money_sum(amount_col, F.col("account_type") == account_type)


def property_financials(
    ledger: DataFrame, budgets: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Compute monthly revenue, expense and NOI per property, compared with budget, prior month and prior year.

    Positive variances are favorable.
    """
    totals = (
        union_actuals_and_budgets(ledger, budgets, clock)
        .groupBy(PROPERTY_MONTH_KEYS)
        .agg(
            sum_for_account_type("actual_amount", "revenue").alias("operating_revenue"),
            sum_for_account_type("actual_amount", "expense").alias("operating_expense"),
            sum_for_account_type("budget_amount", "revenue").alias("budget_revenue"),
            sum_for_account_type("budget_amount", "expense").alias("budget_expense"),
        )
    )
    revenue = F.col("operating_revenue")
    expense = F.col("operating_expense")
    budget_revenue = F.col("budget_revenue")
    budget_expense = F.col("budget_expense")
    noi = to_money(revenue - expense)
    budget_noi = to_money(budget_revenue - budget_expense)
    property_window = Window.partitionBy("property_id").orderBy("performance_month")

    def lag_diff(value: Column, offset: int) -> Column:
        return to_money(value - F.lag(value, offset).over(property_window))

    return join_property(
        totals, properties, *PROPERTY_ATTRIBUTES, "stated_unit_count"
    ).select(
        *PROPERTY_MONTH_KEYS,
        *PROPERTY_ATTRIBUTES,
        "stated_unit_count",
        revenue,
        expense,
        noi.alias("noi"),
        rounded_ratio(noi, revenue).alias("noi_margin"),
        budget_revenue,
        budget_expense,
        budget_noi.alias("budget_noi"),
        to_money(revenue - budget_revenue).alias("revenue_favorable_variance"),
        to_money(budget_expense - expense).alias("expense_favorable_variance"),
        to_money(noi - budget_noi).alias("noi_favorable_variance"),
        F.lag(noi).over(property_window).alias("prior_month_noi"),
        F.lag(noi, ROWS_PER_YEAR).over(property_window).alias("prior_year_noi"),
        lag_diff(noi, 1).alias("noi_month_over_month_change"),
        lag_diff(noi, ROWS_PER_YEAR).alias("noi_year_over_year_change"),
        lag_diff(revenue, ROWS_PER_YEAR).alias("revenue_year_over_year_change"),
        lag_diff(expense, ROWS_PER_YEAR).alias("expense_year_over_year_change"),
    )


def expense_drivers(
    ledger: DataFrame, budgets: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Compute monthly expense per property and account, compared with budget and the account code's prior year."""
    group_keys = [*PROPERTY_MONTH_KEYS, "account_code", "account_name"]
    totals = (
        union_actuals_and_budgets(ledger, budgets, clock)
        .filter("account_type = 'expense'")
        .groupBy(group_keys)
        .agg(
            money_sum("actual_amount").alias("actual_expense"),
            money_sum("budget_amount").alias("budget_expense"),
        )
    )
    account_window = Window.partitionBy("property_id", "account_code").orderBy(
        "performance_month", F.asc_nulls_last("account_name")
    )
    actual = F.col("actual_expense")
    budget = F.col("budget_expense")
    prior_year = F.lag(actual, ROWS_PER_YEAR).over(account_window)
    return join_property(totals, properties, "property_name").select(
        *group_keys,
        "property_name",
        actual,
        budget,
        to_money(budget - actual).alias("expense_favorable_variance"),
        prior_year.alias("prior_year_actual_expense"),
        to_money(actual - prior_year).alias("expense_year_over_year_change"),
        rounded_ratio(actual - prior_year, F.abs(prior_year)).alias(
            "expense_year_over_year_change_rate"
        ),
    )


def ledger_drillthrough(
    ledger: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Return the signed ledger lines that sum to each property's revenue and expense, with lineage columns."""
    lines = select_operating_lines(ledger).filter(F.col("posting_date") <= clock.as_of)
    return join_property(lines, properties, "property_name").select(
        "gl_entry_id",
        "journal_id",
        "property_id",
        "property_name",
        "posting_date",
        "performance_month",
        *ACCOUNT_COLUMNS,
        "actual_amount",
        "entry_description",
        *LINEAGE_COLUMNS,
    )


def monthly_collections(
    balances: DataFrame, properties: DataFrame, clock: Clock
) -> DataFrame:
    """Compute billed, collected and outstanding amounts per property and due month, regardless of payment month."""
    return aggregate_collections(compute_billed_amounts(balances, clock), properties)


def compute_billed_amounts(charges: DataFrame, clock: Clock) -> DataFrame:
    """Filter to booked charges with a non-null type other than write-off, adding the due month and billing measures."""
    return charges.filter(~is_writeoff() & is_booked(clock)).withColumns(
        {
            "performance_month": month_of("due_date"),
            "charge_count": F.lit(1),
            "charges_net_of_credits": F.col("net_charge_amount"),
        }
    )


def aggregate_collections(amounts: DataFrame, properties: DataFrame) -> DataFrame:
    """Sum billed and collected amounts per property and month. The output can be passed back in to re-aggregate."""
    totals = amounts.groupBy(PROPERTY_MONTH_KEYS).agg(
        *(
            zero_if_null(F.sum(count_col)).alias(count_col)
            for count_col in ("charge_count", "allocation_count")
        ),
        *(
            money_sum(amount_col).alias(amount_col)
            for amount_col in (
                "charges_net_of_credits",
                "approved_credit_amount",
                "allocated_payment_amount",
            )
        ),
    )
    billed = F.col("charges_net_of_credits")
    collected = F.col("allocated_payment_amount")
    return join_property(totals, properties, "property_name").select(
        *PROPERTY_MONTH_KEYS,
        "property_name",
        "charge_count",
        "allocation_count",
        billed,
        "approved_credit_amount",
        collected,
        to_money(billed - collected).alias("outstanding_charge_balance"),
        rounded_ratio(collected, billed).alias("collection_rate"),
    )


def union_actuals_and_budgets(
    ledger: DataFrame, budgets: DataFrame, clock: Clock
) -> DataFrame:
    """Union ledger and budget lines so that a single aggregation can align them without a join."""
    actual_lines = select_operating_lines(ledger).filter(
        F.col("posting_date") <= clock.as_of
    )
    budget_lines = budgets.filter(
        F.col("budget_month") <= clock.as_of
    ).withColumnRenamed("budget_month", "performance_month")
    return union_by_name(
        [
            actual_lines.select(
                *PROPERTY_MONTH_KEYS,
                *ACCOUNT_COLUMNS,
                "actual_amount",
                "source_loaded_at",
            ),
            budget_lines.select(
                *PROPERTY_MONTH_KEYS, *ACCOUNT_COLUMNS, "budget_amount"
            ),
        ]
    )
