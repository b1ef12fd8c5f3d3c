"""Management reports over the leasing marts, optionally filtered by property.

These marts are single-day snapshots, so selections with a date are rejected. The jobs instead build the marts
as of that date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.cleaning.dimensions import join_property
from rentroll.clock import Clock
from rentroll.functions.numbers import to_money, money_sum, zero_if_null, percent
from rentroll.operators.combine import cross_join_aggregates, union_by_name
from rentroll.operators.ranking import number_rows
from rentroll.operators.selection import SELECT_ALL, Selection

CLUSTER_SIZE = 40


def leasing_summary(
    *,
    occupancy: DataFrame,
    expirations: DataFrame,
    delinquencies: DataFrame,
    actions: DataFrame,
    clock: Clock,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return one row with unit-weighted occupancy on the as-of date, rent at risk, unpaid rent and open actions."""
    apply_selection = selection.snapshot
    occupancy_pct = percent(F.sum("occupied_units"), F.sum("active_rentable_units"))
    return cross_join_aggregates(
        apply_selection(occupancy)
        .filter(F.col("occupancy_date") == clock.as_of)
        .agg(occupancy_pct.alias("physical_occupancy_pct")),
        apply_selection(expirations).agg(
            money_sum("unmitigated_rent_exposure").alias("unmitigated_monthly_rent")
        ),
        apply_selection(delinquencies).agg(
            money_sum("outstanding_balance").alias("delinquent_balance")
        ),
        apply_selection(actions).agg(F.count("*").alias("open_action_count")),
    )


def leasing_worklists(
    actions: DataFrame,
    expirations: DataFrame,
    delinquencies: DataFrame,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Union actions, expiring leases and unpaid charges as three worklists, each ranked by priority."""

    def build_worklist(
        list_name: str,
        mart: DataFrame,
        id_col: str,
        date_col: str,
        amount_col: str,
        sort_keys: list[Column],
    ) -> DataFrame:
        return selection.snapshot(mart).select(
            F.lit(list_name).alias("list_name"),
            F.col(id_col).alias("item_id"),
            "property_id",
            "unit_number",
            "tenant_name",
            F.col(date_col).alias("item_date"),
            F.col(amount_col).alias("amount"),
            F.array(*(to_money(key) for key in sort_keys)).alias("ascending_keys"),
        )

    by_score = [-F.col("priority_score")]
    by_urgency = [
        F.col("is_mitigated"),
        F.col("days_to_expiration"),
        F.col("contractual_monthly_rent"),
    ]
    by_age = [-F.col("days_past_due"), -F.col("outstanding_balance")]
    worklists = [
        build_worklist(
            "actions",
            actions,
            "action_id",
            "action_date",
            "financial_exposure",
            by_score,
        ),
        build_worklist(
            "expirations",
            expirations,
            "lease_id",
            "expiration_date",
            "contractual_monthly_rent",
            by_urgency,
        ),
        build_worklist(
            "delinquency",
            delinquencies,
            "charge_id",
            "due_date",
            "outstanding_balance",
            by_age,
        ),
    ]
    return number_rows(
        union_by_name(worklists),
        "list_position",
        ["ascending_keys", "item_id"],
        within=["list_name"],
    ).select(
        "list_name",
        "item_id",
        "list_position",
        "property_id",
        "unit_number",
        "tenant_name",
        "item_date",
        "amount",
    )


def occupancy_outlook_long(
    scenario: DataFrame, properties: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Unpivot the occupancy forecast to long format for charting, with one series per property and scenario."""
    return (
        join_property(selection.snapshot(scenario), properties, "property_name")
        .unpivot(
            ids=["property_id", "forecast_month_end", "property_name"],
            values=["committed_occupancy_pct", "base_scenario_occupancy_pct"],
            variableColumnName="scenario",
            valueColumnName="occupancy_pct",
        )
        .select(
            "property_id",
            "forecast_month_end",
            "scenario",
            "property_name",
            "occupancy_pct",
        )
    )


def expiration_ladder(
    expirations: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate lease count and contractual rent by expiration month and mitigation status."""
    return (
        selection.snapshot(expirations)
        .groupBy("expiration_month", "mitigation_status")
        .agg(
            F.count("*").alias("lease_count"),
            money_sum("contractual_monthly_rent").alias("contractual_rent"),
        )
    )


def expiration_clusters(
    expirations: DataFrame, end_date: date, cluster_size: int = CLUSTER_SIZE
) -> DataFrame:
    """Aggregate unmitigated expirations through `end_date` per property, flagging counts of at least `cluster_size`."""
    is_at_risk = ~F.col("is_mitigated") & (F.col("expiration_date") <= end_date)
    return expirations.groupBy("property_id", "property_name").agg(
        F.count_if(is_at_risk).alias("unmitigated_count"),
        money_sum("unmitigated_rent_exposure", is_at_risk).alias("rent_at_risk"),
        (F.count_if(is_at_risk) >= cluster_size).alias("is_cluster"),
    )


def retention_summary(
    renewals: DataFrame, vacancies: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarize historical renewals, turnover and vacancy per property, ranked by average vacancy days descending."""
    renewal_stats = (
        selection.snapshot(renewals)
        .groupBy("property_id", "property_name")
        .agg(
            F.count("*").alias("completed_expirations"),
            F.count_if("is_renewal").alias("renewals"),
            F.count_if("is_turnover").alias("turnovers"),
            percent(F.count_if("is_renewal"), F.count("*")).alias("renewal_rate_pct"),
        )
    )
    vacancy_stats = vacancies.groupBy("property_id").agg(
        F.count("*").alias("vacancy_episode_count"),
        F.avg("vacancy_days").alias("average_vacancy_days"),
        F.max("vacancy_days").alias("longest_vacancy_days"),
    )
    summary = renewal_stats.join(vacancy_stats, "property_id", "left").withColumn(
        "vacancy_episode_count", zero_if_null("vacancy_episode_count")
    )
    return number_rows(
        summary, "vacancy_rank", [F.desc("average_vacancy_days"), "property_id"]
    )


def aging_summary(
    delinquencies: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate outstanding balance and unpaid charge count by aging bucket."""
    return (
        selection.snapshot(delinquencies)
        .groupBy("aging_bucket")
        .agg(
            money_sum("outstanding_balance").alias("outstanding_balance"),
            F.count("*").alias("charge_count"),
        )
    )
