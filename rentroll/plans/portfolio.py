"""Definitions of all warehouse tables and their upstream dependencies."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.cleaning import dimensions, facts, quarantine
from rentroll.cleaning.staging import normalize
from rentroll.cleaning.validation import filter_valid_rows
from rentroll.clock import DEFAULT_AS_OF, Clock, month_end
from rentroll.finance import comparisons, review, statements
from rentroll.leasing import (
    actions,
    benchmarks,
    delinquency,
    lifecycle,
    occupancy,
    scenario,
)
from rentroll.ledger import controls, reconciliation
from rentroll.maintenance import (
    backlog,
    cost_bridge,
    recurrence,
    service_levels,
    vendors,
    workload,
)
from rentroll.operators.screening import ScreenedRows, shuffled_if_large
from rentroll.plans.lazy import LazyTables, table
from rentroll.session import (
    BATCH_DEFAULTS,
    PORTFOLIO_DEFAULTS,
    apply_defaults,
    run_concurrently,
)
from rentroll.sources.extracts import list_delivered_sources, read_extract
from rentroll.sources.schemas import LINEAGE_COLUMNS, RENT_BENCHMARKS, SOURCES
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import RAW_LAYER, Warehouse


class Portfolio(LazyTables):
    """A rental portfolio as of a given date. Each table is a lazy attribute that reads only the sources it needs.

    `raw` returns the DataFrame for a source name. `policy` overrides the standard service-level policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        as_of: date = DEFAULT_AS_OF,
        *,
        sources: Sequence[str] = SOURCES,
        excluded_journals: Sequence[str] = facts.EXCLUDED_JOURNALS,
        policy: Sequence[service_levels.ServiceLevel] = (),
    ):
        super().__init__(spark)
        apply_defaults(spark, BATCH_DEFAULTS | PORTFOLIO_DEFAULTS)
        self.raw = raw
        self.clock = Clock(as_of)
        self.sources = sources
        self.excluded_journals = excluded_journals
        self.policy = policy or service_levels.standard_service_levels(self.clock)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, **options
    ) -> "Portfolio":
        """Create a portfolio from a folder of extracts or from the raw layer of a warehouse folder."""
        warehouse = Warehouse(spark, folder)
        if loaded_sources := [name for _, name in warehouse.published(layer=RAW_LAYER)]:
            return cls(
                spark,
                lambda source: warehouse.table(RAW_LAYER, source).read(),
                as_of,
                sources=loaded_sources,
                **options,
            )
        read_source = partial(read_extract, spark, folder)
        return cls(
            spark,
            read_source,
            as_of,
            sources=list_delivered_sources(spark, folder),
            **options,
        )

    def valid(self, source: str) -> DataFrame:
        """Return the normalized rows of a source that pass its validation rules."""
        return filter_valid_rows(normalize(self.raw(source), source), source)

    # Dimensions

    @table
    def calendar_days(self) -> DataFrame:
        return dimensions.calendar_days(self.spark, self.clock)

    @table
    def property_dim(self) -> DataFrame:
        return dimensions.property_dim(self.valid("rental_properties"), self.clock)

    @table
    def known_units(self) -> DataFrame:
        return dimensions.known_units(self.valid("rental_units"), self.property_dim)

    @table
    def unit_dim(self) -> DataFrame:
        return dimensions.unit_dim(self.known_units)

    @table
    def tenant_dim(self) -> DataFrame:
        return dimensions.tenant_dim(self.valid("tenants"))

    @table
    def vendor_dim(self) -> DataFrame:
        return dimensions.vendor_dim(self.valid("service_vendors"))

    @table
    def rent_benchmark_dim(self) -> DataFrame:
        if RENT_BENCHMARKS in self.sources:
            return dimensions.rent_benchmark_dim(self.valid(RENT_BENCHMARKS))
        return benchmarks.build_asking_rent_benchmarks(self.known_units, self.clock)

    # Facts

    @table
    def contested_start_days(self) -> DataFrame:
        return facts.contested_start_days(self.valid("leases"))

    @table
    def lease_facts(self) -> DataFrame:
        # Materialize the conflicting start dates so Spark knows their size and, if small, avoids shuffling leases.
        self.share("contested_start_days")
        return facts.lease_facts(self.valid("leases"), self.contested_start_days)

    def screened_charges(self) -> ScreenedRows:
        """Return the valid charges screened against leases, memoized for all downstream tables."""
        return self._resolve(
            "screened_charges",
            lambda: facts.screen_charges(self.valid("charges"), self.lease_facts),
        )

    @table
    def charge_facts(self) -> DataFrame:
        return facts.build_screened_charge_facts(
            self.screened_charges(), shuffled_if_large(self.lease_facts)
        )

    @table
    def payment_facts(self) -> DataFrame:
        return facts.payment_facts(self.valid("payments"))

    @table
    def paid_allocations(self) -> DataFrame:
        return facts.paid_allocations(
            self.valid("payment_allocations"), shuffled_if_large(self.payment_facts)
        )

    @table
    def allocation_facts(self) -> DataFrame:
        return facts.allocation_facts(
            self.paid_allocations, shuffled_if_large(self.charge_facts)
        )

    @table
    def gl_facts(self) -> DataFrame:
        return facts.gl_facts(self.valid("gl_entries"), self.excluded_journals)

    @table
    def budget_facts(self) -> DataFrame:
        return facts.budget_facts(self.valid("budgets"))

    @table
    def work_order_facts(self) -> DataFrame:
        return facts.work_order_facts(self.valid("work_orders"), self.vendor_dim)

    @table
    def status_event_facts(self) -> DataFrame:
        orders = shuffled_if_large(self.work_order_facts)
        return facts.status_event_facts(self.valid("work_order_status_history"), orders)

    # Load status and rejected rows

    @table
    def source_load_status(self) -> DataFrame:
        return quarantine.source_load_status(
            {source: self.raw(source) for source in self.sources}, self.clock
        )

    @table
    def cleaning_tally(self) -> DataFrame:
        cleaned = {
            source: self[target.table]
            for source, target in quarantine.TARGET_TABLES.items()
        }
        return quarantine.reconcile_ids(
            {source: self.raw(source) for source in cleaned}, cleaned
        )

    @table
    def rejected_rows(self) -> DataFrame:
        self.share("cleaning_tally")
        return quarantine.rejected_rows(
            {source: self.raw(source) for source in SOURCES}, self.cleaning_tally
        )

    # Reconciliations

    @table
    def matched_cash(self) -> DataFrame:
        charges = shuffled_if_large(self.charge_facts)
        return reconciliation.matched_cash(
            charges, self.paid_allocations, self.clock.as_of
        )

    def prepare_reconciliations(self) -> None:
        """Materialize `matched_cash` for both charge and payment balances, unless `charge_balances` is already shared."""
        self.share(
            "charge_balances" if self.is_shared("charge_balances") else "matched_cash"
        )

    @table
    def charge_balances(self) -> DataFrame:
        if self.is_shared("matched_cash"):
            return self.matched_cash.filter("NOT is_stray").drop("is_stray")
        allocations = (
            self.allocation_facts
            if self.is_shared("allocation_facts")
            else self.paid_allocations
        )
        return reconciliation.charge_balances(
            shuffled_if_large(self.charge_facts), allocations, self.clock.as_of
        )

    @table
    def journal_reconciliation(self) -> DataFrame:
        return reconciliation.journal_reconciliation(self.gl_facts)

    @table
    def receivables_reconciliation(self) -> DataFrame:
        return reconciliation.receivables_reconciliation(
            self.charge_balances, self.clock
        )

    @table
    def applied_cash(self) -> DataFrame:
        """The same rows as `allocation_facts`, for consumers that do not need the charge columns."""
        if self.is_shared("allocation_facts"):
            return self.allocation_facts
        allocations, leases = map(
            shuffled_if_large, (self.paid_allocations, self.lease_facts)
        )
        return facts.filter_matched_allocations(
            allocations, self.screened_charges(), leases
        )

    @table
    def payment_reconciliation(self) -> DataFrame:
        if self.is_shared("matched_cash"):
            allocations = reconciliation.drop_unmatched_allocations(
                self.paid_allocations, self.matched_cash, self.clock.as_of
            )
        else:
            allocations = self.applied_cash
        return reconciliation.payment_reconciliation(
            shuffled_if_large(self.payment_facts), allocations, self.clock
        )

    # Finance

    @table
    def property_financials(self) -> DataFrame:
        return statements.property_financials(
            self.gl_facts, self.budget_facts, self.property_dim, self.clock
        )

    @table
    def expense_drivers(self) -> DataFrame:
        return statements.expense_drivers(
            self.gl_facts, self.budget_facts, self.property_dim, self.clock
        )

    @table
    def ledger_drillthrough(self) -> DataFrame:
        return statements.ledger_drillthrough(
            self.gl_facts, self.property_dim, self.clock
        )

    @table
    def monthly_collections(self) -> DataFrame:
        return statements.monthly_collections(
            self.charge_balances, self.property_dim, self.clock
        )

    def collections_in(self, month: date) -> DataFrame:
        """Return one month of `monthly_collections`.

        Unless the full table is already shared, only that month's charges and their allocations are joined.
        """
        if self.is_shared("monthly_collections"):
            return self.monthly_collections.filter(F.col("performance_month") == month)

        def build_collections() -> DataFrame:
            due_charges = self.valid("charges").filter(
                F.col("due_date").between(month, month_end(month))
            )
            allocations = self.valid("payment_allocations").join(
                due_charges, "charge_id", "left_semi"
            )
            paid_allocations = facts.paid_allocations(allocations, self.payment_facts)
            balances = reconciliation.charge_balances(
                facts.charge_facts(due_charges, self.lease_facts),
                paid_allocations,
                self.clock.as_of,
            )
            return materialize(
                statements.monthly_collections(balances, self.property_dim, self.clock)
            )

        return self._resolve(f"collections_in_{month}", build_collections)

    def prepare_month(self, report_date: date) -> None:
        """Concurrently materialize `property_financials` and the collections for the month of `report_date`."""
        tasks = [
            partial(self.share, "property_financials"),
            partial(self.collections_in, report_date.replace(day=1)),
        ]
        run_concurrently(self.spark, call, tasks)

    def newest_collections_by(self, report_date: date) -> DataFrame:
        """Return the latest month of `monthly_collections` starting on or before `report_date`.

        This is almost always the month containing `report_date`, so that month is checked first.
        """
        current_collections = self.collections_in(report_date.replace(day=1))
        if not current_collections.isEmpty():
            return current_collections
        charges_with_lease = facts.filter_charges_with_lease(
            self.valid("charges"), self.lease_facts
        )
        billed = charges_with_lease.filter(
            ~facts.is_writeoff() & reconciliation.is_booked(self.clock)
        )
        billed = billed.filter(F.col("due_date") <= report_date).join(
            self.property_dim, "property_id", "left_semi"
        )
        latest_due_date = billed.agg(F.max("due_date")).first()[0]
        return (
            self.collections_in(latest_due_date.replace(day=1))
            if latest_due_date
            else current_collections
        )

    @table
    def peer_gaps(self) -> DataFrame:
        self.share("property_financials")
        return comparisons.peer_gaps(self.property_financials)

    @table
    def peer_performance(self) -> DataFrame:
        return comparisons.peer_performance(self.peer_gaps)

    @table
    def portfolio_contribution(self) -> DataFrame:
        self.share("property_financials")
        return comparisons.portfolio_contribution(self.property_financials)

    @table
    def financial_review_queue(self) -> DataFrame:
        return self.review_queue_by(self.clock.as_of)

    def review_queue_by(self, report_date: date) -> DataFrame:
        """Return the review queue for the latest month that has financials and starts on or before `report_date`."""
        self.prepare_month(report_date)
        month_col = F.col("performance_month")
        month = self.property_financials.filter(month_col <= report_date).agg(
            F.max(month_col)
        ).first()[0] or report_date.replace(day=1)
        return review.financial_review_queue(
            self.property_financials.filter(month_col == month),
            self.collections_in(month),
        )

    @table
    def financial_controls(self) -> DataFrame:
        self.prepare_reconciliations()
        return controls.financial_controls(
            ledger=self.gl_facts,
            charges=self.charge_balances,
            journals=self.journal_reconciliation,
            receivables=self.receivables_reconciliation,
            payments=self.payment_reconciliation,
            financials=self.property_financials,
            collections=self.monthly_collections,
            clock=self.clock,
        )

    # Leasing

    @table
    def occupancy_spans(self) -> DataFrame:
        return occupancy.occupancy_spans(
            self.property_dim, self.unit_dim, self.lease_facts, self.clock
        )

    @table
    def daily_occupancy(self) -> DataFrame:
        return occupancy.daily_occupancy(self.occupancy_spans)

    @table
    def month_end_occupancy(self) -> DataFrame:
        return occupancy.month_end_occupancy(self.occupancy_spans)

    @table
    def lease_terms(self) -> DataFrame:
        return self.lease_facts.drop("move_in_date", "move_out_date", *LINEAGE_COLUMNS)

    @table
    def renewal_turnover(self) -> DataFrame:
        return lifecycle.renewal_turnover(
            self.lease_terms, self.property_dim, self.clock
        )

    @table
    def vacancy_episodes(self) -> DataFrame:
        return lifecycle.vacancy_episodes(
            self.lease_terms, self.property_dim, self.clock
        )

    @table
    def expiration_exposure(self) -> DataFrame:
        return lifecycle.expiration_exposure(
            self.lease_terms, self.known_units, self.tenant_dim, self.clock
        )

    @table
    def occupancy_scenario(self) -> DataFrame:
        if not self.is_shared("lease_facts"):
            self.share("lease_terms")
        return scenario.occupancy_scenario(
            properties=self.property_dim,
            units=self.unit_dim,
            leases=self.lease_terms,
            renewals=self.renewal_turnover,
            vacancies=self.vacancy_episodes,
            expirations=self.expiration_exposure,
            clock=self.clock,
        )

    @table
    def delinquency_aging(self) -> DataFrame:
        return delinquency.delinquency_aging(
            self.charge_balances, self.known_units, self.tenant_dim, self.clock
        )

    @table
    def leasing_action_queue(self) -> DataFrame:
        return actions.leasing_action_queue(
            self.expiration_exposure, self.delinquency_aging
        )

    @table
    def leasing_controls(self) -> DataFrame:
        return controls.leasing_controls(
            self.receivables_reconciliation, self.lease_facts, self.clock
        )

    # Maintenance

    @table
    def sla_policy(self) -> DataFrame:
        return service_levels.sla_policy(self.spark, self.policy)

    @table
    def property_months(self) -> DataFrame:
        return workload.property_months(self.property_dim, self.unit_dim, self.clock)

    @table
    def work_order_performance(self) -> DataFrame:
        return service_levels.work_order_performance(
            orders=shuffled_if_large(self.work_order_facts),
            events=self.status_event_facts,
            known_units=self.known_units,
            vendors=self.vendor_dim,
            policy=self.sla_policy,
            clock=self.clock,
        )

    @table
    def maintenance_monthly(self) -> DataFrame:
        return workload.maintenance_monthly(
            self.property_months, self.work_order_performance
        )

    @table
    def category_monthly(self) -> DataFrame:
        return workload.category_monthly(
            self.property_months, self.work_order_performance
        )

    @table
    def backlog_monthly(self) -> DataFrame:
        return backlog.backlog_monthly(
            self.property_months,
            self.work_order_facts,
            self.status_event_facts,
            self.sla_policy,
            self.clock,
        )

    @table
    def cost_bridge(self) -> DataFrame:
        return cost_bridge.cost_bridge(
            self.property_months, self.work_order_performance
        )

    @table
    def repair_orders(self) -> DataFrame:
        return recurrence.repair_orders(self.work_order_facts)

    @table
    def repeat_repairs(self) -> DataFrame:
        if not self.is_shared("work_order_facts"):
            self.share("repair_orders")
        events = self.valid("work_order_status_history")
        return recurrence.repeat_repairs(
            self.repair_orders, events, self.known_units, self.sla_policy
        )

    @table
    def recurring_issues(self) -> DataFrame:
        self.share("repeat_repairs")
        return recurrence.recurring_issues(self.repeat_repairs)

    @table
    def vendor_scorecard(self) -> DataFrame:
        return vendors.vendor_scorecard(self.work_order_performance)

    @table
    def open_orders(self) -> DataFrame:
        return service_levels.open_orders(self.work_order_performance)

    @table
    def maintenance_action_queue(self) -> DataFrame:
        return service_levels.maintenance_action_queue(self.work_order_performance)
