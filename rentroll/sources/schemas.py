"""Fixed schemas of the source extracts. The first column of each portfolio extract is its ID column."""

_PROVENANCE_COLUMNS = "source_system string, source_record_id string, source_loaded_at timestamp_ntz, is_synthetic boolean"
LINEAGE_COLUMNS = ("source_system", "source_record_id", "source_loaded_at")

_PORTFOLIO_COLUMNS = {
    "rental_properties": (
        "property_id string, property_name string, market_id string, county_name string, state_code string, "
        "property_class string, year_built int, unit_count int, active_from date, active_to date"
    ),
    "rental_units": (
        "unit_id string, property_id string, unit_number string, bedrooms int, bathrooms decimal(3,1), "
        "square_feet int, market_rent decimal(18,2), is_rentable boolean, active_from date, active_to date"
    ),
    "tenants": "tenant_id string, tenant_name string, created_date date",
    "leases": (
        "lease_id string, property_id string, unit_id string, tenant_id string, lease_start_date date, "
        "lease_end_date date, move_in_date date, move_out_date date, signed_date date, "
        "monthly_rent decimal(18,2), status string, renewal_of_lease_id string, outcome string"
    ),
    "charges": (
        "charge_id string, property_id string, unit_id string, lease_id string, tenant_id string, "
        "charge_date date, due_date date, charge_type string, amount decimal(18,2), "
        "approved_credit_amount decimal(18,2), posted_at timestamp_ntz"
    ),
    "payments": (
        "payment_id string, property_id string, tenant_id string, payment_date date, amount decimal(18,2), "
        "payment_method string, status string, posted_at timestamp_ntz"
    ),
    "payment_allocations": (
        "payment_allocation_id string, payment_id string, charge_id string, allocated_amount decimal(18,2), "
        "allocation_date date"
    ),
    "gl_entries": (
        "gl_entry_id string, journal_id string, property_id string, posting_date date, account_code string, "
        "account_name string, account_type string, debit_amount decimal(18,2), credit_amount decimal(18,2), "
        "work_order_id string, description string"
    ),
    "budgets": (
        "budget_id string, property_id string, budget_month date, account_code string, account_name string, "
        "account_type string, budget_amount decimal(18,2)"
    ),
    "service_vendors": "vendor_id string, vendor_name string, specialty string, active_from date, active_to date",
    "work_orders": (
        "work_order_id string, property_id string, unit_id string, vendor_id string, opened_at timestamp_ntz, "
        "first_response_at timestamp_ntz, closed_at timestamp_ntz, status string, priority string, "
        "category string, maintenance_type string, description string, labor_cost decimal(18,2), "
        "material_cost decimal(18,2), vendor_cost decimal(18,2)"
    ),
    "work_order_status_history": (
        "status_event_id string, work_order_id string, status string, event_at timestamp_ntz, event_sequence int"
    ),
}

# Published fair market rents: an external source that is optional for a portfolio.
RENT_BENCHMARKS = "rent_benchmarks"
_BENCHMARK_COLUMNS = (
    "market_id string, county_name string, state_code string, bedrooms int, fiscal_year int, "
    "fmr_amount decimal(18,2), benchmark_label string, source_url string"
)

SOURCES = tuple(_PORTFOLIO_COLUMNS)
SCHEMAS = {
    source: f"{columns}, {_PROVENANCE_COLUMNS}"
    for source, columns in {
        **_PORTFOLIO_COLUMNS,
        RENT_BENCHMARKS: _BENCHMARK_COLUMNS,
    }.items()
}


def get_column_types(source: str) -> dict[str, str]:
    """Return a mapping of column name to data type for an extract, in schema order."""
    return dict(column.split(" ") for column in SCHEMAS[source].split(", "))


def get_id_column(source: str) -> str:
    """Return the name of a portfolio extract's ID column."""
    return next(iter(get_column_types(source)))
