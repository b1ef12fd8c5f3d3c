"""Staging: standardize each extract's values and rename its columns to match the warehouse. No rows are dropped."""

from pyspark.sql import DataFrame

from rentroll.functions.dates import month_of
from rentroll.functions.text import lower_code, trimmed, upper_code

_ACCOUNT_STANDARDIZERS = {
    "account_code": upper_code,
    "account_name": trimmed,
    "account_type": lower_code,
}

_COLUMN_STANDARDIZERS = {
    "rental_properties": {
        "property_name": trimmed,
        "market_id": upper_code,
        "property_class": upper_code,
    },
    "rental_units": {"unit_number": trimmed},
    "tenants": {"tenant_name": trimmed},
    "leases": {"outcome": lower_code},
    "charges": {"charge_type": lower_code},
    "payments": {"status": lower_code},
    "payment_allocations": {},
    "gl_entries": _ACCOUNT_STANDARDIZERS,
    "budgets": {"budget_month": month_of, **_ACCOUNT_STANDARDIZERS},
    "service_vendors": {"vendor_name": trimmed},
    "work_orders": dict.fromkeys(
        ("status", "priority", "category", "maintenance_type"), lower_code
    ),
    "work_order_status_history": {"status": lower_code},
    "rent_benchmarks": {
        "market_id": upper_code,
        "county_name": trimmed,
        "state_code": upper_code,
    },
}

# Source column names that would be ambiguous after joins.
_COLUMN_RENAMES = {
    "rental_properties": {"unit_count": "stated_unit_count"},
    "leases": {"outcome": "lease_outcome"},
    "charges": {"amount": "charge_amount"},
    "payments": {"amount": "payment_amount", "status": "payment_status"},
    "gl_entries": {"description": "entry_description"},
    "work_orders": {"status": "work_order_status"},
    "work_order_status_history": {"status": "work_order_status"},
    "rent_benchmarks": {"source_url": "benchmark_source_url"},
}


def standardize_values(raw_df: DataFrame, source: str) -> DataFrame:
    """Trim names, normalize the case of codes and truncate budget dates to the month. Record ids are unchanged."""
    return raw_df.withColumns(
        {
            column: standardize(column)
            for column, standardize in _COLUMN_STANDARDIZERS[source].items()
        }
    )


def normalize(raw_df: DataFrame, source: str) -> DataFrame:
    """Standardize an extract's values and apply the warehouse column names."""
    return standardize_values(raw_df, source).withColumnsRenamed(
        _COLUMN_RENAMES.get(source, {})
    )
