"""Helpers for writing hand-crafted source rows as Parquet extracts. All test names, IDs and amounts are synthetic.

Each row is a dict containing only the columns relevant to its test; the remaining columns use the valid
defaults below. Dates, timestamps and monetary amounts may be given as strings.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentroll.sources.schemas import SOURCES, get_column_types, get_id_column

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "boolean": (pa.bool_(), lambda text: text == "True"),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
    "decimal(3,1)": (pa.decimal128(3, 1), Decimal),
}

_COMMON_DEFAULTS = {
    "property_id": "P1",
    "unit_id": "U1",
    "tenant_id": "T1",
    "lease_id": "L1",
    "vendor_id": "V1",
    "work_order_id": "W1",
    "market_id": "NORTH",
    "active_from": "2020-01-01",
    "source_system": "test",
    "source_loaded_at": "2026-06-30 23:59:59",
    "is_synthetic": True,
}
_RENT_ACCOUNT = {
    "account_code": "REV_RENT",
    "account_name": "Rent",
    "account_type": "revenue",
}
_SOURCE_DEFAULTS = {
    "rental_properties": {
        "property_name": "Elm Court",
        "property_class": "A",
        "unit_count": 1,
    },
    "rental_units": {
        "unit_number": "1",
        "bedrooms": 1,
        "market_rent": 1000,
        "is_rentable": True,
    },
    "tenants": {"tenant_name": "A. Tenant", "created_date": "2020-01-01"},
    "leases": {
        "lease_start_date": "2026-01-01",
        "lease_end_date": "2026-12-31",
        "signed_date": "2022-01-01",
        "monthly_rent": 1000,
        "outcome": "pending",
    },
    "charges": {
        "charge_date": "2026-06-01",
        "due_date": "2026-06-01",
        "charge_type": "rent",
        "amount": 1000,
        "approved_credit_amount": 0,
        "posted_at": "2026-06-01",
    },
    "payments": {
        "payment_date": "2026-06-02",
        "amount": 1000,
        "status": "posted",
        "posted_at": "2026-06-02",
    },
    "payment_allocations": {"allocated_amount": 1000, "allocation_date": "2026-06-02"},
    "gl_entries": {
        "journal_id": "J1",
        "posting_date": "2026-06-30",
        "debit_amount": 0,
        "credit_amount": 0,
    }
    | _RENT_ACCOUNT,
    "budgets": {"budget_month": "2026-06-01", "budget_amount": 0} | _RENT_ACCOUNT,
    "service_vendors": {"vendor_name": "Fixit"},
    "work_orders": {
        "opened_at": "2026-06-01 08:00",
        "status": "closed",
        "priority": "normal",
        "category": "HVAC",
        "maintenance_type": "reactive",
        "labor_cost": 100,
        "material_cost": 0,
        "vendor_cost": 0,
    },
    "work_order_status_history": {
        "status": "opened",
        "event_at": "2026-06-01 08:00",
        "event_sequence": 1,
    },
    "rent_benchmarks": {"bedrooms": 1, "fiscal_year": 2026, "fmr_amount": 1000},
}

# The property, unit, tenant and vendor records referenced by the default foreign keys.
MASTER_DATA = {
    "rental_properties": [{"property_id": "P1"}],
    "rental_units": [{"unit_id": "U1"}],
    "tenants": [{"tenant_id": "T1"}],
    "service_vendors": [{"vendor_id": "V1"}],
}


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def build_arrow_table(
    source: str, partial_rows: list[dict], id_prefix: str = ""
) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with defaults."""
    id_column = get_id_column(source)
    defaults = _COMMON_DEFAULTS | _SOURCE_DEFAULTS[source]
    complete_rows = [
        defaults
        | dict.fromkeys((id_column, "source_record_id"), f"{id_prefix}{i:05d}")
        | row
        for i, row in enumerate(partial_rows)
    ]
    columns = {}
    for name, data_type in get_column_types(source).items():
        arrow_type, parse = _TYPES[data_type]
        values = [row.get(name) for row in complete_rows]
        columns[name] = pa.array(
            [None if value is None else parse(str(value)) for value in values],
            arrow_type,
        )
    return pa.table(columns)


def write_extract_file(
    folder: Path | str, source: str, partial_rows: list[dict]
) -> None:
    """Append one Parquet part file to a source's extract."""
    extract_dir = Path(folder, f"{source}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    part = len(list(extract_dir.iterdir()))
    pq.write_table(
        build_arrow_table(source, partial_rows, f"{part}-"),
        extract_dir / f"part-{part}.parquet",
    )


def write_extracts(folder: Path, **rows_by_source: list[dict]) -> str:
    """Write an extract for every source, empty unless rows are given, and return the folder path."""
    for source in {*SOURCES, *rows_by_source}:
        write_extract_file(folder, source, rows_by_source.get(source, []))
    return str(folder)
