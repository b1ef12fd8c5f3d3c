"""A synthetic three-property portfolio whose ledgers reconcile, so it passes every data quality test."""

from collections import defaultdict

from tests.extracts import rows


def build_valid_portfolio() -> dict[str, list[dict]]:
    """Build source rows with one leased unit, one paid month of rent and one closed work order per property."""
    tables = defaultdict(list, service_vendors=[{"vendor_id": "V1"}])
    tables["rent_benchmarks"] = rows(
        "market_id county_name state_code benchmark_label source_url",
        (
            "north",
            "North County",
            "nn",
            "Fair market rent",
            "https://example.org/rents",
        ),
    )
    for n in (1, 2, 3):
        rent = 1000 * n
        ids = {
            "property_id": f"P{n}",
            "unit_id": f"U{n}",
            "tenant_id": f"T{n}",
            "lease_id": f"L{n}",
            "charge_id": f"C{n}",
            "payment_id": f"Y{n}",
            "journal_id": f"J{n}",
            "work_order_id": f"W{n}",
        }
        rows_by_source = {
            "rental_properties": [{}],
            "rental_units": [{}],
            "tenants": [{}],
            "leases": [{"monthly_rent": rent}],
            "charges": [{"amount": rent}],
            "payments": [{"amount": rent}],
            "payment_allocations": [{"allocated_amount": rent}],
            "budgets": [{"budget_amount": 2000}],
            "gl_entries": rows(
                "account_code account_type debit_amount credit_amount",
                ("ASSET_AR", "asset", rent, 0),
                ("REV_RENT", "revenue", 0, rent),
                ("ASSET_CASH", "asset", rent, 0),
                ("ASSET_AR", "asset", 0, rent),
            ),
            "work_orders": [{"opened_at": "2023-07-03 08:00"}],
            "work_order_status_history": [
                {"status": "closed", "event_at": "2023-07-04 08:00"}
            ],
        }
        for source, partial_rows in rows_by_source.items():
            tables[source] += [ids | row for row in partial_rows]
    return tables
