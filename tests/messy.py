"""A synthetic portfolio with deliberate data quality problems, for use in tests.

Values are sampled from a small set of ids, dates and amounts, so ties, overlaps, shared boundaries and
hot keys are common. Any column except a row's own id may be null.
"""

import random
from datetime import date, datetime, timedelta

from rentroll.sources.schemas import get_id_column

_MONTHS = [date(year, month, 1) for year in range(2023, 2028) for month in range(1, 13)]
_HISTORY_MONTHS = [
    month for month in _MONTHS if date(2023, 6, 1) <= month <= date(2026, 7, 1)
]
_RECENT_MONTHS = _HISTORY_MONTHS[-7:]
_LOAD_TIMESTAMPS = (
    "2026-05-31 23:59:59",
    "2026-06-01",
    "2026-06-30 23:59:59",
    "2026-07-01",
    "2026-07-08",
)
_ACCOUNTS = [
    ("REV_RENT", "Rent", "revenue"),
    (" rev_other\u00a0", "Fees", " Revenue"),
    ("EXP_REPAIRS", "Repairs", "expense"),
    ("exp_repairs", "repairs ", "EXPENSE"),
    ("ASSET_AR", "Receivable", "asset"),
    ("ASSET_CASH", "Bank", "asset"),
]
_NULL_RATE = 0.02


def generate_messy_portfolio(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by source name."""
    rng = random.Random(seed)
    tables = _registers(rng)
    tables["leases"] = _leases(rng, tables["rental_units"])
    tables |= (
        _generate_subledger(rng, tables["leases"])
        | _generate_gl_and_budgets(rng)
        | _generate_work_orders(rng, tables["rental_units"])
    )
    for source, table in tables.items():
        for row in table:
            row.update(
                {
                    column: None
                    for column in row
                    if column != get_id_column(source) and rng.random() < _NULL_RATE
                }
            )
            row["source_loaded_at"] = rng.choice(_LOAD_TIMESTAMPS)
    for charge in tables["charges"]:
        charge["source_record_id"] = charge["charge_id"]
    tables["charges"] += rng.choices(tables["charges"][:40], k=200)
    return tables


def _random_property_id(rng: random.Random) -> str:
    return rng.choice(["P0", f"P{rng.randrange(15)}", f"P{rng.randrange(15)}"])


def _random_date_near(rng: random.Random, months: list[date]) -> date:
    return rng.choice(months) + timedelta(days=rng.choice([-1, -1, 0, 0, 0, 1, 14]))


def _random_active_range(rng: random.Random) -> dict:
    return {
        "active_from": (
            _random_date_near(rng, _HISTORY_MONTHS)
            if rng.random() < 0.2
            else date(2020, 1, 1)
        ),
        "active_to": _random_date_near(rng, _MONTHS) if rng.random() < 0.2 else None,
    }


def _registers(rng: random.Random) -> dict[str, list[dict]]:
    properties = [
        {
            "property_id": f"P{n}",
            "property_name": rng.choice(["Elm", " Elm\u2003", "Ørsted", "", "\tOak"]),
            "market_id": rng.choice(["north", "NORTH ", "North", "South", None]),
            "property_class": rng.choice(["A", "a", " A", "B"]),
            "unit_count": rng.choice([0, 3, 3, 7, 12]),
            **(_random_active_range(rng) if n else {}),
        }
        for n in range(14)
    ]
    units = [
        {
            "unit_id": f"U{n}",
            "property_id": _random_property_id(rng) if n else "P0",
            "unit_number": f" {n % 7} ",
            "bedrooms": rng.choice([-1, 0, 1, 1, 2]),
            "market_rent": (
                rng.choice([-1, 0, 900, 1000, 1000, 1500, 2500, 3000]) if n else 1000
            ),
            "is_rentable": rng.random() < 0.9,
            **(_random_active_range(rng) if n else {}),
        }
        for n in range(60)
    ]
    return {
        "rental_properties": properties,
        "rental_units": units,
        "tenants": [
            {
                "tenant_id": f"T{n}",
                "tenant_name": f" Zoë {n % 9}",
                "created_date": _HISTORY_MONTHS[0],
            }
            for n in range(30)
        ],
        "service_vendors": [
            {"vendor_id": f"V{n}", **(_random_active_range(rng) if n > 1 else {})}
            for n in range(5)
        ],
    }


def _leases(rng: random.Random, units: list[dict]) -> list[dict]:
    leases = []
    for unit in [*units, *[units[0]] * 12]:
        start = _random_date_near(rng, _MONTHS[:30])
        tenant_id = "T0"
        while start < date(2026, 12, 1):
            end = start + timedelta(days=rng.choice([-3, 0, 0, 30, 90, 181, 364, 364]))
            leases.append(
                {
                    "lease_id": f"L{len(leases)}",
                    "property_id": (
                        unit["property_id"]
                        if rng.random() < 0.95
                        else _random_property_id(rng)
                    ),
                    "unit_id": unit["unit_id"],
                    "tenant_id": tenant_id,
                    "lease_start_date": start,
                    "lease_end_date": end,
                    "move_in_date": rng.choice(
                        [None, start, start + timedelta(days=5)]
                    ),
                    "move_out_date": rng.choice(
                        [None, None, end, end - timedelta(days=9)]
                    ),
                    "signed_date": start - timedelta(days=rng.choice([0, 30, 200])),
                    "monthly_rent": rng.choice(
                        [0, 999.99, 1000, 1000, 1000, 1500, 2500]
                    ),
                    "renewal_of_lease_id": f"L{len(leases) - rng.choice([1, 1, 1, 1, 1, 2, 0, -1])}",
                    "outcome": rng.choice(
                        ["renewed", " Renewed", "TURNED_OVER", "turned_over", "pending"]
                    ),
                }
            )
            start = end + timedelta(days=rng.choice([-20, 0, 0, 1, 1, 1, 40]))
            tenant_id = rng.choice(
                [tenant_id, tenant_id, "T0", f"T{rng.randrange(31)}"]
            )
    return leases


def _generate_subledger(
    rng: random.Random, leases: list[dict]
) -> dict[str, list[dict]]:
    charges, payments, allocations = [], [], []
    for n in range(900):
        lease, due_date = rng.choice(leases[::5]), _random_date_near(
            rng, rng.choice([_HISTORY_MONTHS, _RECENT_MONTHS])
        )
        payer_keys = {column: lease[column] for column in ("property_id", "tenant_id")}
        charges.append(
            {
                "charge_id": f"C{n}",
                **payer_keys,
                "unit_id": lease["unit_id"],
                "lease_id": lease["lease_id"],
                "charge_date": due_date,
                "due_date": due_date,
                "charge_type": rng.choice(
                    ["rent", "rent", "rent", " RENT", "other_income", "Writeoff", "fee"]
                ),
                "amount": rng.choice([1000, 1000, 1000, 1000, 1500, 0, -500]),
                "approved_credit_amount": rng.choice(
                    [0, 0, 0, 0, 0, 0.01, 500, 1000, -1]
                ),
                "posted_at": rng.choice(
                    [
                        due_date,
                        due_date,
                        due_date,
                        "2026-06-30 23:59:59",
                        "2026-06-30 23:59:59.5",
                    ]
                ),
            }
        )
        payments.append(
            {
                "payment_id": f"Y{n}",
                **payer_keys,
                "payment_date": due_date,
                "amount": rng.choice([1000, 1000, 999.99, 2000, 0, -1]),
                "status": rng.choice(["posted", "posted", " Posted", "reversed"]),
                "posted_at": due_date,
            }
        )
        allocations += [
            {
                "payment_id": f"Y{rng.choice([n, n, n, n, 0])}",
                "charge_id": f"C{n}",
                "allocated_amount": rng.choice([500, 500, 500, 1000, 0.01, 0, -5]),
                "allocation_date": due_date
                + timedelta(days=rng.choice([-3, 0, 1, 30, 31, 100])),
            }
            for _ in range(rng.randrange(4))
        ]
    for n, allocation in enumerate(allocations):
        allocation["payment_allocation_id"] = f"A{n}"
    return {
        "charges": charges,
        "payments": payments,
        "payment_allocations": allocations,
    }


def _generate_gl_and_budgets(rng: random.Random) -> dict[str, list[dict]]:
    def random_account_fields() -> dict:
        code, name, account_type = rng.choice(_ACCOUNTS)
        return {
            "property_id": _random_property_id(rng),
            "account_code": code,
            "account_name": name,
            "account_type": account_type,
        }

    entries = [
        {
            "gl_entry_id": f"G{n}",
            **random_account_fields(),
            "journal_id": rng.choice(
                ["J1", "J2", "J3", "J4", "JR-VOID-1", "jr-void-1"]
            ),
            "posting_date": _random_date_near(
                rng, rng.choice([_HISTORY_MONTHS, _HISTORY_MONTHS, _RECENT_MONTHS])
            ),
            "debit_amount": rng.choice([0, 0, 0, 0.01, 0.02, 100, 1280, -1]),
            "credit_amount": rng.choice([0, 0, 100, 1280, 3000]),
        }
        for n in range(3000)
    ]
    budgets = [
        {
            **random_account_fields(),
            "budget_month": _random_date_near(rng, _HISTORY_MONTHS),
            "budget_amount": rng.choice([0, 100, 3000, -1]),
        }
        for _ in range(1200)
    ]
    return {"gl_entries": entries, "budgets": budgets}


def _generate_work_orders(
    rng: random.Random, units: list[dict]
) -> dict[str, list[dict]]:
    orders, events = [], []
    for n in range(900):
        unit = rng.choice([units[0], *rng.choices(units, k=2)])
        # 02:30 on 8 March 2026 does not exist in the tests' session time zone (DST gap).
        day = rng.choice(
            [
                _random_date_near(rng, _HISTORY_MONTHS),
                _random_date_near(rng, _RECENT_MONTHS),
                _random_date_near(rng, _RECENT_MONTHS),
                date(2026, 3, 8),
            ]
        )
        opened_at = datetime.fromisoformat(
            f"{day} {rng.choice(['00:00', '02:30', '23:59:59', '23:59:59.5'])}"
        )
        orders.append(
            {
                "work_order_id": f"W{n}",
                "property_id": (
                    unit["property_id"]
                    if rng.random() < 0.95
                    else _random_property_id(rng)
                ),
                "unit_id": unit["unit_id"],
                "vendor_id": f"V{rng.choice([0, 0, 1, 1, rng.randrange(6)])}",
                "opened_at": opened_at,
                "first_response_at": rng.choice(
                    [None, _random_timestamp_after(rng, opened_at)]
                ),
                "closed_at": rng.choice(
                    [None, _random_timestamp_after(rng, opened_at)]
                ),
                "status": rng.choice(["open", "Closed"]),
                "priority": rng.choice(
                    ["normal"] * 6 + ["low", " HIGH", "emergency", "urgent"]
                ),
                "category": rng.choice(["HVAC", "hvac ", "HVAC", "Plumbing", ""]),
                "maintenance_type": rng.choice(
                    ["reactive", "reactive", "Preventive", "other"]
                ),
                "labor_cost": rng.choice([0, 100, 100, 100.01, 300]),
                "material_cost": rng.choice([0] * 20 + [7.77, -1]),
            }
        )
        events += [
            {
                "status_event_id": f"E{rng.randrange(100)}-{n}-{position}",
                "work_order_id": f"W{n}",
                "status": rng.choice(
                    [
                        "opened",
                        "closed",
                        "closed",
                        "closed",
                        " CLOSED",
                        "reopened",
                        "on_hold",
                    ]
                ),
                "event_at": _random_timestamp_after(rng, opened_at),
                "event_sequence": rng.choice([position, position + 1, 2]),
            }
            for position in range(rng.randrange(5))
        ]
    return {"work_orders": orders, "work_order_status_history": events}


def _random_timestamp_after(rng: random.Random, opened_at: datetime) -> datetime:
    hours = rng.choice([-1, 0, 1, 4, 8, 24, 24, 48, 72, 72, 120, 720, 24 * 90])
    return opened_at + timedelta(hours=hours, seconds=rng.choice([0, 0, 0.5, 1]))
