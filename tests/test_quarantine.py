"""Test that each rejected record is quarantined with the expected rejection reason."""

import json

from rentroll import Warehouse
from rentroll.cleaning.queries import quarantined_records
from tests.comparison import collect_by_key
from tests.extracts import rows, write_extracts

# Synthetic invalid records. Most violate two rules; the reason with higher precedence must be reported.
DUPLICATE_CHARGE = {
    "charge_id": "copied",
    "source_record_id": "S1",
    "charge_type": " RENT ",
    "amount": -1,
    "lease_id": None,
}
INVALID_ROWS = {
    "rental_properties": rows(
        "property_id active_to", ("P1", None), ("sold-early", "2019-01-01")
    ),
    "rental_units": rows(
        "unit_id property_id market_rent active_to",
        ("no-rent", None, None, "2019-01-01"),
        ("negative-rent", None, -1, "2019-01-01"),
        ("retired-early", None, 1, "2019-01-01"),
        ("no-property", None, 1, None),
        ("bad-property", "sold-early", 1, None),
    ),
    "leases": [
        {"lease_id": "L1"},
        {"lease_id": "L2"},
        {
            "lease_id": "left-early",
            "move_in_date": "2026-01-02",
            "move_out_date": "2026-01-01",
        },
    ],
    "charges": [
        {"charge_id": "C1"},
        {"charge_id": "written-off", "charge_type": "WriteOff", "amount": -5},
        DUPLICATE_CHARGE,
        DUPLICATE_CHARGE,
        {"charge_id": "untyped", "charge_type": None, "amount": -5},
        {"charge_id": "over-credited", "approved_credit_amount": "1000.01"},
        {"charge_id": "dropped-lease", "lease_id": "L2", "tenant_id": "T2"},
        {"charge_id": "no-tenant", "tenant_id": None},
    ],
    "payments": rows(
        "payment_id tenant_id amount",
        ("R1", "T1", 1),
        ("R2", "T2", 1),
        ("refund", "T1", -1),
    ),
    "payment_allocations": rows(
        "payment_allocation_id payment_id charge_id",
        ("A1", "R1", "C1"),
        ("unknown-charge", "refund", "C9"),
        ("bad-charge", "R2", "copied"),
        ("other-payer", "R2", "C1"),
    ),
    "gl_entries": rows(
        "gl_entry_id journal_id debit_amount",
        ("void", "JR-VOID-1", 1),
        ("minus", "JR-VOID-1", -1),
        ("loose", None, -1),
    ),
    "service_vendors": [{"vendor_id": "V1"}],
    "work_orders": rows(
        "work_order_id vendor_id closed_at",
        ("W1", "V1", None),
        ("closed-early", "V9", "2026-05-01"),
    ),
    "work_order_status_history": rows(
        "status_event_id work_order_id event_at event_sequence",
        ("zeroth", "W1", "2026-05-01", 0),
        ("too-soon", "W1", "2026-06-01 07:59:59", 1),
        ("bad-order", "closed-early", "2026-05-01", 1),
    ),
}
IDS_BY_REASON = {
    "missing_value": "no-rent loose",
    "out_of_range": "negative-rent copied untyped over-credited refund minus zeroth",
    "reversed_dates": "sold-early retired-early left-early closed-early",
    "excluded_journal": "void",
    "overlapping_lease": "L2",
    "missing_parent": "no-property unknown-charge",
    "rejected_parent": "bad-property dropped-lease bad-charge bad-order",
    "parent_mismatch": "no-tenant other-payer",
    "before_opening": "too-soon",
}


def test_each_record_is_quarantined_once_with_first_matching_reason(spark, tmp_path):
    source_dir = write_extracts(tmp_path / "extracts", **INVALID_ROWS)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected = {
        record_id: reason
        for reason, record_ids in IDS_BY_REASON.items()
        for record_id in record_ids.split()
    }
    for _ in range(2):
        assert (
            collect_by_key(
                quarantined_records(spark, source_dir, warehouse.root),
                "record_id",
                "reason",
            )
            == expected
        )

    stored_records = collect_by_key(
        warehouse.read("quarantine"),
        "record_id",
        "table_name",
        "source_record_id",
        "record",
    )
    assert stored_records.keys() == expected.keys()
    table_name, source_record_id, record_json = stored_records["copied"]
    assert (table_name, source_record_id, json.loads(record_json)["charge_type"]) == (
        "charges",
        "S1",
        " RENT ",
    )
