"""Test that data quality checks and audits detect injected errors without false positives."""

import pytest

from rentroll import plain_sql
from rentroll.operators.combine import literal_table
from rentroll.quality import queries
from rentroll.quality.checks import Expect, QualityGate
from rentroll.quality.gates import build_gates
from tests.comparison import collect_by_key, collect_sorted_rows, run_sql
from tests.extracts import rows, write_extracts


def test_each_check_type_counts_and_returns_violations(spark):
    tables = {
        "stays": literal_table(
            spark,
            "id int, room string, first int, last int",
            [
                (1, "a", 1, 5),
                (1, "a", 5, 5),
                (1, "it's", 9, 2),
                (None, None, 1, 1),
                (None, None, 1, None),
            ],
        ),
        "rooms": literal_table(spark, "room string, note string", [("a", None)]),
    }
    stay_expectations = (
        Expect("stays")
        .identified_by("id")
        .unique_key("id", "room")
        .accepted_values("room", ["it's"])
        .refers_to("rooms", "room")
        .in_range("first", 1, 5)
        .that("forward", "first <= last", where="id = 1")
        .disjoint_ranges("first", "last", within="room", row_id="id")
    )
    gate = QualityGate(
        [stay_expectations, Expect("rooms").non_empty("note")], tables.get
    )
    violation_counts = collect_by_key(gate.results(), "test_name", "violation_count")
    assert violation_counts == {
        "not_null": 2,
        "unique": 1,
        "unique_key": 2,
        "accepted_values": 2,
        "relationship": 1,
        "in_range": 1,
        "forward": 1,
        "disjoint_ranges": 1,
        "non_empty": 1,
    }
    for check in gate.checks:
        assert (
            gate.violations(check.test_name, check.table_name).count()
            == violation_counts[check.test_name]
        )
    with pytest.raises(LookupError):
        gate.violations("not_null", "stays", "room")


def test_staging_gate_reports_violations_using_source_names(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path,
        payments=rows(
            "status amount payment_method",
            ("\u00a0POSTED ", 1, None),
            ("\tposted", None, None),
            (None, 1, None),
        ),
        rental_units=rows(
            "unit_id is_rentable bedrooms",
            ("U1", False, None),
            ("U1", True, 1),
            ("U1", True, 1),
        ),
        charges=[{"charge_id": "C1", "due_date": None, "lease_id": None}] * 2,
    )
    results = queries.staging_test_gate(spark, source_dir).collect()
    assert len(results) == 135
    assert sorted(row[:4] for row in results if not row.passed) == [
        ("accepted_values", "payments", "status", 1),
        ("accepted_values", "rental_units", "is_rentable", 1),
        ("not_null", "charges", "due_date", 2),
        ("not_null", "payments", "amount", 1),
        ("not_null", "payments", "status", 1),
        ("unique", "rental_units", "unit_id", 1),
    ]


def test_conformed_gate_counts_orphans_and_duplicate_sequences(spark, messy_dir):
    violation_counts = {
        row[:3]: row.violation_count
        for row in queries.conformed_test_gate(spark, messy_dir).collect()
    }
    assert len(violation_counts) == 24
    for (test_name, table, column), count in violation_counts.items():
        subquery = f"({plain_sql.build_query(table)})"
        if test_name == "unique_key":
            violations_sql = (
                f"SELECT 1 FROM {subquery} GROUP BY {column} HAVING count() > 1"
            )
        elif (
            dim_table := column.replace("_id", "_dim")
        ) in plain_sql.names() and test_name == "relationship":
            violations_sql = f"FROM {subquery} ANTI JOIN ({plain_sql.build_query(dim_table)}) USING ({column}) WHERE {column} NOTNULL"
        else:
            violations_sql = "FROM range(0)"
        assert count == len(run_sql(violations_sql, messy_dir)[1]), (
            test_name,
            table,
            column,
        )


def test_detects_duplicate_charge_ids_with_conflicting_values(portfolio_of):
    charges = rows(
        "charge_id source_record_id amount",
        ("copy", "1", 5),
        ("copy", "1", 5),
        ("clash", "2", 5),
        ("clash", "2", 6),
    )
    gate = build_gates(portfolio_of(charges=charges))["validated"]
    assert collect_sorted_rows(
        gate.violations("repeats_are_copies", "charges"), "charge_id"
    ) == [("clash",)]
