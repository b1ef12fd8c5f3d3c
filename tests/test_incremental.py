"""Tests for incremental merges into the collections mart."""

import shutil
from datetime import date
from functools import partialmethod

import pyarrow.parquet as pq
import pytest

from rentroll import Portfolio, Warehouse
from rentroll.finance.queries import monthly_collections
from rentroll.plans import incremental
from rentroll.plans.incremental import (
    IncrementalCollections,
    Load,
    incremental_collections_merge,
    loads_around_close,
)
from rentroll.sources.tables import Table
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.extracts import (
    MASTER_DATA,
    build_arrow_table,
    write_extract_file,
    rows,
    write_extracts,
)


def test_merge_writes_only_affected_months_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    extracts = MASTER_DATA | {
        "leases": [{"lease_id": "L1"}],
        "charges": rows(
            "charge_id due_date source_loaded_at",
            ("march", "2026-03-01", "2026-03-01"),
            ("april", "2026-04-01", "2026-04-01"),
            ("may", "2026-05-01", "2026-07-01"),
        ),
        "payments": [{"payment_id": "Y1", "source_loaded_at": "2026-06-01"}],
        # Both allocations arrive before their payment, and one also before its charge.
        "payment_allocations": rows(
            "payment_id charge_id source_loaded_at",
            ("Y1", "april", "2026-05-31"),
            ("Y1", "may", "2026-05-31"),
        ),
    }
    source_dir = write_extracts(tmp_path / "extracts", **extracts)
    portfolio = Portfolio.from_folder(spark, source_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    collections = IncrementalCollections(portfolio, warehouse)
    first_load, second_load, _ = loads_around_close(portfolio.clock)
    collections.merge(first_load)
    snapshot = {
        name: collect_sorted_rows(warehouse.read(name))
        for _, name in warehouse.published()
    }

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "release", raise_interrupted)
        collections.merge(second_load)
    assert len(collections.applied_loads()) == 1
    assert {
        name: collect_sorted_rows(warehouse.read(name))
        for _, name in warehouse.published()
    } == snapshot

    merged_df = incremental_collections_merge(spark, source_dir, warehouse.root)
    assert collect_by_key(
        merged_df, "performance_month", "allocated_payment_amount", "merge_action"
    ) == {
        "2026-03-01": (0, "unchanged"),
        "2026-04-01": (1000, "updated"),
        "2026-05-01": (1000, "inserted"),
    }
    assert collections.applied_loads() == loads_around_close(portfolio.clock)
    IncrementalCollections(portfolio, warehouse).merge(
        Load(date(2026, 3, 15), date(2026, 6, 16))
    )
    assert [
        spark.read.parquet(folder).count() for folder in collections.mart.live_folders()
    ] == [2, 1, 1]


def test_merges_every_new_batch_despite_compaction_and_retention(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        Table, "draft_addition", partialmethod(Table.draft_addition, fold=2)
    )
    source_dir = write_extracts(
        tmp_path / "extracts", **MASTER_DATA, leases=[{"lease_id": "L1"}]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    # The second batch falls in a partially merged load window, and the last reuses an earlier load timestamp.
    for batch_index, loaded_at in enumerate(
        ["2026-06-10", "2026-06-20", "2026-07-05", "2026-07-20", "2026-07-05"]
    ):
        row = {
            "charge_id": f"C{batch_index}",
            "payment_id": f"Y{batch_index}",
            "source_loaded_at": loaded_at,
        }
        write_extract_file(source_dir, "charges", [row])
        write_extract_file(source_dir, "payments", [row])
        write_extract_file(
            source_dir,
            "payment_allocations",
            [row | {"charge_id": "C0", "allocated_amount": 10}],
        )
        merged_df = incremental_collections_merge(
            spark, source_dir, warehouse.root
        ).drop("merge_action")
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            monthly_collections(spark, source_dir), *merged_df.columns
        )
        assert collect_sorted_rows(merged_df, "charge_count", "allocation_count") == [
            (batch_index + 1, batch_index + 1)
        ]
        for layer, name in warehouse.published():
            for folder in warehouse.table(layer, name).obsolete_folders():
                shutil.rmtree(folder)
    assert "afresh" not in caplog.text


def test_late_replaced_and_resent_files_are_deduplicated_and_update_only_affected_months(
    spark, tmp_path
):
    def make_charge(charge_id: str, due_date: str = "2026-06-01") -> dict:
        return {
            "charge_id": charge_id,
            "due_date": due_date,
            "source_loaded_at": "2026-06-10",
        }

    source_dir = write_extracts(
        tmp_path / "in",
        **MASTER_DATA,
        leases=[{"lease_id": "L1"}],
        charges=[make_charge("A")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    charges_dir = tmp_path / "in" / "charges.parquet"

    def merge_and_count() -> dict:
        merged_df = incremental_collections_merge(
            spark, source_dir, warehouse.root, loads=[Load()]
        )
        return {
            month.month: count
            for month, count in collect_sorted_rows(
                merged_df, "performance_month", "charge_count"
            )
        }

    write_extract_file(source_dir, "charges", [make_charge("B")])
    assert merge_and_count() == {6: 2}
    write_extract_file(source_dir, "charges", [make_charge("C", "2026-05-01")])
    (charges_dir / "part-0.parquet").unlink()
    assert merge_and_count() == {5: 1, 6: 2}
    assert (
        spark.read.parquet(
            warehouse.table("incremental", "collections").live_folders()[-1]
        ).count()
        == 1
    )
    pq.write_table(
        build_arrow_table("charges", [make_charge(charge_id) for charge_id in "ABD"]),
        charges_dir / "part-1.parquet",
    )
    assert merge_and_count() == {5: 1, 6: 3}


def test_unmatched_charges_and_allocations_are_merged_after_lease_and_property_arrive(
    spark, tmp_path
):
    charges = rows(
        "charge_id lease_id unit_id property_id",
        ("placed", "L1", "U1", "P1"),
        *[("before_lease", "L2", "U2", "P1")] * 2,
        ("before_property", "L1", "U1", "P2"),
        ("never", "L9", "U1", "P1"),
    )
    payment_extracts = dict.fromkeys(
        ["payments", "payment_allocations"],
        [{"payment_id": "Y1", "charge_id": "before_lease"}],
    )
    source_dir = write_extracts(
        tmp_path / "in",
        **MASTER_DATA,
        **payment_extracts,
        leases=[{"lease_id": "L1"}],
        charges=charges,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def merge_and_count() -> tuple[dict, int]:
        merged_df = incremental_collections_merge(
            spark, source_dir, warehouse.root, loads=[Load()]
        ).drop("merge_action")
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            monthly_collections(spark, source_dir), *merged_df.columns
        )
        unmatched_count = warehouse.read("unplaced_charges").count()
        return (
            collect_by_key(
                merged_df, "property_id", "charge_count", "allocation_count"
            ),
            unmatched_count,
        )

    assert merge_and_count() == ({"P1": (1, 0)}, 3)
    write_extract_file(source_dir, "leases", [{"lease_id": "L2", "unit_id": "U2"}])
    assert merge_and_count() == ({"P1": (2, 1)}, 2)
    write_extract_file(source_dir, "rental_properties", [{"property_id": "P2"}])
    write_extract_file(source_dir, "charges", charges)
    assert merge_and_count() == ({"P1": (2, 1), "P2": (1, 0)}, 1)


def test_new_as_of_date_triggers_full_refresh_but_deleted_files_never_remove_mart_rows(
    spark, tmp_path
):
    charges = rows(
        "due_date posted_at", ("2026-05-01", "2026-05-01"), ("2026-06-01", "2026-06-01")
    )
    source_dir = write_extracts(
        tmp_path / "extracts",
        **MASTER_DATA,
        leases=[{"lease_id": "L1"}],
        charges=charges,
    )

    def merge_and_count_months(as_of):
        return incremental_collections_merge(
            spark, source_dir, str(tmp_path / "warehouse"), as_of, [Load()]
        ).count()

    assert [
        merge_and_count_months(date(2026, 5, 31)),
        merge_and_count_months(date(2026, 6, 30)),
    ] == [1, 2]
    (tmp_path / "extracts" / "charges.parquet" / "part-0.parquet").unlink()
    assert merge_and_count_months(date(2026, 6, 30)) == 2
    with pytest.raises(ValueError, match="no longer there"):
        merge_and_count_months(date(2026, 7, 31))
