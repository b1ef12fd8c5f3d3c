"""Tests for published tables, scratch storage and the raw layer load."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rentroll import Portfolio, Warehouse
from rentroll.operators.combine import literal_table
from rentroll.plans.loading import load_sources, raw_layer_load
from rentroll.sources import files
from rentroll.sources.buckets import BucketedTable
from rentroll.sources.extracts import (
    MissingColumnsError,
    conform_to_schema,
    read_extract,
)
from rentroll.sources.schemas import SOURCES
from rentroll.sources.scratch import materialize, scratch_folder, temporary_scratch
from rentroll.sources.tables import TableNotFoundError, release
from tests.comparison import collect_by_key, collect_sorted_rows, run_sql
from tests.extracts import (
    MASTER_DATA,
    build_arrow_table,
    write_extract_file,
    write_extracts,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_readers_see_only_committed_writes(spark, warehouse):
    table = warehouse.table("core", "numbers")
    table.replace(spark.range(2))
    table.draft(spark.range(5))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]
    assert all(
        Path(folder).exists() and folder not in table.live_folders()
        for folder in table.obsolete_folders()
    )


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("core", "numbers")
    for batch_id in ("monday", "2026-06-02", "monday"):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2
    assert table.batches() == ["monday", "2026-06-02"]


def test_upserts_survive_compaction(spark, warehouse):
    table = warehouse.table("streaming", "latest")
    for changes in ([("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", None)]):
        table.upsert(
            literal_table(spark, "key string, value int", changes), ["key"], fold=3
        )
    assert collect_sorted_rows(warehouse.read("latest")) == [
        ("a", 2),
        ("b", None),
        ("c", 3),
    ]
    assert len(table.live_folders()) == 2


def test_compaction_and_retention_preserve_appended_rows_and_batch_ids(
    spark, warehouse
):
    table = warehouse.table("streaming", "numbers")
    for batch_num in [*range(12), 0]:
        table.upsert(
            spark.range(batch_num, batch_num + 1, numPartitions=1),
            (),
            f"batch{batch_num}",
            fold=2,
        )
        for folder in table.obsolete_folders():
            shutil.rmtree(folder)
        assert len(table.live_folders()) <= 4
    assert collect_sorted_rows(table.read()) == [
        (batch_num,) for batch_num in range(12)
    ]


def test_direct_parquet_read_cannot_mix_versions(spark, warehouse):
    table = warehouse.table("core", "numbers")
    for _ in range(2):
        table.replace(spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)


@pytest.mark.parametrize("failing", ["/second/", "/_releases/"])
def test_interrupted_release_keeps_previous_release_visible(
    spark, warehouse, monkeypatch, failing
):
    tables = [warehouse.table("core", name) for name in ("first", "second")]
    original_write_text = files.write_text

    def write_or_fail(spark, path, text):
        if failing in path:
            raise InterruptedError
        original_write_text(spark, path, text)

    release(table.draft(spark.range(1)) for table in tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", write_or_fail)
        release(table.draft(spark.range(2)) for table in tables)
    assert [table.read().count() for table in tables] == [1, 1]
    release(table.draft(spark.range(3)) for table in tables)
    assert [table.read().count() for table in tables] == [3, 3]


def test_replace_dates_overwrites_or_clears_only_listed_dates(spark, warehouse):
    january, february, march = dates = [date(2026, month, 1) for month in (1, 2, 3)]
    table = warehouse.table("history", "totals")
    table.replace_dates(
        literal_table(spark, "day date, total int", [(day, 1) for day in dates]),
        "day",
        dates,
    )
    table.replace_dates(
        literal_table(spark, "day date, total int", [(february, 2)]),
        "day",
        [february, march],
    )
    assert collect_sorted_rows(table.read()) == [(january, 1), (february, 2)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_raw_load_stores_rows_unchanged_and_drops_existing_tables(
    spark, messy_dir, warehouse
):
    warehouse.table("financial", "property_financials").replace(spark.range(1))
    warehouse.table("raw", "charges").replace(spark.range(1))
    report = collect_by_key(
        raw_layer_load(spark, messy_dir, warehouse.root),
        "table_name",
        "row_count",
        "column_count",
    )

    source_tables = {source: run_sql(f"FROM {source}", messy_dir) for source in SOURCES}
    assert report == {
        source: (len(rows), len(columns))
        for source, (columns, rows) in source_tables.items()
    }
    assert collect_sorted_rows(warehouse.read("charges")) == collect_sorted_rows(
        read_extract(spark, messy_dir, "charges")
    )
    from_raw_layer, from_extracts = (
        Portfolio.from_folder(spark, folder) for folder in (warehouse.root, messy_dir)
    )
    assert collect_sorted_rows(from_raw_layer.unit_dim) == collect_sorted_rows(
        from_extracts.unit_dim
    )
    assert warehouse.published() == sorted(("raw", source) for source in SOURCES)
    with pytest.raises(TableNotFoundError):
        warehouse.read("property_financials")


@pytest.mark.parametrize("file_name", ["a-first.parquet", "z-last.parquet"])
def test_load_rejects_file_with_missing_columns_but_accepts_null_column(
    spark, tmp_path, file_name
):
    source_dir = write_extracts(tmp_path / "extracts", **MASTER_DATA, payments=[{}])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_extract_file(source_dir, "payments", [{"amount": None}])
    raw_layer_load(spark, source_dir, warehouse.root)

    missing = ["amount", "is_synthetic", "payment_date", "posted_at", "status"]
    pq.write_table(
        build_arrow_table("payments", [{}]).drop_columns(missing),
        Path(source_dir, "payments.parquet", file_name),
    )
    with pytest.raises(
        MissingColumnsError,
        match=f"{file_name} lacks required columns: {', '.join(missing)}$",
    ):
        raw_layer_load(spark, source_dir, warehouse.root)
    assert warehouse.read("payments").count() == 2


def test_columns_are_matched_by_name_and_cast(spark, messy_dir):
    units_df = read_extract(spark, messy_dir, "rental_units")
    string_df = units_df.select(
        F.lit("ignored"),
        *(F.col(name).cast("string") for name in reversed(units_df.columns)),
    )
    assert collect_sorted_rows(
        conform_to_schema(string_df, "rental_units")
    ) == collect_sorted_rows(units_df)
    with pytest.raises(MissingColumnsError, match="bedrooms, market_rent"):
        conform_to_schema(units_df.drop("market_rent", "bedrooms"), "rental_units")


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("bedrooms", "two"),
        ("bedrooms", 1.5),
        ("market_rent", "9.999"),
        ("active_to", "2026-02-30"),
    ],
)
def test_invalid_or_lossy_cast_fails_load_and_leaves_warehouse_unchanged(
    spark, messy_dir, warehouse, column, value
):
    warehouse.table("core", "unit_dim").replace(spark.range(1))
    units_df = read_extract(spark, messy_dir, "rental_units").withColumn(
        column, F.lit(value)
    )
    with pytest.raises(Exception, match=f"rental_units.{column} does not fit"):
        load_sources({"rental_units": units_df}, warehouse)
    assert warehouse.published() == [("core", "unit_dim")]


def test_bucketed_lookup_finds_rows_across_compactions_and_bucket_counts(
    spark, tmp_path, settings
):
    table = BucketedTable(
        Warehouse(spark, str(tmp_path / "it's here")).table("layer", "lookup"), "id"
    )
    for batch_num, num_buckets in enumerate([2, 5, 3]):
        settings({"spark.sql.shuffle.partitions": str(num_buckets)})
        table.draft_addition(
            spark.range(10 * batch_num, 10 * batch_num + 10), fold=2
        ).publish()
    keys_df = spark.createDataFrame(
        [(3,), (3,), (17,), (29,), (99,), (None,)], "wanted long"
    )
    assert collect_sorted_rows(table.rows_with(keys_df)) == [(3,), (17,), (29,)]
    assert table.read().count() == 30 and not spark.catalog.listTables(
        pattern="rentroll_*"
    )


def test_temporary_scratch_cleans_up_only_its_own_directory(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_dir = scratch_folder(spark)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert (
        existing_df.count() == 3
        and tmp_path.exists()
        and not files.glob_paths(spark, *scratch_dir.rsplit("/", 1))
    )
