"""Load source extracts into the raw layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rentroll.functions.columns import map_lookup
from rentroll.operators.combine import count_rows
from rentroll.session import run_concurrently
from rentroll.sources.extracts import (
    conform_to_schema,
    list_delivered_sources,
    read_raw_extract,
)
from rentroll.sources.tables import release
from rentroll.sources.warehouse import RAW_LAYER, Warehouse


def load_sources(extracts: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replace the entire warehouse with the uncleaned extracts and return each table's row and column counts.

    All sources are staged before any change is visible to readers, so a bad extract leaves the
    warehouse unchanged. A single atomic release then publishes the new raw tables and drops the stale
    tables from earlier runs.
    """
    conformed = {
        source: conform_to_schema(df, source) for source, df in extracts.items()
    }
    drafts = run_concurrently(
        warehouse.spark,
        lambda source: warehouse.table(RAW_LAYER, source).draft(conformed[source]),
        conformed,
    )
    stale_tables = [
        (layer, name)
        for layer, name in warehouse.published()
        if layer != RAW_LAYER or name not in conformed
    ]
    release(
        [
            *drafts,
            *(
                warehouse.table(layer, name).draft_drop()
                for layer, name in stale_tables
            ),
        ]
    )
    raw_tables = {
        source: draft.rows for source, draft in zip(conformed, drafts, strict=True)
    }
    column_counts = {source: len(df.columns) for source, df in raw_tables.items()}
    return count_rows(raw_tables).withColumn(
        "column_count", map_lookup("table_name", column_counts)
    )


def raw_layer_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the extracts into a new raw layer using their fixed schemas and return each table's row and column counts."""
    sources = list_delivered_sources(spark, source_dir)
    extracts = run_concurrently(
        spark, lambda source: read_raw_extract(spark, source_dir, source), sources
    )
    return load_sources(
        dict(zip(sources, extracts, strict=True)), Warehouse(spark, target_dir)
    )
