"""Tests that row-level filters and updates are applied without shuffling unaffected texts. The credential is fake."""

import pytest
from pyspark.sql import functions as F

from rentroll.llm import places
from rentroll.llm.near_duplicates import drop_near_duplicates
from rentroll.llm.places import RowBitmapFilter, placed
from rentroll.llm.secret_scan import mask_secrets
from rentroll.operators import combine
from rentroll.sources.scratch import materialize
from tests.event_log import logged_work
from tests.llm.corpus import documents, replace_words, generate_text


@pytest.mark.parametrize("wave_bitmaps", [2, places.WAVE_BITMAPS])
def test_bitmap_filter_splits_rows_and_each_batch_reads_only_its_files(
    spark, tmp_path, monkeypatch, wave_bitmaps
):
    monkeypatch.setattr(places, "WAVE_BITMAPS", wave_bitmaps)
    df = placed(
        materialize(
            spark.range(150_000, numPartitions=4).withColumn(
                "_metadata", F.lit("theirs")
            )
        )
    )
    bitmap_filter = RowBitmapFilter(
        df.filter("document.id % 7 = 3 AND document.id < 110000")
    )
    with logged_work(spark, tmp_path / "log") as metrics:
        marked_ids = (
            bitmap_filter.marked(df).select("document.id").toArrow()["id"].to_pylist()
        )
    assert sorted(marked_ids) == list(range(3, 110_000, 7))
    assert bitmap_filter.unmarked(df).count() == 150_000 - len(marked_ids)
    assert metrics.task_total("Input Metrics", "Records Read") < 1.2 * 150_000


def test_rows_derived_from_same_source_row_get_distinct_positions(spark):
    source_df = materialize(spark.range(5))
    for duplicated_df in (
        source_df.union(source_df),
        source_df.withColumn("copy", F.explode(F.lit([0, 0]))),
    ):
        assert placed(duplicated_df).select("place").distinct().count() == 10


@pytest.mark.parametrize(
    ("operator", "changed"), [(drop_near_duplicates, {200, 201}), (mask_secrets, {202})]
)
def test_unchanged_texts_are_not_shuffled_when_broadcast_joins_are_disabled(
    spark, tmp_path, settings, monkeypatch, operator, changed
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(combine, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(places, "WAVE_BITMAPS", 2)
    texts = [generate_text(seed, 4000) for seed in range(200)]
    texts += [
        texts[0],
        replace_words(texts[1], 5),
        "token=9f86d081884c7d659a2feaa0c55ad015",
    ]
    df = materialize(documents(spark, list(enumerate(texts))))
    with logged_work(spark, tmp_path / "log") as metrics:
        result = dict(operator(df).select("doc_id", "text").collect())
    assert {
        doc_id for doc_id, text in enumerate(texts) if result.get(doc_id) != text
    } == changed
    assert (
        metrics.task_total("Shuffle Write Metrics", "Shuffle Bytes Written")
        < sum(map(len, texts)) / 10
    )
