"""Tests that each corpus pipeline stage processes the previous stage's output. The credential is fake."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from rentroll.llm import queries
from rentroll.llm.__main__ import main
from rentroll.operators import ranking
from rentroll.sources import scratch
from rentroll.sources.scratch import materialize
from tests.llm.corpus import documents, replace_words, generate_text

SECRET = "9f86d081884c7d659a2feaa0c55ad015"
CLEAN_ROWS = [
    (i, generate_text(i, 100, language), language, "web" if i % 5 else "books")
    for i, language in enumerate(["en", "de"] * 40)
]
BAD_ROWS = [
    (100, None),
    (101, "12 345"),
    (102, CLEAN_ROWS[0][1]),
    (103, replace_words(CLEAN_ROWS[2][1], 50)),
    CLEAN_ROWS[4],
]
BAD_ROWS += [(104, f"{generate_text(104)} token={SECRET}", None, None)]
BAD_ROWS += [
    (None, generate_text(105), "en", "books"),
    (106, generate_text(106, 3000), "en", "books"),
]


@pytest.fixture(scope="module")
def outputs(spark):
    dfs = [documents(spark, CLEAN_ROWS + BAD_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], "unused")))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return {
        name: df.collect() for (name, _), df in zip(corpus_pipeline.STAGES, dfs[1:])
    }


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_filters_drop_only_invalid_and_duplicate_rows(outputs):
    assert ids(CLEAN_ROWS + BAD_ROWS) - ids(outputs["language_id"]) == {100: 1, 101: 1}
    assert ids(outputs["language_id"]) - ids(outputs["near_dedup"]) == {
        102: 1,
        103: 1,
        4: 1,
    }


def test_only_the_secret_is_masked(outputs):
    expected = Counter(
        (row.doc_id, row.text.replace(SECRET, "[SECRET]"))
        for row in outputs["near_dedup"]
    )
    assert Counter(row[:2] for row in outputs["secret_scan"]) == expected


def test_mixing_upweights_small_sources_and_all_sampled_rows_are_packed(outputs):
    before, after = (
        Counter(row.source for row in outputs[stage])
        for stage in ("secret_scan", "source_mixing")
    )
    assert after["web"] < before["web"] and after["books"] >= before["books"]
    assert ids(row for row in outputs["packing"] if row.piece == 0) == ids(
        outputs["source_mixing"]
    )


def test_pieces_are_unique_per_draw_and_per_sequence(spark):
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, documents(spark, CLEAN_ROWS), "unused")
    )
    manifest = corpus_pipeline.pack_sequences(spark, mixed_df, "unused").collect()
    assert {row.draw for row in manifest} == {1, 2}
    for column in ("draw", "sequence_id"):
        assert len({(row.doc_id, row.piece, row[column]) for row in manifest}) == len(
            manifest
        )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_outputs(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    with caplog.at_level("INFO", corpus_pipeline.log.name):
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert [
        path.parent.name for path in (tmp_path / "scratch").glob("*/*/_SUCCESS")
    ] == ["packing"]
    assert "near_dedup took in 0 rows and gave out 0" in caplog.text


def test_job_runs_from_command_line(spark, tmp_path):
    documents(spark, [(1, "All rights reserved.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "document_licenses",
            "--source-dir",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().category == "reserved"


@pytest.mark.filterwarnings("ignore:.*public key")
@pytest.mark.parametrize(
    "job",
    [
        queries.pseudonymized_documents,
        queries.source_mixture,
        queries.document_secrets,
        queries.dataset_manifest,
    ],
)
def test_native_jobs_use_no_python_udfs_or_cross_joins(
    spark, tmp_path, monkeypatch, job
):
    documents(spark, CLEAN_ROWS[:3]).write.parquet(str(tmp_path / "documents.parquet"))
    writer_cls, plans = type(spark.range(0).write), []
    original_parquet = writer_cls.parquet

    def record_plan_and_write(self, path):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    # Checkpointing truncates lineage, which would hide the upstream plan.
    monkeypatch.setattr(ranking, "checkpoint", materialize)
    materialize(job(spark, str(tmp_path)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", "".join(plans)
    )
