"""Test phrase counts and collocations against a brute-force Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from rentroll.llm import queries
from rentroll.llm.collocations import (
    CollocationCriteria,
    mine_collocations,
    rank_collocations,
)
from rentroll.llm.de_bruijn import build_compacted_graph, count_phrases
from tests.event_log import logged_work
from tests.llm.corpus import documents, generate_text


def reference_ngram_counts(rows: list[tuple], max_n: int = 5) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                counts.update(
                    (lang, words[start:stop])
                    for stop in range(start, min(start + max_n, len(words)) + 1)
                )
    return counts


def reference_collocations(
    rows: list[tuple], criteria: CollocationCriteria
) -> list[tuple]:
    counts = reference_ngram_counts(rows, criteria.longest)
    by_lang = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= criteria.min_count
    }
    subsumed = {
        subphrase
        for (lang, words), freq in candidates.items()
        for subphrase in (
            (lang, words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        if subphrase[1] != words
        and 100 * freq >= criteria.absorbed_percent * counts[subphrase]
    }
    for lang, words in candidates.keys() - subsumed:
        freq, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * freq * total // (split[0] * split[1])
        )
        by_lang.setdefault(lang, []).append(
            (
                " ".join(words),
                freq,
                left,
                right,
                total,
                1000 * freq * total // (left * right),
            )
        )
    return sorted(
        (lang, rank, *row)
        for lang, collocations in by_lang.items()
        for rank, row in enumerate(
            sorted(collocations, key=lambda row: (-row[5], -row[1], row[0].encode())), 1
        )
        if rank <= criteria.top
    )


def make_dense_rows() -> list[tuple]:
    rng = random.Random(0)
    tokens = [
        *["a ", "b ", "A\t", "c  "] * 8,
        "É ",
        "é ",
        "😀 ",
        "￿ ",
        "x y ",
        "\0 ",
        *".,;:!?\n\v\f\r",
    ]
    languages = ["en", "en", None, "und", "", "a b"]
    rows = [
        (
            i % 90,
            "".join(rng.choices(tokens, k=rng.randint(0, 80))),
            rng.choice(languages),
        )
        for i in range(400)
    ]
    rows += [(1, None, "en"), (2, "", "xx"), (3, " . ", "xx"), (4, "a " * 600, "en")]
    return rows + [(None, generate_text(1, 700), "de")] * 4


@pytest.mark.parametrize("shard_edges", [40, 3000, 10**9])
def test_phrase_counts_match_reference_for_any_shard_size(spark, shard_edges):
    rows = [
        (doc_id, text or "", "und" if lang is None else lang)
        for doc_id, text, lang in make_dense_rows()
    ]
    graph = build_compacted_graph(documents(spark, rows).select("lang", "text"), 5)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_ngram_counts(rows).items()
        if count >= 2
    ]
    assert sorted(count_phrases(graph, 2, shard_edges).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "criteria",
    [CollocationCriteria(min_count=3, top=150), CollocationCriteria(3, 2, 60, 10**6)],
)
def test_collocations_match_reference(spark, criteria):
    actual = mine_collocations(documents(spark, make_dense_rows()), criteria).collect()
    assert sorted(actual) == reference_collocations(make_dense_rows(), criteria)


def test_unary_paths_are_compacted_and_end_at_branch_nodes(spark):
    texts = [(1, "a b c d e f g. a b c d e f g"), (2, "a b c d e x y")]
    paths_df = build_compacted_graph(
        documents(spark, texts).select("lang", "text").coalesce(1), 3
    ).paths
    assert sorted(
        paths_df.selectExpr("rtrim(string(words))", "edges", "weight").collect()
    ) == [
        ("a b c d e", 3, 3),
        ("d e f g", 4, 2),
        ("d e x y", 4, 1),
    ]


def test_skewed_bigram_prefix_is_distributed_across_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_segment = " ".join(f"of the {number}" for number in range(300_000))
    graph = build_compacted_graph(
        documents(spark, [(1, long_segment)]).select("lang", "text"), 5
    )
    with logged_work(spark, tmp_path / "log") as event_log:
        counts = {
            row.phrase: row.occurrences
            for row in count_phrases(graph, 100, 8192).collect()
        }
    assert counts == {"": 900_000, "of": 300_000, "the": 300_000, "of the": 300_000}
    shuffle_reads = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in event_log.events
        if "Task Metrics" in event
    ]
    assert (
        max(task["Local Bytes Read"] for task in shuffle_reads)
        < sum(task["Local Bytes Read"] for task in shuffle_reads) / 4
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    total = 10**15 + 37
    left = 10**14 + 3
    right = 10**13 + 7
    freq = 10**13 - 1
    rows = [
        ("en", "", total),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    actual = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, occurrences long")
    ).collect()
    assert actual == [
        (
            "en",
            1,
            "x y",
            freq,
            left,
            right,
            total,
            1000 * freq * total // (left * right),
        )
    ]


def test_job_matches_reference_on_sample_data(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    rows = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    expected = reference_collocations(rows, CollocationCriteria())
    assert (
        expected
        and sorted(queries.phrase_collocations(spark, input_dir).collect()) == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "...")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(documents(spark, rows)).count() == 0
