"""Test temperature sampling weights against a reference bisection, and samples against their token budgets."""

import math
from collections import Counter, defaultdict

import pytest

from rentroll.llm import queries
from rentroll.llm.mixing import (
    MixtureConfig,
    mix_documents,
    build_mixing_schedule,
    compute_source_weights,
    word_count,
)
from tests.llm.corpus import write_corpus, documents, generate_text

SOURCE_SIZES = [9000, 700, 200, 100]
MIXTURE = MixtureConfig(target_entropy=0.9, max_epochs=9)
SOURCES = ["web"] * 400 + ["books"] * 40 + [None] * 15
CORPUS = [
    (i, generate_text(i, 5 + i % 23), "en", source) for i, source in enumerate(SOURCES)
]


def weights(spark, sizes, config):
    sources_df = spark.createDataFrame(
        [(size,) for size in sizes], "source_tokens long"
    )
    return sorted(compute_source_weights(sources_df, config).collect(), reverse=True)


def test_exponent_achieves_target_entropy(spark):
    rows = weights(
        spark, SOURCE_SIZES, MixtureConfig(target_entropy=0.8, max_epochs=100)
    )
    powers = [size ** rows[0].exponent for size in SOURCE_SIZES]
    assert [row.weight for row in rows] == pytest.approx(
        [power / sum(powers) for power in powers]
    )
    assert -sum(
        row.weight * math.log(row.weight, len(rows)) for row in rows
    ) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_caps_upsampling(spark):
    rows = weights(
        spark, SOURCE_SIZES, MixtureConfig(target_entropy=1, max_epochs=4, budget=2)
    )
    assert rows[-1].budget == 4 * SOURCE_SIZES[-1]
    assert sum(row.budget for row in rows) == pytest.approx(
        2 * sum(SOURCE_SIZES), abs=2
    )


def compute_weights_by_bisection(
    sizes: list[int], config: MixtureConfig
) -> list[float]:
    low, high = 0.0, 1.0
    for _ in range(50):
        exponent = (low + high) / 2
        probs = [size**exponent / sum(s**exponent for s in sizes) for size in sizes]
        entropy = -sum(prob * math.log(prob, len(sizes)) for prob in probs)
        epochs = max(
            config.budget * sum(sizes) * prob / size for prob, size in zip(probs, sizes)
        )
        can_lower_exponent = (
            entropy <= config.target_entropy and epochs <= config.max_epochs
        )
        low, high = (low, exponent) if can_lower_exponent else (exponent, high)
    return probs


def test_job_matches_reference_weights_on_skewed_corpus(spark, tmp_path):
    texts = {
        "web": ["one two three four"] * 600,
        "news": ["a b"] * 100,
        "poems": ["春眠不觉"] * 50,
        "law": ["x"] * 80,
    }
    rows = [
        (i, text, "en", source)
        for source, source_texts in texts.items()
        for i, text in enumerate(source_texts)
    ]
    samples = queries.source_mixture(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    ).collect()
    expected = dict(
        zip(texts, compute_weights_by_bisection([2400, 200, 200, 80], MixtureConfig()))
    )
    assert {row.source: row.weight for row in samples} == pytest.approx(
        expected, abs=1e-5
    )
    sampled_tokens = {
        source: sum(row.tokens for row in samples if row.source == source)
        for source in texts
    }
    assert sampled_tokens == pytest.approx(
        {source: 2880 * weight for source, weight in expected.items()}, abs=2.5
    )
    assert sampled_tokens["law"] == 100 and sampled_tokens["web"] < 2400


def test_document_half_within_budget_is_sampled(spark):
    assert (
        build_mixing_schedule(
            documents(spark, [(1, "a b"), (2, "c d")]), MixtureConfig(budget=0.75)
        ).count()
        == 2
    )


def test_extreme_entropy_targets_and_invalid_budget(spark):
    assert [
        row.budget
        for row in weights(spark, SOURCE_SIZES, MixtureConfig(target_entropy=0.1))
    ] == SOURCE_SIZES
    assert [
        row.budget
        for row in weights(
            spark, SOURCE_SIZES, MixtureConfig(target_entropy=1, max_epochs=99)
        )
    ] == [2500] * 4
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=3, max_epochs=2)


@pytest.fixture(scope="module")
def schedule(spark):
    return build_mixing_schedule(documents(spark, CORPUS), MIXTURE).collect()


def test_each_source_is_sampled_contiguously_up_to_its_budget(schedule):
    total_tokens = sum(len(text.split()) for _, text, *_ in CORPUS)
    for source in set(SOURCES):
        samples = sorted(
            (row for row in schedule if row.source == source),
            key=lambda row: row.position,
        )
        end_offsets = [row.position + row.tokens for row in samples]
        assert [row.position for row in samples] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == pytest.approx(
            samples[0].weight * total_tokens, abs=14
        )
        counts_by_doc = Counter(row.doc_id for row in samples)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1


def test_documents_are_reshuffled_each_epoch(schedule):
    ids_by_epoch = defaultdict(list)
    for row in sorted(
        (row for row in schedule if row.source is None), key=lambda row: row.position
    ):
        ids_by_epoch[row.epoch].append(row.doc_id)
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )


def test_mixed_documents_match_schedule_regardless_of_partitioning(spark, schedule):
    df = documents(spark, CORPUS[::-1]).repartition(5)
    mixed_df = mix_documents(df, MIXTURE)
    assert mixed_df.columns == df.columns
    assert Counter(mixed_df.select("doc_id", "epoch").collect()) == Counter(
        (row.doc_id, "theirs") for row in schedule
    )


def test_word_count_counts_characters_in_scripts_without_spaces(spark):
    expected = {
        "two words": 2,
        "it’s one — two": 4,
        "東京です, ok": 6,
        "ภาษา": 4,
        " ": 0,
        None: None,
    }
    assert (
        dict(
            documents(spark, list(enumerate(expected)))
            .select("text", word_count())
            .collect()
        )
        == expected
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "same words"),
        (3, "same words"),
        (4, "same words"),
        (None, "no id"),
    ]
    rows += [(5, "long " * 10**6)]
    samples = (
        mix_documents(documents(spark, rows), MixtureConfig(budget=2, max_epochs=2))
        .select("doc_id")
        .collect()
    )
    assert Counter(doc_id for (doc_id,) in samples) == {3: 4, 4: 2, None: 2, 5: 2}


def test_empty_table(spark):
    assert build_mixing_schedule(documents(spark, [])).count() == 0
