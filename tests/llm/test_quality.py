"""Tests for the ordinal regression quality model on held-out ratings. The insult and corrupted texts are synthetic."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from rentroll.llm import quality, queries
from rentroll.llm.quality import (
    GOOD,
    HashedFeatures,
    fit_ordinal,
    fit_quality_model,
    grades_from_flags,
    score_quality,
)
from tests.llm.corpus import documents, generate_text


def rated_text(seed: int) -> tuple[str, int]:
    text = generate_text(seed, 60)
    return [
        (f"{text} nincompoop", 1),
        (text.upper().replace(" ", "!! "), 3),
        (text, 5),
        (text, 5),
    ][seed % 4]


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*map(rated_text, range(400)))
    edge_case_ratings = [(None, 5), (0, None), (1, 3), (999, 1)]
    df = documents(spark, [*enumerate(texts), (2, texts[2]), (None, "no id")])
    return fit_quality_model(
        df,
        create_ratings_df(spark, [*enumerate(grades), *edge_case_ratings]),
        max_rated=300,
    )


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) < 0.5
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    fitted = fit_ordinal(HashedFeatures(*np.nonzero(features)), grades, penalty=1.0)
    assert fitted.weights[:3] == pytest.approx(weights, abs=0.1)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_unseen_grades_and_tail_probability_decreases_with_min_grade(
    spark, model
):
    texts, grades = zip(*map(rated_text, range(1000, 1100)))
    df = documents(spark, list(enumerate(texts)))
    by_min_grade = [
        sorted(score_quality(df, model, min_grade).collect())
        for min_grade in (1, 2, 5, 6)
    ]
    assert [row.expected_grade for row in by_min_grade[0]] == pytest.approx(
        grades, abs=0.7
    )
    assert [row.kept for row in by_min_grade[2]] == [grade == 5 for grade in grades]
    tail_probs = np.array(
        [[row.tail_probability for row in rows] for rows in by_min_grade]
    )
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) < 0).all()
        and (tail_probs[-1] == 0).all()
    )


def reference_scores(text: str, model: quality.OrdinalModel) -> tuple[float, float]:
    """Return the expected grade and top-grade probability of a text, using a non-vectorized implementation."""
    words = text.split()
    shapes = Counter(
        re.sub(r"\d+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)))
        for word in words
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    hashes = [
        xxh3_64_intdigest(word.strip(string.punctuation).lower().encode())
        for word in words
    ]
    hashes += [
        ~xxh3_64_intdigest(shape.encode())
        for shape, count in shapes.items()
        if 10 * count >= len(words)
    ]
    repeat_rate = (len(trigrams) - len(set(trigrams))) / len(words)
    indices = {h % quality.NUM_FEATURES for h in hashes} | set(
        np.flatnonzero(repeat_rate >= quality._REPETITION_THRESHOLDS)
    )
    score = sum(float(model.weights[index]) for index in indices)
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
        0,
    ]
    return (
        sum(
            grade * (tail_probs[i] - tail_probs[i + 1])
            for i, grade in enumerate(model.grades)
        ),
        tail_probs[-2],
    )


def test_scores_match_reference_and_min_probability_is_inclusive(spark, model):
    texts = [
        f"{rated_text(seed)[0]} 42, " * (1 + seed % 3) for seed in range(1000, 1024)
    ]
    df = documents(spark, list(enumerate(texts)))
    scored = sorted(score_quality(df, model, 5).collect())
    assert np.allclose(
        [row[1:3] for row in scored], [reference_scores(text, model) for text in texts]
    )
    threshold = scored[2].tail_probability
    kept_ids = {
        row.doc_id
        for row in score_quality(df, model, 5, min_probability=threshold).collect()
        if row.kept
    }
    assert kept_ids == {
        row.doc_id for row in scored if row.tail_probability >= threshold
    }


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(1002, 60)} " * 5000
    rows = [(1, None), (2, " "), (3, long_text), (4, long_text + "nincompoop")]
    rows += [(5, generate_text(7)), (5, generate_text(7)), (None, generate_text(7))]
    scored_df = (
        score_quality(documents(spark, rows), model, 5)
        .fillna({"doc_id": 6})
        .select("doc_id", "kept")
    )
    assert sorted(scored_df.collect()) == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
        (5, True),
        (5, True),
        (6, True),
    ]


def test_handles_empty_input_and_insufficient_training_data(spark, model):
    df = documents(spark, [(1, generate_text(1))])
    assert score_quality(documents(spark, []), model, 5).count() == 0
    for rows, expected in (
        ([], (1, None, None, False)),
        ([(1, 4)], (1, 4.0, 1.0, True)),
    ):
        assert score_quality(
            df, fit_quality_model(df, create_ratings_df(spark, rows)), 3
        ).collect() == [expected]


def test_converts_flags_to_grades(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    grades_df = grades_from_flags(
        spark.createDataFrame(flags, "doc_id long, quality int, toxic int")
    )
    assert dict(grades_df.collect()) == {1: 2, 2: 1, 3: 0, 4: 0, 5: None, 6: None}


def test_held_out_keep_rates_on_sample_data(spark, data_dir):
    df, labels_df = (
        queries.read_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    grades_df = grades_from_flags(labels_df)
    scored_df = score_quality(
        df, fit_quality_model(df, grades_df.filter("doc_id % 4 != 0")), GOOD
    )
    held_out_df = scored_df.join(
        grades_df.filter("doc_id % 4 = 0"), "doc_id"
    ).selectExpr("grade", "int(kept) AS kept")
    toxic_rate, junk_rate, good_rate = (
        rate for _, rate in sorted(held_out_df.groupBy("grade").avg("kept").collect())
    )
    assert toxic_rate <= 0.1 and junk_rate <= 0.05 and good_rate >= 0.98


def test_largest_texts_are_dropped_when_training_sample_exceeds_max_bytes(spark):
    df = documents(
        spark,
        [(1, "a b"), (2, " ".join(f"w{number}" for number in range(5000))), (3, "c d")],
    )
    ratings_df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 2)], "doc_id long, grade int"
    )
    fitted_grades = [
        fit_quality_model(df, ratings_df, max_bytes=limit).grades.tolist()
        for limit in (30_000, 1000, 0)
    ]
    assert fitted_grades == [[0, 1, 2], [0, 2], []]
