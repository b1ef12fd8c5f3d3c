"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a score s, and ordered thresholds divide
that scale into grades: P(grade is at least the k-th) = sigmoid(s - threshold k). The tail probabilities are
therefore monotonic, and one model supports both ranking by expected grade and filtering at any minimum grade.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.settings import prepare_session
from rentroll.llm.words import (
    HASH_INCREMENT,
    WordBatch,
    hash_strings,
    iter_slices,
    split_words,
)
from rentroll.operators.combine import broadcast_if_small
from rentroll.sources.scratch import materialize

NUM_FEATURES = 1 << 20
TOXIC, JUNK, GOOD = 0, 1, 2
_REPETITION_THRESHOLDS = np.array([0.2, 0.4, 0.6, 0.8])
# Features whose correlation is within this many standard errors of zero get zero weight.
_NOISE_Z_SCORE = 3
_PRIOR_SCALE_PER_CORRELATION = 10
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. `grades` are those seen in training, ascending; each but the first has a lower threshold."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


class HashedFeatures(NamedTuple):
    """A sparse binary feature matrix: text indices (`owners`) and feature indices (`slots`), sorted by text."""

    owners: np.ndarray
    slots: np.ndarray


def grades_from_flags(labels_df: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to a grade (toxic < junk < good), or null if they are inconclusive."""
    toxic, quality = F.col("toxic"), F.col("quality")
    non_toxic_grade = F.when(quality == 0, JUNK).when(quality == 1, GOOD)
    grade = F.when(toxic == 1, TOXIC).when(toxic == 0, non_toxic_grade)
    return labels_df.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings_df: DataFrame,
    max_rated: int = 10_000,
    penalty: float = 1.0,
    max_bytes: int = 64 << 20,
) -> OrdinalModel:
    """Fit a model on the full text of at most `max_rated` rated documents, sampled by ID hash.

    The sample's features are capped at `max_bytes`, at four bytes per distinct word in a text. Above the cap,
    the largest texts are dropped first, with the higher ID dropped on ties. Texts are never truncated.

    `ratings_df` has `doc_id` and an integer `grade`; rows with a null in either are ignored. A document
    with multiple ratings gets their rounded mean, and an ID with multiple texts counts once. A model
    trained on a single grade always predicts it, and one trained on none predicts null.
    """
    prepare_session(documents.sparkSession)
    grades_df = (
        ratings_df.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.round(F.avg("grade")).alias("grade"))
    )
    sampled_grades_df = broadcast_if_small(
        materialize(grades_df.orderBy(F.xxhash64("doc_id")).limit(max_rated))
    )

    @F.arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_slices(texts):
            chunk_features = extract_text_features(texts[chunk])
            rows += np.split(
                chunk_features.slots,
                np.searchsorted(
                    chunk_features.owners, np.arange(1, chunk.stop - chunk.start)
                ),
            )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    examples_df = (
        documents.select("doc_id", "text")
        .join(sampled_grades_df, "doc_id")
        .withColumn("slots", pack_features("text"))
    )
    examples_df = materialize(
        examples_df.groupBy("doc_id", "grade").agg(F.max("slots").alias("slots"))
    )
    sizes = sorted(examples_df.select(F.length("slots"), "doc_id").collect())
    num_within_budget = np.searchsorted(
        np.cumsum([size for size, _ in sizes]), max_bytes, "right"
    )
    excluded_ids = [doc_id for _, doc_id in sizes[num_within_budget:]]
    sample = (
        examples_df.filter(~F.col("doc_id").isin(excluded_ids))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = [np.frombuffer(row, np.int32) for row in sample["slots"].to_pylist()]
    text_indices = np.repeat(
        np.arange(len(rows), dtype=np.int32), [len(row) for row in rows]
    )
    features = HashedFeatures(
        text_indices, np.concatenate([np.zeros(0, np.int32), *rows])
    )
    return fit_ordinal(features, sample["grade"].to_numpy(), penalty)


def predict_quality(text: Column, model: OrdinalModel, min_grade: int) -> Column:
    """Score each full text, returning a struct of `expected_grade` and `tail_probability`, P(grade >= `min_grade`)."""
    min_grade_index = int(np.searchsorted(model.grades, min_grade))

    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in iter_slices(texts):
            features = extract_text_features(texts[chunk])
            scores[chunk] = np.bincount(
                features.owners, model.weights[features.slots], chunk.stop - chunk.start
            )
        tail_probs = _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        )
        expected_grades = tail_probs[:, : len(model.grades)] @ np.diff(
            model.grades, prepend=0
        )
        null_mask = np.full(len(texts), not len(model.grades))
        fields = [
            pa.array(values, mask=null_mask)
            for values in (expected_grades, tail_probs[:, min_grade_index])
        ]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability"]
        )

    return predict(text)


def score_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, the `predict_quality` fields, and `kept` (tail probability >= `min_probability`).

    Every row is scored without a shuffle, including duplicates and rows with a null ID. `kept` is false for
    null or blank texts, which have no features, and for all texts if the model has no grades. Other columns
    are ignored, and empty input gives an empty result.
    """
    prepare_session(documents.sparkSession)
    has_words = F.col("text").rlike(r"\S").alias("has_words")
    scored_df = documents.select(
        "doc_id",
        predict_quality(F.col("text"), model, min_grade).alias("quality"),
        has_words,
    )
    passes_filter = F.col("has_words") & (
        F.col("quality.tail_probability") >= min_probability
    )
    return scored_df.select(
        "doc_id", "quality.*", F.coalesce(passes_filter, F.lit(False)).alias("kept")
    )


def extract_text_features(texts: pa.Array) -> HashedFeatures:
    """Extract hashed features for each text: normalized words, frequent word shapes and repetition level.

    Words are lowercased and trimmed of punctuation. They are binary features, so one slur weighs as much
    in a long text as in a short one. A word shape such as `A!!` or `|` captures orthography regardless of
    language, and is included if at least 10% of the text's words have it.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, symbol in (
        (r"[^\P{L}\p{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    normalized_words = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))

    def to_flat_indices(hashes: np.ndarray) -> np.ndarray:
        return (
            words.owners * NUM_FEATURES
            + (hashes % NUM_FEATURES).astype(np.int64)[words.codes]
        )

    shape_indices, counts = np.unique(
        to_flat_indices(~hash_strings(shapes)), return_counts=True
    )
    is_frequent = (
        10 * counts >= np.bincount(words.owners)[shape_indices // NUM_FEATURES]
    )
    repetitive_texts, threshold_indices = np.nonzero(
        _repeated_trigram_ratio(words)[:, None] >= _REPETITION_THRESHOLDS
    )
    feature_groups = [
        to_flat_indices(hash_strings(normalized_words)),
        shape_indices[is_frequent],
        repetitive_texts * NUM_FEATURES + threshold_indices,
    ]
    flat_indices = np.sort(np.concatenate(feature_groups))
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return HashedFeatures(
        flat_indices // NUM_FEATURES, (flat_indices % NUM_FEATURES).astype(np.int32)
    )


def fit_ordinal(
    features: HashedFeatures, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximize the likelihood under an adaptive ridge penalty that fixes uninformative features' weights at zero."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(NUM_FEATURES, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)
    prior_scales = _prior_scales(features, levels)
    is_informative = (prior_scales > 0)[features.slots]
    active_features, column_indices = np.unique(
        features.slots[is_informative], return_inverse=True
    )
    row_indices, prior_scales = (
        features.owners[is_informative],
        prior_scales[active_features],
    )

    def to_thresholds(raw_steps: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw_steps[0], np.logaddexp(0, raw_steps[1:])))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights, raw_steps = np.split(parameters, [len(active_features)])
        scores = np.bincount(
            row_indices, (scaled_weights * prior_scales)[column_indices], len(levels)
        )
        bounds = np.concatenate([[-np.inf], to_thresholds(raw_steps), [np.inf]])
        p_at_least = _sigmoid(scores - bounds[levels])
        p_above = _sigmoid(scores - bounds[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        weight_grad = (
            np.bincount(
                column_indices,
                (upper_term - lower_term)[row_indices],
                len(active_features),
            )
            * prior_scales
            + penalty * scaled_weights
        )
        threshold_grad = (
            np.bincount(levels, lower_term)[1:] - np.bincount(levels, upper_term)[:-1]
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(raw_steps[1:])
        )
        return penalty * (scaled_weights @ scaled_weights) / 2 - np.log(
            likelihood
        ).sum(), np.append(weight_grad, step_grad)

    scaled_weights, raw_steps = np.split(
        _minimize_lbfgs(objective, np.zeros(len(active_features) + len(grades) - 1)),
        [len(active_features)],
    )
    weights[active_features] = scaled_weights * prior_scales
    return OrdinalModel(grades, to_thresholds(raw_steps), weights)


def _repeated_trigram_ratio(words: WordBatch) -> np.ndarray:
    """Return, per text, the fraction of words that end a trigram already seen in that text."""
    codes = words.codes.astype(np.uint64)
    within_text = words.owners[2:] == words.owners[:-2]
    text_indices = words.owners[2:][within_text]
    trigram_hashes = (
        (codes[:-2] * HASH_INCREMENT + codes[1:-1]) * HASH_INCREMENT + codes[2:]
    )[within_text] * HASH_INCREMENT + text_indices.astype(np.uint64)
    order = np.argsort(trigram_hashes)
    word_counts = np.bincount(words.owners)
    repeat_text_indices = text_indices[order[1:][np.diff(trigram_hashes[order]) == 0]]
    return np.bincount(repeat_text_indices, minlength=len(word_counts)) / np.maximum(
        word_counts, 1
    )


def _prior_scales(features: HashedFeatures, levels: np.ndarray) -> np.ndarray:
    """Compute each weight's prior scale from how far its feature's best correlation with a grade cutoff exceeds chance."""
    doc_freq = np.bincount(features.slots, minlength=NUM_FEATURES)
    max_association = np.zeros(NUM_FEATURES)
    for level in range(1, levels.max() + 1):
        meets_level = levels >= level
        excess = (
            np.bincount(
                features.slots[meets_level[features.owners]], minlength=NUM_FEATURES
            )
            - doc_freq * meets_level.mean()
        )
        max_association = np.maximum(
            max_association, np.abs(excess) / meets_level.std()
        )
    z_scores = max_association / np.sqrt(doc_freq * (1 - doc_freq / len(levels)) + 1)
    return (
        _PRIOR_SCALE_PER_CORRELATION
        * np.maximum(z_scores - _NOISE_Z_SCORE, 0)
        / np.sqrt(len(levels))
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize `objective` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction = direction / max(np.linalg.norm(direction), 1)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )

        while (trial := objective(point + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ) + 1e-12:
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        improvement, point, (loss, gradient) = loss - trial[0], point + direction, trial
        if improvement < 1e-7 * loss:
            break
    return point


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
