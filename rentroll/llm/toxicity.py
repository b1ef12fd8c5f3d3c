"""Toxicity classification of deobfuscated text.

Training learns a lexicon of cues from the labels: words and word prefixes that are far denser in toxic
texts than in clean ones. A logistic regression then maps the density and variety of a text's cues to a
probability, so a single mention in a long text scores lower than sustained abuse.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.character_model import (
    SLICE_BYTES,
    CharacterModel,
    fit_character_model,
)
from rentroll.llm.deobfuscation import deobfuscate_text
from rentroll.llm.settings import prepare_session
from rentroll.llm.words import iter_slices, split_words
from rentroll.sources.scratch import materialize

# Prefix lengths in characters. The end-of-word marker counts as one character.
_CUE_LENGTHS = range(3, 10)
# A cue's presence in a text saturates at 1 once it prefixes this fraction of the words, plus one word.
_SATURATION_DENSITY = 0.01
_MIN_RATIO = 16
_MIN_G_STATISTIC = 7
_REDUNDANT_CUE_THRESHOLD = 0.95
_NUM_FEATURES = 4
_RIDGE_PENALTY = np.diag([0.01] + [0.3] * (_NUM_FEATURES - 1))
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, the cue weights, and the coefficients for `_cue_density_features`."""

    characters: CharacterModel
    cues: dict[str, float]
    coefficients: list[float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on at most `max_labelled` labelled ones.

    The training set is sampled by id hash. Labels with a null `doc_id` or `toxic` are dropped. An id is toxic
    if any of its labels is, and if several texts share an id the first in byte order is used. Training
    examples are deduplicated. The model keeps the `max_cues` most significant cues, which bounds the data
    sent to each task. Without labels, every text gets the same low score.
    """
    character_model = fit_character_model(documents)
    labels_by_doc = (
        labels.select("doc_id", (F.col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
    )
    sample = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts_by_doc = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    examples = texts_by_doc.agg(F.min("text").alias("text")).withColumn(
        "text", deobfuscate_text(F.col("text"), character_model)
    )
    examples = materialize(examples.drop("doc_id").distinct())

    cues = _learn_cues(examples, max_cues)
    training_data = examples.select(
        "toxic",
        F.xxhash64("text").alias("lot"),
        _cue_density_features(F.col("text"), cues).alias("measures"),
    )
    training_data = training_data.toArrow().sort_by("lot")
    features = (
        training_data["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return ToxicityModel(
        character_model,
        cues,
        _fit_logistic_regression(features, training_data["toxic"].to_numpy()),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return `doc_id`, the full text's toxicity probability as `score`, and `predicted` (1 if `score` >= `threshold`).

    Every row is scored without a shuffle, whatever its length, including duplicates and rows with a null id.
    A null or empty text gets the same score as any text without cues. Other columns are ignored, and empty
    input gives an empty result.
    """
    prepare_session(documents.sparkSession)
    features = _cue_density_features(
        deobfuscate_text(F.col("text"), model.characters), model.cues
    )
    log_odds = sum(
        F.col("measures")[index] * coefficient
        for index, coefficient in enumerate(model.coefficients)
    )
    scored = documents.select("doc_id", features.alias("measures")).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored.select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _learn_cues(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Select significant cues with a G-test and weight each by the log ratio of its toxic to clean presence."""

    def compute_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], SLICE_BYTES):
                yield from _sum_prefix_presence(batch[rows])

    num_toxic, num_clean = (
        max(count, 1)
        for count in examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
    )
    cues = examples.mapInArrow(
        compute_presence, "cue string, toxic double, clean double"
    ).groupBy("cue")
    cues = cues.agg(
        *(F.round(F.sum(label), 6).alias(label) for label in ("toxic", "clean"))
    ).filter("toxic >= 1.5")

    def deviance(label: str, num_texts: int) -> Column:
        expected = (
            (F.col("toxic") + F.col("clean")) * num_texts / (num_toxic + num_clean)
        )
        return F.coalesce(2 * F.col(label) * F.log(F.col(label) / expected), F.lit(0.0))

    ratio = (F.col("toxic") / num_toxic) / ((F.col("clean") + 0.5) / num_clean)
    g_statistic = deviance("toxic", num_toxic) + deviance("clean", num_clean)
    significant_cues = cues.filter(
        (ratio >= _MIN_RATIO) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_cues = (
        significant_cues.orderBy(g_statistic.desc(), "cue")
        .limit(max_cues)
        .select("cue", "toxic", F.log(ratio))
        .collect()
    )
    # A prefix that is nearly always followed by the same letter, like "tra" in "trash", adds no signal of its own.
    presence_by_cue = {cue: presence for cue, presence, _ in top_cues}
    redundant_prefixes = {
        cue[:-1]
        for cue, presence, _ in top_cues
        if cue[-1] != " "
        and presence >= _REDUNDANT_CUE_THRESHOLD * presence_by_cue.get(cue[:-1], 0)
    }
    return {cue: weight for cue, _, weight in top_cues if cue not in redundant_prefixes}


def _sum_prefix_presence(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sum each word prefix's per-text presence (0 to 1), separately for toxic and clean texts."""
    words = split_words(examples["text"])
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    saturation_counts = 1 + _SATURATION_DENSITY * np.bincount(
        words.owners, minlength=len(examples)
    )
    for length, prefixes in _word_prefixes(words.vocabulary):
        cues = prefixes.dictionary_encode()
        keys = (
            cues.indices.to_numpy().astype(np.int64)[words.codes] * len(examples)
            + words.owners
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        cue_indices, text_indices = np.divmod(unique_keys, len(examples))
        presence = np.minimum(counts / saturation_counts[text_indices], 1)
        sums = [
            np.bincount(
                cue_indices, presence * mask[text_indices], len(cues.dictionary)
            )
            for mask in (is_toxic, ~is_toxic)
        ]
        batch = pa.record_batch(
            [cues.dictionary, *(values.astype(float) for values in sums)],
            ["cue", "toxic", "clean"],
        )
        yield batch.filter(pc.equal(pc.utf8_length(cues.dictionary), length))


def _word_prefixes(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    terminated_words = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    return (
        (length, pc.utf8_slice_codeunits(terminated_words, 0, length))
        for length in _CUE_LENGTHS
    )


def _cue_density_features(text: Column, cues: dict[str, float]) -> Column:
    """Build the feature vector of a deobfuscated text: an intercept and three log-scaled cue densities.

    The densities are the total cue weight per 100 and per 1,000 words, and the weight of distinct words per
    1,000. All decay as words without cues are added. Each is smoothed by adding 100 or 1,000 words to the
    text length, so that a short text needs more than one cue to score high.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        lexicon = pa.array(list(cues), texts.type)
        weights = np.array([*cues.values(), 0.0])
        cue_indices = (
            pc.index_in(prefixes, lexicon).fill_null(len(cues))
            for _, prefixes in _word_prefixes(words.vocabulary)
        )
        word_weights = np.max(
            [weights[indices.to_numpy()] for indices in cue_indices], axis=0
        )
        hits = np.flatnonzero((word_weights > 0)[words.codes])
        hits = np.column_stack([words.owners[hits], words.codes[hits]])
        total_weight, distinct_weight = (
            np.bincount(pairs[:, 0], word_weights[pairs[:, 1]], len(texts))
            for pairs in (hits, np.unique(hits, axis=0))
        )
        word_counts = np.bincount(words.owners, minlength=len(texts))
        densities = [
            weight / (1 + word_counts / scale)
            for weight, scale in (
                (total_weight, 100),
                (total_weight, 1000),
                (distinct_weight, 1000),
            )
        ]
        features = np.column_stack([np.ones(len(texts)), *np.log1p(densities)])
        return pa.FixedSizeListArray.from_arrays(features.ravel(), _NUM_FEATURES).cast(
            pa.list_(pa.float64())
        )

    return extract_features(text)


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit an L2-regularized logistic regression using Newton's method with a capped step size.

    One clean example without cues is added as the prior for an empty sample.
    """
    features = np.vstack([features, np.eye(1, _NUM_FEATURES)])
    targets = np.append(is_toxic.astype(float), 0)
    coefficients = np.zeros(_NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + np.tanh(features @ coefficients / 2) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - targets) + _RIDGE_PENALTY @ coefficients,
        )
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients.tolist()
