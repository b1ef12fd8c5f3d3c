"""Test Viterbi decoding against brute force and toxicity scoring on held-out texts with obfuscated insults."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rentroll.llm import queries
from rentroll.llm.character_model import (
    WORD_SEPARATOR,
    fit_character_model,
    extract_ngrams,
)
from rentroll.llm.deobfuscation import (
    NO_EMISSION,
    Lattice,
    TextDecoder,
    decode_best_paths,
)
from rentroll.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import documents, generate_text

INSULTS = ["idiot", "stupid", "loser", "buffoon"]
NON_TOXIC_TEXT = "you are a good cook, and I will see the idiom of this student at 10!"


def generate_toxic_text(seed: int, obfuscate=str) -> str:
    insults = [word for i, word in enumerate(INSULTS) if (seed + i) % 4]
    return " ".join(
        f"{generate_text(9000 + 4 * seed + i, 20)} {obfuscate(word)}"
        for i, word in enumerate(insults)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_toxic_text(i)
                if i < 40
                else f"{generate_text(i)} {NON_TOXIC_TEXT}"
            ),
        )
        for i in range(200)
    ]
    label_rows = [(i, int(i < 40)) for i in range(200)] + [
        (None, 1),
        (50, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, rows[0], (60, None)]), labels(spark, label_rows)
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    surprisal = model.characters.surprise()
    lengths = np.array([1, 7, 3, 6, 7, 2])
    emissions = rng.choice(
        [*map(ord, "idotse"), WORD_SEPARATOR, NO_EMISSION], (lengths.sum(), 3)
    ).astype(np.int32)
    costs = np.where(
        rng.random(emissions.shape) < [0, 0.2, 0.2],
        np.inf,
        4 * rng.random(emissions.shape),
    )

    def compute_path_cost(columns, characters):
        code_points = np.array(
            [char for char in characters if char != NO_EMISSION] + [WORD_SEPARATOR]
        )
        ngrams = extract_ngrams(code_points, np.arange(len(code_points) - 1))
        arc_cost = sum(
            costs[column][emissions[column] == char].min()
            for column, char in zip(columns, characters)
        )
        return arc_cost + surprisal(ngrams[ngrams != 0]).sum()

    best_paths = decode_best_paths(
        Lattice(emissions, costs), lengths, surprisal, beam=10**6
    )
    for columns in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        min_cost = min(
            compute_path_cost(columns, path) for path in product(*emissions[columns])
        )
        assert compute_path_cost(columns, best_paths[columns]) == pytest.approx(
            min_cost
        )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot"),
        ("$tup!d l0s3r", "stupid loser"),
        ("you are a l o s e r", "you are a loser"),
        ("S.T.U.P.I.D i-d-i-o-t", "stupid idiot"),
        ("this stu pid idi​ot", "this stupid idiot"),
        ("idiooooot, buuuffffooooon, ssttuuppiidd", "idiot buffoon stupid"),
        ("1 d 1 0 t st*pid l000s33er", "idiot stupid loser"),
        (
            NON_TOXIC_TEXT,
            "you are a good cook and i will see the idiom of this student at",
        ),
        ("1337 + 5 !!!", ""),
        (None, ""),
    ],
)
def test_decoder_deobfuscates_text_and_preserves_plain_words(model, written, meant):
    decoder = TextDecoder(model.characters)
    assert decoder.restore(pa.array([written], pa.string())).to_pylist() == [meant]
    assert (
        decoder.restore(pa.array(["s t", written, "u p"], pa.string()))[1].as_py()
        == meant
    )


def test_character_model_counts_duplicate_documents(spark):
    single_model, triple_model = (
        fit_character_model(documents(spark, [(1, NON_TOXIC_TEXT)] * copies))
        for copies in (1, 3)
    )
    assert dict(zip(triple_model.slots, triple_model.counts)) == dict(
        zip(single_model.slots, 3 * single_model.counts)
    )


def test_detects_obfuscations_not_seen_in_training(spark, model):
    rng = random.Random(0)
    obfuscators = [
        lambda word: word.translate(str.maketrans("ioset", "10$37")),
        " ".join,
        "_".join,
        lambda word: "".join(letter * rng.choice([1, 1, 4]) for letter in word.upper()),
    ]
    texts = [generate_toxic_text(1000 + i, obfuscators[i % 4]) for i in range(40)]
    texts += [f"{generate_text(i)} {NON_TOXIC_TEXT}" for i in range(2000, 2040)]
    scored_rows = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * 40 + [0] * 40


def test_scoring_handles_edge_case_rows_and_inclusive_threshold(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {generate_toxic_text(5, ' '.join) * 400}"),
        (5, "a1" * 200_000),
    ]
    documents_df = documents(
        spark, [*rows, *[(None, generate_toxic_text(6), None, None)] * 2]
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert Counter((row.doc_id, row.predicted) for row in scored_rows) == Counter(
        [(1, 0), (2, 0), (3, 0), (4, 1), (5, 0), (None, 1), (None, 1)]
    )
    (baseline_score,) = {row.score for row in scored_rows if row.doc_id in (1, 2, 5)}
    assert (
        score_toxicity(documents(spark, rows[:1]), model, threshold=baseline_score)
        .first()
        .predicted
        == 1
    )


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, generate_toxic_text(1))]), untrained_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.document_toxicity(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out_matches = [row.predicted == row.toxic for row in rows if row.held_out]
    assert sum(held_out_matches) / len(held_out_matches) >= 0.93
