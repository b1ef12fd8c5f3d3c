"""A character n-gram language model over words, fitted on a whole corpus.

An n-gram is a character and up to four preceding characters of the same word, packed into one integer. The
word separator also counts as a character, with symbol 0. Counts are hashed into a fixed-size table so that
the model stays small enough to send to every task, regardless of corpus size.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.settings import prepare_session
from rentroll.llm.words import iter_slices, split_words

WORD_SEPARATOR = ord(" ")
SYMBOL_BITS = 12
NGRAM_ORDER = 5
CONTEXT_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)
# Deduplicate words in large slices, where repeats are common, then extract n-grams in batches that fit the CPU cache.
SLICE_BYTES = 4 << 20
NGRAM_BATCH_BYTES = 64 << 10
# In the last position of an n-gram, this symbol is a wildcard for any character.
_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_HASH_TABLE_SIZE = 4_194_301
_PRIOR_COUNT = 4.0
_MAX_SURPRISAL = 14.0
_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’…¿¡"


@dataclass(frozen=True)
class CharacterModel:
    """Sparse form of the n-gram hash table: the occupied `slots` and their `counts`."""

    slots: np.ndarray
    counts: np.ndarray

    def surprise(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function giving the surprisal, in nats, of each n-gram's last character. Shorter contexts act as priors."""
        table = np.zeros(_HASH_TABLE_SIZE, np.float32)
        table[self.slots] = self.counts

        def compute_surprisal(ngrams: np.ndarray) -> np.ndarray:
            probability = np.full(len(ngrams), 1 / _SYMBOL_MASK)
            for mask, tag in _ngram_masks_and_tags():
                keys = ngrams & mask | tag
                context_counts = table[(keys | _SYMBOL_MASK) % _HASH_TABLE_SIZE]
                ngram_counts = np.minimum(
                    table[keys % _HASH_TABLE_SIZE], context_counts
                )
                probability = (ngram_counts + _PRIOR_COUNT * probability) / (
                    context_counts + _PRIOR_COUNT
                )
            return np.minimum(-np.log(probability), _MAX_SURPRISAL)

        return compute_surprisal


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit the model on n-gram counts from clean words: letters only, with no letter three times in a row."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], SLICE_BYTES):
                yield from _count_clean_word_ngrams(batch["text"][chunk])

    prepare_session(documents.sparkSession)
    ngram_counts = (
        documents.select("text")
        .mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
    )
    keys = [
        F.col("gram").bitwiseAND(mask).bitwiseOR(tag | wildcard)
        for mask, tag in _ngram_masks_and_tags()
        for wildcard in (0, _SYMBOL_MASK)
    ]
    slots = ngram_counts.select(
        F.explode(F.array(*(key % _HASH_TABLE_SIZE for key in keys))).alias("slot"),
        "sum(count)",
    )
    table = (
        slots.groupBy(F.col("slot").cast("int"))
        .agg(F.sum("sum(count)").cast("float"))
        .toArrow()
    )
    return CharacterModel(*(column.to_numpy() for column in table.columns))


@cache
def letter_table() -> np.ndarray:
    """Return a lookup table of whether each code point is a letter or combining mark.

    Unicode planes after the first two are assumed to hold ideographs and count as letters.
    """
    table = np.ones(0x110000, bool)
    table[:0x20000] = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(0x20000)
    ]
    return table


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the length of each string, both including a trailing separator per string."""
    joined = " ".join([*strings.to_numpy(zero_copy_only=False), ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.int32),
        pc.utf8_length(strings).to_numpy().astype(np.int64) + 1,
    )


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to symbols. Letters of alphabetic scripts get distinct symbols, while ideographs can collide."""
    return np.where(
        code_points == WORD_SEPARATOR, 0, code_points % (_SYMBOL_MASK - 1) + 1
    ).astype(np.int64)


def extract_ngrams(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the packed n-grams that end at `positions` in a sequence of letters and word separators."""
    symbols = np.pad(encode_symbols(code_points), (NGRAM_ORDER - 1, 0))
    ngrams = symbols[NGRAM_ORDER - 1 :][positions]
    in_word = np.ones(len(positions), bool)
    for lag in range(1, NGRAM_ORDER):
        previous_symbols = symbols[NGRAM_ORDER - 1 - lag :][positions]
        in_word &= previous_symbols != 0
        ngrams |= previous_symbols * in_word << SYMBOL_BITS * lag
    return ngrams


def _count_clean_word_ngrams(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    tokens = split_words(texts)
    words = pc.utf8_trim(
        pc.utf8_lower(tokens.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    word_counts = np.bincount(
        words.indices.to_numpy()[tokens.codes], minlength=len(words.dictionary)
    )
    ngram_batches = [
        _words_to_ngram_batch(words.dictionary[chunk], word_counts[chunk])
        for chunk in iter_slices(words.dictionary, NGRAM_BATCH_BYTES)
    ]
    if ngram_batches:
        ngram_counts = (
            pa.Table.from_batches(ngram_batches)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from ngram_counts.rename_columns(["gram", "count"]).to_batches()


def _words_to_ngram_batch(words: pa.Array, word_counts: np.ndarray) -> pa.RecordBatch:
    code_points, lengths = to_code_points(words)
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_clean = lengths > 1
    is_triple_repeat = (code_points == np.roll(code_points, 1)) & (
        code_points == np.roll(code_points, 2)
    )
    is_clean[
        word_indices[
            (code_points != WORD_SEPARATOR)
            & (is_triple_repeat | ~letter_table()[code_points])
        ]
    ] = False
    positions = np.flatnonzero(is_clean[word_indices])
    return pa.record_batch(
        [extract_ngrams(code_points, positions), word_counts[word_indices[positions]]],
        ["gram", "count"],
    )


def _ngram_masks_and_tags() -> list[tuple[int, int]]:
    """Return a bit mask and a distinguishing tag for each n-gram order, lowest order first."""
    return [
        ((1 << SYMBOL_BITS * order) - 1, order << SYMBOL_BITS * NGRAM_ORDER)
        for order in range(1, NGRAM_ORDER + 1)
    ]
