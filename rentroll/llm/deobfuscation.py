"""Restoring disguised words: `1d10t`, `i d i o t`, `i.d.i.o.t` and `idiooot` all become `idiot`.

The text is taken as plain words that went through a noisy channel. Each of its characters is a column of
a lattice, whose arcs are what the character may have been: itself, a letter in leetspeak, or nothing, if it
only spaces or repeats. Viterbi's algorithm finds the path of least cost, which is the channel's cost of its
arcs plus a character model's surprise at what it spells. Each distinct stretch of a batch is decoded once,
and all of them advance together, a column at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.llm.character_model import (
    CONTEXT_BITS,
    WORD_SEPARATOR,
    SLICE_BYTES,
    NGRAM_BATCH_BYTES,
    SYMBOL_BITS,
    CharacterModel,
    to_code_points,
    extract_ngrams,
    letter_table,
    encode_symbols,
)
from rentroll.llm.words import (
    join_string_runs,
    positions_in_runs,
    iter_slices,
    split_words,
)

# The letters that digits and signs stand for in leetspeak.
LEETSPEAK = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"},
}
NO_EMISSION = -1
_RARE_IN_WORD_CODE_POINTS = [ord(sign) for sign in LEETSPEAK if sign not in "!(*"]
# At the end of a stretch these can be nothing but a gap, so stretches that differ only in them are decoded as one.
_PUNCTUATION = ".,;:?"
# A longer stretch is decoded in frames, one after another in the text but side by side in the arrays.
_FRAME_COLUMNS = 96
_FRAMES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class NoisyChannel:
    """What each distortion costs, in nats.

    `stray` is for a digit or sign that stands in a word as itself, `doubled` for dropping the second of two
    equal characters, and `stretched` for that where there were more. White space can be a `spacer` between
    two single characters, or after a word whose ending is more of a surprise than `abrupt_ending`.
    `beam` is the number of contexts that stay in the running at each column.
    """

    leetspeak: float = 2.5
    stray: float = 4.0
    spacer: float = 2.0
    doubled: float = 4.5
    stretched: float = 0.2
    abrupt_ending: float = 4.0
    beam: int = 8


class Lattice(NamedTuple):
    """Per column and arc: the character that it `emits`, and its cost, which is infinite where there is no arc."""

    emits: np.ndarray
    costs: np.ndarray


def deobfuscate_text(
    text: Column, model: CharacterModel, channel: NoisyChannel = NoisyChannel()
) -> Column:
    """Each whole text as its likeliest plain words, in lowercase with single spaces. A null text becomes empty."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = TextDecoder(model, channel)
        for texts in batches:
            parts = [
                restorer.restore(texts[part])
                for part in iter_slices(texts, SLICE_BYTES)
            ]
            yield pa.chunked_array(parts, texts.type).combine_chunks()

    return restore(text)


class TextDecoder:
    """The decoder of one task."""

    def __init__(self, model: CharacterModel, channel: NoisyChannel = NoisyChannel()):
        self._surprise = model.surprise()
        self._channel = channel
        self._is_letter = letter_table()
        self._readings = np.full(
            (128, max(map(len, LEETSPEAK.values()))), NO_EMISSION, np.int32
        )
        for sign, letters in LEETSPEAK.items():
            self._readings[ord(sign), : len(letters)] = list(map(ord, letters))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Cut texts into stretches at the white space that is beyond doubt, and decode the distinct ones."""
        tokens = split_words(texts)
        if not len(tokens.codes):
            return pa.array([""] * len(texts), texts.type)
        lowercase = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
        vocabulary = lowercase.dictionary
        codes = lowercase.indices.to_numpy()[tokens.codes]
        runs_on = self._may_run_on(vocabulary, codes) & (
            tokens.owners[:-1] == tokens.owners[1:]
        )
        firsts = np.flatnonzero(np.append(True, ~runs_on))
        sizes = np.diff(firsts, append=len(codes))

        spanning = join_string_runs(
            vocabulary.take(codes[np.repeat(sizes > 1, sizes)]), sizes[sizes > 1], " "
        )
        spanning = spanning.dictionary_encode()
        stretches = codes[firsts]
        stretches[sizes > 1] = len(vocabulary) + spanning.indices.to_numpy()
        decoded = self._decode_distinct(
            pc.utf8_rtrim(
                pa.concat_arrays([vocabulary, spanning.dictionary]), _PUNCTUATION
            )
        )
        filled = (pc.binary_length(decoded).to_numpy() > 0)[stretches]
        per_text = np.bincount(tokens.owners[firsts[filled]], minlength=len(texts))
        return join_string_runs(decoded.take(stretches[filled]), per_text, " ")

    def _may_run_on(self, vocabulary: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Whether the white space after each token but the last may lie inside a word."""
        shapes = [
            self._shapes(vocabulary[part])
            for part in iter_slices(vocabulary, NGRAM_BATCH_BYTES)
        ]
        is_abrupt, is_single = np.hstack(shapes)
        return is_abrupt[codes[:-1]] | (is_single[codes[:-1]] & is_single[codes[1:]])

    def _shapes(self, tokens: pa.Array) -> np.ndarray:
        """Two rows: whether each token ends abruptly, and whether it is a single character."""
        points, lengths = to_code_points(tokens)
        is_letter = self._is_letter[points]
        gaps = np.cumsum(lengths) - 1
        ending = self._surprise(
            extract_ngrams(np.where(is_letter, points, WORD_SEPARATOR), gaps)
        )
        is_abrupt = is_letter[gaps - 1] & (ending > self._channel.abrupt_ending)
        return np.array(
            [is_abrupt, (lengths == 2) | ((lengths == 3) & ~is_letter[gaps - 1])]
        )

    def _decode_distinct(self, stretches: pa.Array) -> pa.Array:
        """Decode each distinct stretch once, beside others of its length, so that a long one holds up no short ones."""
        distinct = stretches.dictionary_encode()
        order = np.argsort(pc.binary_length(distinct.dictionary).to_numpy())
        by_length = distinct.dictionary.take(order)
        decoded = pa.concat_arrays(
            [
                self._decode(by_length[part])
                for part in iter_slices(by_length, NGRAM_BATCH_BYTES)
            ]
        )
        return decoded.take(np.argsort(order)).take(distinct.indices)

    def _decode(self, stretches: pa.Array) -> pa.Array:
        points, lengths = to_code_points(stretches)
        owners = np.repeat(np.arange(len(lengths)), lengths)
        repeats = (points == np.roll(points, 1)) & (points != WORD_SEPARATOR)
        surplus = repeats & np.roll(repeats, 1)
        repeat_costs = np.where(
            np.roll(surplus, -1), self._channel.stretched, self._channel.doubled
        )
        points, owners, repeats, repeat_costs = (
            each[~surplus] for each in (points, owners, repeats, repeat_costs)
        )

        is_letter = self._is_letter[points]
        lengths = np.bincount(owners)
        ends = np.cumsum(lengths)
        in_words = (np.bincount(owners, is_letter) > 0)[owners]
        is_leet = in_words & (self._readings[np.minimum(points, 127), 0] != NO_EMISSION)
        passed = np.cumsum(is_letter | is_leet)
        at_ends = np.append(0, passed[ends - 1])
        may_space = (
            ~is_letter
            & (passed - is_leet > at_ends[owners])
            & (passed < at_ends[owners + 1])
        )
        is_open = np.bincount(owners, is_leet | may_space | (repeats & is_letter)) > 0

        spelled = np.where(is_letter, points, WORD_SEPARATOR)
        columns = np.flatnonzero(is_open[owners])
        dropping = np.where(may_space[columns], self._channel.spacer, np.inf)
        repeating = np.where(repeats[columns], repeat_costs[columns], np.inf)
        lattice = self._lattice(points[columns], spelled[columns], dropping, repeating)
        starts = np.flatnonzero(
            positions_in_runs(lengths[is_open]) % _FRAME_COLUMNS == 0
        )
        spelled[columns] = decode_best_paths(
            lattice,
            np.diff(starts, append=len(columns)),
            self._surprise,
            self._channel.beam,
        )

        spelled[ends - 1] = ord("\n")
        spelled = spelled[spelled != NO_EMISSION]
        spelled = spelled[
            (spelled != WORD_SEPARATOR) | (np.roll(spelled, 1) != WORD_SEPARATOR)
        ]
        lines = pa.array(
            [spelled[:-1].astype("<i4").tobytes().decode("utf-32-le")], stretches.type
        )
        return pc.ascii_trim_whitespace(pc.split_pattern(lines, "\n").flatten())

    def _lattice(
        self,
        points: np.ndarray,
        own: np.ndarray,
        dropping: np.ndarray,
        repeating: np.ndarray,
    ) -> Lattice:
        readings = self._readings[np.minimum(points, 127)]
        straying = np.where(
            np.isin(points, _RARE_IN_WORD_CODE_POINTS), self._channel.stray, 0
        )
        reading = np.where(
            readings == NO_EMISSION,
            np.float32(np.inf),
            np.float32(self._channel.leetspeak),
        )
        emits = np.column_stack([own, np.full_like(own, NO_EMISSION), readings])
        return Lattice(
            emits,
            np.column_stack(
                [straying, np.minimum(straying + dropping, repeating), reading]
            ),
        )


def decode_best_paths(
    lattice: Lattice,
    lengths: np.ndarray,
    surprise: Callable[[np.ndarray], np.ndarray],
    beam: int,
) -> np.ndarray:
    """What the cheapest path emits at each column, for a lattice of independent frames of the given lengths."""
    emitted = np.empty(len(lattice.emits), np.int32)
    starts = np.cumsum(lengths) - lengths
    for first in range(0, len(lengths), _FRAMES_PER_BATCH):
        own_starts, own_lengths = (
            each[first : first + _FRAMES_PER_BATCH] for each in (starts, lengths)
        )
        steps = list(
            enumerate(
                _iter_beam_steps(lattice, own_starts, own_lengths, surprise, beam)
            )
        )
        states = np.zeros(len(own_starts), np.int64)
        for step, (frames, parents, characters) in reversed(steps):
            ending = np.flatnonzero(own_lengths == step + 1)
            going = np.flatnonzero(own_lengths > step)
            states[ending] = np.searchsorted(frames, ending)
            emitted[own_starts[going] + step] = characters[states[going]]
            states[going] = parents[states[going]]
    return emitted


def _iter_beam_steps(
    lattice: Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    surprise: Callable[[np.ndarray], np.ndarray],
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per column, the best way into each context: its frame, its state before and its character, cheapest first."""
    frames = np.arange(len(starts))
    contexts = np.zeros(len(starts), np.int64)
    costs = np.zeros(len(starts))
    for step in range(lengths.max()):
        going = np.flatnonzero(lengths[frames] > step)
        rows, arcs = np.nonzero(
            np.isfinite(lattice.costs[starts[frames[going]] + step])
        )
        parents = going[rows]
        frames, contexts, columns = (
            frames[parents],
            contexts[parents],
            starts[frames[parents]] + step,
        )
        characters = lattice.emits[columns, arcs]
        grams = contexts << SYMBOL_BITS | encode_symbols(characters)
        is_silent = characters == NO_EMISSION
        # A gap that follows a gap is the gram 0, and adds nothing to the text.
        costs = (
            costs[parents]
            + lattice.costs[columns, arcs]
            + np.where(is_silent | (grams == 0), 0, surprise(grams))
        )
        contexts = np.where(
            is_silent,
            contexts,
            np.where(characters == WORD_SEPARATOR, 0, grams % (1 << CONTEXT_BITS)),
        )

        by_cost = np.lexsort((costs, frames))
        best = by_cost[
            np.sort(
                np.unique(
                    (frames << CONTEXT_BITS | contexts)[by_cost], return_index=True
                )[1]
            )
        ]
        best = best[
            np.arange(len(best)) - np.searchsorted(frames[best], frames[best]) < beam
        ]
        frames = frames[best]
        contexts = contexts[best]
        costs = costs[best]
        yield frames, parents[best], characters[best]
