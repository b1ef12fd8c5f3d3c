"""Vectorized word splitting and hashing for batches of texts, for use inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# Java regex character ranges for scripts written without spaces: Thai, Lao, kana and CJK ideographs.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordBatch(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text containing each word, ascending

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on whitespace. A null text yields no words."""
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return WordBatch(
        words.dictionary,
        codes[non_empty],
        word_lists.value_parent_indices().to_numpy()[non_empty],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mapping of 64-bit integers to pseudorandom values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def join_string_runs(
    parts: pa.Array, lengths: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Concatenate each consecutive run of strings with `separator`, given the run lengths."""
    runs = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths)), parts)
    return pc.binary_join(runs, pa.scalar(separator, parts.type))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a batch, so that memory use is bounded by `max_bytes` or the longest text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
