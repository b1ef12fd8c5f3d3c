"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rentroll.llm.settings import prepare_session
from rentroll.llm.words import positions_in_runs, iter_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_000_000
_LATIN_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PROBE_TEXT = "The  Café's\tÉTÉ, straße.\n\n42x!? it'll  É. "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Only a document's last piece can be shorter than `capacity`. The output has `doc_id`, `piece` (0-based),
    `start` (token offset in the document), `length` and `ids` (packed little-endian uint32). A null or
    empty text yields only `end_id`. Every row is encoded, including duplicates and rows with a null id.
    Other columns are ignored, and no shuffle is needed.
    """
    prepare_session(documents.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json)
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *encoder.encode(batch["text"][rows]),
                    capacity,
                    end_id,
                )
                # Arrow would otherwise hold the memory of each slice's word tables for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Encodes texts with a `tokenizers` JSON definition, caching token ids per word when the output is unaffected.

    Caching requires a tokenizer that uses an end-of-word suffix, lowercases and drops whitespace.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        model = json.loads(tokenizer_json)["model"]
        self.by_word = bool(model.get("end_of_word_suffix"))
        if self.by_word:
            suffix = model["end_of_word_suffix"]
            self._word_ends = [
                token_id
                for token, token_id in model["vocab"].items()
                if token.endswith(suffix)
            ]
            self._bare = Tokenizer(self._whole.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            self.by_word = np.array_equal(
                self.encode(pa.array([_PROBE_TEXT]))[0],
                self._encode_each([_PROBE_TEXT]).flatten(),
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self.by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [self._whole.encode(text, add_special_tokens=False).ids for text in texts],
            _TOKEN_IDS_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode Latin-letter words as a lowercase stem plus trailing punctuation, and other words whole."""
        is_latin = pc.match_substring_regex(
            words, _LATIN_STEM_PATTERN + "[[:punct:]]*$"
        )
        stems = pc.if_else(
            is_latin, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        punctuation = pc.replace_substring_regex(words, _LATIN_STEM_PATTERN, "")
        remainders = pc.if_else(is_latin, punctuation, words).dictionary_encode()
        remainder_ids = self._encode_each(remainders.dictionary.to_pylist()).take(
            remainders.indices
        )
        interleave_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        interleaved = pa.concat_arrays([self._recall(stems), remainder_ids]).take(
            interleave_indices
        )
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.flatten()
        )

    def _recall(self, stems: pa.Array) -> pa.ListArray:
        """Return each stem's token ids from the cache, encoding cache misses in batches."""
        if not 0 < len(self._known) < _WORD_CACHE_SIZE:
            self._known, self._known_ids = pa.array([""]), pa.array(
                [[]], _TOKEN_IDS_TYPE
            )
        num_cached = len(self._known)
        merged = pa.concat_arrays([self._known, stems]).dictionary_encode()
        misses = merged.dictionary[num_cached:].to_pylist()
        lines = (
            " ".join(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._bare.encode(line).ids for line in lines),
            np.uint32,
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        new_ids = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids
        )
        self._known, self._known_ids = merged.dictionary, pa.concat_arrays(
            [self._known_ids, new_ids]
        )
        return self._known_ids.take(merged.indices[num_cached:])


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, end_offsets, end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    byte_offsets = np.append(0, np.cumsum(piece_lengths) * ids.itemsize).astype(
        np.int32
    )
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(piece_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        piece_lengths,
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
