"""Exact phrase (n-gram) counts from a weighted word-level de Bruijn graph.

Each edge is a maximum-length phrase, weighted by its occurrence count, that connects its prefix node to
its overlapping suffix node. Shorter phrases are never counted directly in the text: their count is the
outflow of the nodes they are a prefix of, plus a correction for segments that end before a full edge
fits. These segment tails are stored as truncated edges so that they are partitioned the same way.

1. Each block of texts pre-aggregates its edges and compacts its unary paths, which stores about one word
   per edge. The corpus graph is the sum of the per-block graphs.
2. Edges are shuffled in compressed payloads, sharded by prefix. To handle skew, a prefix that sampling
   shows to be too frequent for one shard (a hot prefix) is extended by one more word, recursively.
3. Each shard sums its edge weights by prefix. Rare prefixes that are entirely local to the shard are
   pruned there; the partial counts of hot prefixes are summed by Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.settings import prepare_session
from rentroll.llm.words import (
    HASH_INCREMENT,
    hash_strings,
    positions_in_runs,
    mix64,
    iter_slices,
)
from rentroll.sources.scratch import materialize

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
).lower()
_SPACE, _PIECE_END = b" \n"
_BLOCK_BYTES = 2 << 20
# Longer paths are split so that sampling paths gives a representative sample of the edges.
_MAX_PATH_EDGES = 256
_SAMPLES_PER_SHARD = 256
_BLOOM_HASH_BITS = 26
_EDGE_RECORD_DTYPE = np.dtype([("length", "<u2"), ("weight", "<i8")])


@dataclass(frozen=True)
class DeBruijnGraph:
    """A compacted graph whose unary `paths` are rows of `lang`, `words`, `edges` and `weight`.

    Each of a path's first `edges` words starts an edge of `longest` words, or a truncated edge if fewer remain.
    Words keep a trailing space, here and during the shuffle, to allow zero-copy joining and splitting.
    """

    paths: DataFrame
    longest: int


class PrefixBloomFilter(NamedTuple):
    """A fixed-size Bloom filter of hot prefixes. A false positive only splits a prefix across shards unnecessarily."""

    cells: np.ndarray
    bits: np.ndarray

    def table(self) -> np.ndarray:
        table = np.zeros(1 << (_BLOOM_HASH_BITS - 6), np.int64)
        table[self.cells] = self.bits
        return table


class Edges(NamedTuple):
    """Weighted edges over a shared word array. `heads` indexes each edge's language, which is treated as word 0."""

    words: pa.Array
    heads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    def places(self, edge_ids: np.ndarray, depth: int) -> np.ndarray:
        return self.starts[edge_ids] + depth - 1 if depth else self.heads[edge_ids]

    def spelled(self, edge_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Concatenate the language and the first `lengths` words of each given edge."""
        offsets = np.cumsum(lengths + 1) - lengths - 1
        word_indices = np.repeat(self.starts[edge_ids] - 1 - offsets, lengths + 1)
        word_indices += np.arange(len(word_indices))
        word_indices[offsets] = self.heads[edge_ids]
        return _concat_parts(self.words.take(word_indices), lengths + 1)


def build_compacted_graph(texts_df: DataFrame, max_words: int) -> DeBruijnGraph:
    """Build the graph from rows of `lang` and `text`, both of which must be non-null.

    ASCII letters are lowercased. Texts are split into segments on `SEGMENT_DELIMITERS`, and segments into
    words on spaces and tabs.
    """

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _BLOCK_BYTES):
                yield _build_unary_paths(batch[chunk], max_words)

    prepare_session(texts_df.sparkSession)
    return DeBruijnGraph(
        materialize(
            texts_df.mapInArrow(
                compact_partition, "lang string, words binary, edges int, weight long"
            )
        ),
        max_words,
    )


def count_phrases(
    graph: DeBruijnGraph, min_count: int, edges_per_shard: int = 1 << 18
) -> DataFrame:
    """Return `lang`, `phrase` and `occurrences` for every phrase that occurs at least `min_count` times.

    The empty phrase is counted once per word. `edges_per_shard` only affects partitioning, not the result.
    """
    paths_df = graph.paths.withColumn(
        "lang", F.concat(F.hex("lang"), F.lit(" ")).cast("binary")
    )
    num_shards = (paths_df.agg(F.sum("edges")).first()[0] or 0) // edges_per_shard + 1
    max_words = graph.longest
    hot_prefixes = _find_hot_prefixes(paths_df, graph.longest, edges_per_shard)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_table = hot_prefixes.table()
        for block in _coalesce_batches(batches):
            yield _pack_edges_by_shard(
                _paths_to_edges(block, max_words), bloom_table, num_shards
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_table = hot_prefixes.table()
        for payloads in _group_by_shard(batches):
            yield from _count_prefixes(_unpack_edges(payloads), bloom_table, min_count)

    sharded_df = paths_df.mapInArrow(
        pack_partition, "shard long, edges binary, tallies binary"
    ).repartition("shard")
    partial_counts_df = sharded_df.sortWithinPartitions("shard").mapInArrow(
        count_partition, "beginning binary, flow long"
    )
    totals_df = partial_counts_df.groupBy("beginning").agg(
        F.sum("flow").alias("occurrences")
    )
    parts = F.split(F.col("beginning").cast("string"), " ", 2)
    lang = F.unhex(parts[0]).cast("string").alias("lang")
    phrase = F.rtrim(parts[1]).alias("phrase")
    return totals_df.filter(F.col("occurrences") >= min_count).select(
        lang, phrase, "occurrences"
    )


def _build_unary_paths(block: pa.RecordBatch, max_words: int) -> pa.RecordBatch:
    """Aggregate a block's edges, merging consecutive edges when both carry all the flow of their shared node.

    Such edges always occur together, so each path can be read from its first occurrence in the text.
    """
    words, words_left, text_ids = _tokenize_texts(block["text"])
    word_codes = _dictionary_encode(words) + 1
    lang_codes = _dictionary_encode(block["lang"])[text_ids]
    positions = np.arange(len(words))

    # An n-gram's id is the position of its first occurrence. N-grams that are already unique need no extending.
    edge_ids, repeated = lang_codes, positions
    for step in range(max_words):
        next_codes = np.where(
            words_left[repeated] > step,
            word_codes.take(repeated + step, mode="clip"),
            0,
        )
        node_ids, edge_ids = edge_ids, edge_ids.copy()
        edge_ids[repeated] = repeated[
            _first_occurrence_indices(
                node_ids[repeated] * (len(words) + 1) + next_codes
            )
        ]
        repeated = repeated[np.bincount(edge_ids[repeated])[edge_ids[repeated]] > 1]
    weights = np.bincount(edge_ids)[edge_ids]
    flows = np.bincount(node_ids)[node_ids]
    is_unary = (
        (np.roll(words_left, 1) > 1)
        & (np.roll(weights, 1) == flows)
        & (flows == weights)
    )
    first_positions = np.flatnonzero(edge_ids == positions)
    path_offsets = np.flatnonzero(
        ~is_unary[first_positions] | (first_positions % _MAX_PATH_EDGES == 0)
    )
    starts = first_positions[path_offsets]
    edge_counts = np.diff(path_offsets, append=len(first_positions))
    lengths = np.minimum(edge_counts + max_words - 1, words_left[starts])
    path_texts = _concat_parts(
        words.take(np.repeat(starts, lengths) + positions_in_runs(lengths)), lengths
    )
    columns = [
        block["lang"].take(text_ids[starts]),
        path_texts.cast(pa.binary()),
        edge_counts.astype(np.int32),
    ]
    return pa.record_batch(
        [*columns, weights[starts]], ["lang", "words", "edges", "weight"]
    )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words and, for each, the number of words left in its segment (inclusive) and its text index."""
    terminated = [text + b"\n" for text in texts.cast(pa.large_binary()).to_pylist()]
    normalized = np.frombuffer(
        b"".join(terminated).translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_separator = (normalized == _SPACE) | (normalized == _PIECE_END)
    starts = np.flatnonzero(np.roll(is_separator, 1) & ~is_separator)
    segment_ends = np.searchsorted(starts, np.flatnonzero(normalized == _PIECE_END))
    text_ends = np.searchsorted(starts, np.cumsum(list(map(len, terminated))))
    return (
        _split_on_spaces(
            np.where(is_separator, np.uint8(_SPACE), normalized)[
                ~(np.roll(is_separator, 1) & is_separator)
            ]
        ),
        np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
        - np.arange(len(starts)),
        np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0)),
    )


def _find_hot_prefixes(
    paths_df: DataFrame, max_words: int, edges_per_shard: int
) -> PrefixBloomFilter:
    """Find prefixes whose edges would fill over a quarter of a shard. Sampling affects partitioning, never counts."""

    def emit_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_all_table = np.full(1 << (_BLOOM_HASH_BITS - 6), -1)
        for block in _coalesce_batches(batches):
            for _, hashes in _iter_prefix_hashes(
                _paths_to_edges(block, max_words), match_all_table
            ):
                yield pa.record_batch([_bloom_slots(hashes)], ["slot"])

    fraction = min(1.0, _SAMPLES_PER_SHARD / edges_per_shard)
    slot_counts_df = (
        paths_df.sample(fraction, seed=0)
        .mapInArrow(emit_slots, "slot long")
        .groupBy("slot")
        .count()
    )
    hot_slots_df = slot_counts_df.filter(
        F.col("count") > fraction * edges_per_shard / 4
    )
    bitmap_df = hot_slots_df.groupBy(F.expr("slot div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    return PrefixBloomFilter(
        *(column.to_numpy() for column in bitmap_df.toArrow().columns)
    )


def _iter_prefix_hashes(
    edges: Edges, bloom_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge indices and prefix hashes at each depth, extending only the prefixes that are hot."""
    encoded = edges.words.dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    active = np.arange(len(edges.starts))
    hashes = np.zeros(len(edges.starts), np.uint64)
    depth = 0
    while len(active):
        hashes = _extend_hashes(hashes, word_hashes[edges.places(active, depth)])
        yield active, hashes
        should_extend = _bloom_contains(bloom_table, hashes) & (
            edges.lengths[active] > depth
        )
        active = active[should_extend]
        hashes = hashes[should_extend]
        depth = depth + 1


def _pack_edges_by_shard(
    edges: Edges, bloom_table: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Serialize edges into one row per shard, hash-partitioned by their shortest non-hot prefix."""
    edge_shards = np.zeros(len(edges.starts), np.int64)
    for active, hashes in _iter_prefix_hashes(edges, bloom_table):
        edge_shards[active] = hashes % np.uint64(num_shards)
    order = np.argsort(edge_shards)
    shard_ids, sizes = np.unique(edge_shards[order], return_counts=True)
    serialized = _concat_parts(
        edges.spelled(order, edges.lengths[order]), sizes
    ).to_pylist()
    compressed = pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, serialized), pa.binary()
    )
    records = np.rec.fromarrays(
        [edges.lengths[order], edges.weights[order]], _EDGE_RECORD_DTYPE
    ).tobytes()
    records = _binary_array_from_offsets(
        records, np.cumsum(sizes) * _EDGE_RECORD_DTYPE.itemsize
    ).cast(pa.binary())
    return pa.record_batch(
        [shard_ids, compressed, records], ["shard", "edges", "tallies"]
    )


def _count_prefixes(
    edges: Edges, bloom_table: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the count of each frequent or hot prefix. Others are pruned, since their extensions are also rare."""
    active, depth = np.arange(len(edges.starts)), 0
    # A prefix's id is the index of the first edge that starts with it; its state is stored at that index.
    parents = np.zeros_like(active)
    hashes = np.zeros(len(active), np.uint64)
    is_hot = np.ones(len(active), bool)
    while len(active):
        codes = _dictionary_encode(edges.words.take(edges.places(active, depth)))
        prefix_ids = active[_first_occurrence_indices(parents * len(active) + codes)]
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, prefix_ids, edges.weights[active])
        unique_ids = active[prefix_ids == active]
        parent_ids = parents[prefix_ids == active]
        has_hot_parent = is_hot[parent_ids]
        last_word_hashes = hash_strings(
            edges.words.take(edges.places(unique_ids[has_hot_parent], depth))
        )
        hashes[unique_ids[has_hot_parent]] = _extend_hashes(
            hashes[parent_ids[has_hot_parent]], last_word_hashes
        )
        is_hot[unique_ids] = has_hot_parent & _bloom_contains(
            bloom_table, hashes[unique_ids]
        )

        is_candidate = is_hot | (counts >= min_count)
        unique_ids = unique_ids[is_candidate[unique_ids]]
        prefixes = edges.spelled(unique_ids, np.full(len(unique_ids), depth))
        yield pa.record_batch(
            [prefixes.cast(pa.binary()), counts[unique_ids]], ["beginning", "flow"]
        )
        should_extend = is_candidate[prefix_ids] & (edges.lengths[active] > depth)
        active = active[should_extend]
        parents = prefix_ids[should_extend]
        depth = depth + 1


def _paths_to_edges(paths: pa.RecordBatch, max_words: int) -> Edges:
    languages = paths["lang"].cast(pa.large_binary()).dictionary_encode()
    edge_counts = paths["edges"].to_numpy()
    strings = pa.concat_arrays(
        [paths["words"].cast(pa.large_binary()), languages.dictionary]
    )
    words = _split_on_spaces(
        np.frombuffer(strings.buffers()[2], np.uint8, _get_offsets(strings)[-1])
    )
    bounds = np.searchsorted(_get_offsets(words), _get_offsets(strings))
    path_ids = np.repeat(np.arange(len(paths)), edge_counts)
    starts = bounds[path_ids] + positions_in_runs(edge_counts)
    lang_indices = bounds[len(paths)] + languages.indices.to_numpy()
    lengths = np.minimum(bounds[path_ids + 1] - starts, max_words)
    return Edges(
        words,
        lang_indices[path_ids],
        starts,
        lengths,
        paths["weight"].to_numpy()[path_ids],
    )


def _unpack_edges(payloads: list[dict]) -> Edges:
    decompress = zstandard.ZstdDecompressor().decompress
    words = _split_on_spaces(
        np.frombuffer(
            b"".join(decompress(payload["edges"]) for payload in payloads), np.uint8
        )
    )
    records = np.frombuffer(
        b"".join(payload["tallies"] for payload in payloads), _EDGE_RECORD_DTYPE
    )
    lengths, weights = (
        records[name].astype(np.int64) for name in _EDGE_RECORD_DTYPE.names
    )
    starts = np.cumsum(lengths + 1) - lengths
    return Edges(words, starts - 1, starts, lengths, weights)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into larger blocks to avoid tiny shuffle payloads."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    payloads = (payload for batch in batches for payload in batch.to_pylist())
    return (list(group) for _, group in groupby(payloads, itemgetter("shard")))


def _split_on_spaces(data: np.ndarray) -> pa.Array:
    return _binary_array_from_offsets(data, np.flatnonzero(data == _SPACE) + 1)


def _concat_parts(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    return _binary_array_from_offsets(
        parts.buffers()[2], _get_offsets(parts)[np.cumsum(lengths)]
    )


def _binary_array_from_offsets(
    data: bytes | np.ndarray | pa.Buffer, end_offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)


def _get_offsets(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int64, len(array) + 1)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence. Keys must be non-negative."""
    order = np.argsort(keys)
    first_indices = np.empty_like(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, group_starts),
        np.diff(group_starts, append=len(keys)),
    )
    return first_indices


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes * HASH_INCREMENT + word_hashes)


def _bloom_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BLOOM_HASH_BITS)).view(np.int64)


def _bloom_contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _bloom_slots(hashes)
    return (table[slots >> 6] >> (slots & 63)) & 1 == 1
