"""Bags of word shingles, their BagMinHash signatures and their exact overlaps, for use inside tasks.

The similarity of two bags is the weighted Jaccard index: the sum over shingles of the smaller count,
divided by the sum of the larger.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentroll.llm.words import HASH_INCREMENT, positions_in_runs, mix64, split_words

# Arrival times are whole ticks, so that their sums do not depend on how the draws are batched.
_TICKS_PER_UNIT = float(1 << 40)
_MAX_INT64 = np.iinfo(np.int64).max
_POINTS_PER_PASS = 1 << 14
_MAX_MATRIX_CELLS = 1 << 22


class ShingleBags(NamedTuple):
    """One entry per text and distinct shingle, in no order."""

    texts: int
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, self.counts, self.texts).astype(np.int64)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and a hash for each numbered occurrence of a shingle, which turns the bags into sets."""
        numbers = positions_in_runs(self.counts).astype(np.uint64)
        return (
            np.repeat(self.owners, self.counts),
            np.repeat(self.shingles, self.counts) + numbers * HASH_INCREMENT,
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the runs of `width` lowercase words. A text with fewer words is a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts))
    places = np.arange(len(words.owners)) + words.owners * width
    padded = np.zeros(len(places) + len(texts) * width, np.uint64)
    padded[places] = words.hashes()
    opens = positions_in_runs(lengths) <= np.maximum(lengths - width, 0)[words.owners]
    starts = places[opens]
    owners = words.owners[opens]
    shingles = padded[starts]
    for step in range(1, width):
        shingles = shingles * HASH_INCREMENT + padded[starts + step]
    _, first, counts = np.unique(
        _hash_entry_keys(owners, shingles), return_index=True, return_counts=True
    )
    return ShingleBags(len(texts), owners[first], shingles[first], counts)


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """BagMinHash (Ertl, 2018): rows that agree in each place with probability equal to the bags' similarity.

    Weights are discretized into the levels 1, 2, 3, ..., which is exact for counts. Each level of each
    shingle has a Poisson process whose points fall on random places of the signature, and a place keeps
    the earliest point of any level that the bag reaches. Levels are never enumerated. They are the leaves
    of binary trees over (0, 1], (1, 2], (2, 4], (4, 8], ...; a tree runs as one process at the summed
    rate, and hands each point down to a leaf by coin flips. A process stops once it is later than the
    signature's latest entry, so most shingles of a long text draw a single point.
    """
    trees = np.frexp(bags.counts - 1)[1] + 1
    entry = np.repeat(np.arange(len(trees)), trees)
    tree = positions_in_runs(trees)
    below = (1 << tree) >> 1
    leaves = np.maximum(below, 1)
    reached = bags.counts[entry] - below
    owners = bags.owners[entry]
    seeds = mix64(mix64(bags.shingles[entry]) + tree.astype(np.uint64))

    earliest = np.full((bags.texts, size), _MAX_INT64)
    running = np.arange(len(entry))
    clocks = np.zeros(len(entry), np.int64)
    drawn = 0
    while len(running):
        draws = int(
            np.clip(max(_POINTS_PER_PASS, earliest.size // 4) // len(running), 1, size)
        )
        bits = mix64(
            np.arange(drawn, drawn + draws, dtype=np.uint64)[:, None] * HASH_INCREMENT
            + seeds[running]
        )
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        times = (np.log(uniform) * (-_TICKS_PER_UNIT / leaves[running])).astype(
            np.int64
        )
        times = clocks + (times.cumsum(axis=0) if draws > 1 else times)
        clocks = times[-1].copy()

        partial = np.flatnonzero(reached[running] < leaves[running])
        coin_flips = mix64(bits[:, partial]).view(np.int64) & (
            leaves[running[partial]] - 1
        )
        times[:, partial] = np.where(
            coin_flips < reached[running[partial]], times[:, partial], _MAX_INT64
        )

        places = owners[running] * size + (
            (bits.view(np.int64) & 0xFFFFFF) * size >> 24
        )
        np.minimum.at(earliest.ravel(), places.ravel(), times.ravel())
        in_time = clocks < earliest.max(axis=1)[owners[running]]
        running = running[in_time]
        clocks = clocks[in_time]
        drawn = drawn + draws
    return earliest


def compute_band_keys(signature_rows: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature's places, in `bands` equal runs, to one key per run."""
    runs = signature_rows.view(np.uint64).reshape(len(signature_rows), bands, -1)
    keys = np.arange(bands, dtype=np.uint64) * HASH_INCREMENT
    for place in range(runs.shape[2]):
        keys = mix64(keys + runs[:, :, place])
    return keys.view(np.int64)


def compute_paired_similarity(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """The exact similarity of each left bag to the right bag in the same place."""
    keys = [_hash_entry_keys(bags.owners, bags.shingles) for bags in (left, right)]
    _, in_left, in_right = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    shared = np.bincount(
        left.owners[in_left],
        np.minimum(left.counts[in_left], right.counts[in_right]),
        left.texts,
    )
    return shared / np.maximum(left.sizes() + right.sizes() - shared, 1)


def find_similar_pairs(
    bags: ShingleBags, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs among a bounded number of bags whose exact similarity reaches the threshold."""
    owners, occurrences = bags.occurrences()
    _, columns, holders = np.unique(
        occurrences, return_inverse=True, return_counts=True
    )
    sizes = np.maximum(bags.sizes(), 1)
    common = holders[columns] > 1
    hopeful = np.bincount(owners[common], minlength=bags.texts) / sizes >= threshold
    wanted = common & hopeful[owners]
    texts, rows = np.unique(owners[wanted], return_inverse=True)
    distinct, columns = np.unique(columns[wanted], return_inverse=True)

    shared = np.zeros((len(texts), len(texts)))
    stride = _MAX_MATRIX_CELLS // max(len(texts), 1)
    for first in range(0, len(distinct), stride):
        inside = (columns >= first) & (columns < first + stride)
        held = np.zeros((len(texts), min(stride, len(distinct) - first)), np.float32)
        held[rows[inside], columns[inside] - first] = 1
        shared += held @ held.T
    left, right = np.nonzero(
        np.triu(shared / (sizes[texts, None] + sizes[texts] - shared) >= threshold, 1)
    )
    return texts[left], texts[right]


def _hash_entry_keys(owners: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles + owners.astype(np.uint64) * HASH_INCREMENT
