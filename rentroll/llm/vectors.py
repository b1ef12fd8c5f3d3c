"""Embedding validation and the NumPy matrix operations that compute cosine similarity inside tasks."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.llm.words import positions_in_runs

# Approximate maximum number of vector components on one side of a tile.
TILE_COMPONENTS = 1 << 22
_MAX_PREFIX_DIMENSIONS = 2048
_PRODUCTS_PER_BATCH = 1 << 20


def is_valid_embedding(embedding: str = "embedding") -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    # Spark orders NaN above infinity, so checking the maximum magnitude detects both.
    max_magnitude = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    has_no_nulls = F.get(F.sort_array(embedding), 0).isNotNull()
    return F.coalesce(
        has_no_nulls & (max_magnitude > 0) & (max_magnitude < float("inf")),
        F.lit(False),
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the number of leading dimensions used to build trees, grids and bounds.

    The width covers all dimensions unless a vector exceeds `_MAX_PREFIX_DIMENSIONS` or twice the mean length.
    Scores always use all dimensions.
    """
    size_counts = dict(
        vectors.groupBy(F.least(F.size("embedding"), F.lit(_MAX_PREFIX_DIMENSIONS)))
        .count()
        .collect()
    )
    count = sum(size_counts.values())
    total_size = sum(size * frequency for size, frequency in size_counts.items())
    return count, max(
        (size for size in size_counts if size * count <= 2 * total_size), default=1
    )


class Vectors:
    """Variable-length vectors stored in a flat float64 array. Shorter vectors are treated as zero-padded.

    Each vector is scaled by a power of two, which leaves cosine similarities bit-identical and prevents
    overflow when squaring.
    """

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray):
        embeddings = (
            embeddings.combine_chunks()
            if isinstance(embeddings, pa.ChunkedArray)
            else embeddings
        )
        self.lengths = embeddings.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        values = embeddings.flatten().to_numpy().astype(float)
        exponents = np.frexp(np.maximum.reduceat(np.abs(values), self._starts))[1]
        self._values = np.ldexp(values, np.repeat(-exponents, self.lengths), out=values)
        self._norms = np.sqrt(np.add.reduceat(np.square(self._values), self._starts))

    def heads(self, width: int) -> np.ndarray:
        """Return the first `width` components of each L2-normalized vector."""
        return self._matrix(np.arange(len(self.lengths)), width) / self._norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix of `left` and `right` rows, bucketing by length to limit padding."""
        dot_products = np.empty((len(left), len(right)))
        for left_bucket, right_bucket in product(
            self._by_length(left), self._by_length(right)
        ):
            width = min(
                self.lengths[left[left_bucket]].max(),
                self.lengths[right[right_bucket]].max(),
            )
            dot_products[np.ix_(left_bucket, right_bucket)] = (
                self._matrix(left[left_bucket], width)
                @ self._matrix(right[right_bucket], width).T
            )
        return dot_products / np.outer(self._norms[left], self._norms[right])

    def paired_cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair `rows[i]`, `other_rows[i]`, independent of the rest of the batch."""
        common_lengths = np.minimum(self.lengths[rows], other.lengths[other_rows])
        dot_products = []
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(common_lengths) // _PRODUCTS_PER_BATCH))
            + 1
        )
        for left_rows, right_rows, lengths in zip(
            *(
                np.split(array, split_points)
                for array in (rows, other_rows, common_lengths)
            )
        ):
            terms = self._leading(left_rows, lengths) * other._leading(
                right_rows, lengths
            )
            dot_products.append(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
        return np.concatenate(dot_products) / (
            self._norms[rows] * other._norms[other_rows]
        )

    def _by_length(self, rows: np.ndarray) -> list[np.ndarray]:
        exponents = np.frexp(self.lengths[rows])[1]
        return [
            np.flatnonzero(exponents == exponent) for exponent in np.unique(exponents)
        ]

    def _leading(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._values[
            np.repeat(self._starts[rows], lengths) + positions_in_runs(lengths)
        ]

    def _matrix(self, rows: np.ndarray, width: int) -> np.ndarray:
        lengths = np.minimum(self.lengths[rows], width)
        if len(rows) and lengths.min() == width:
            return np.lib.stride_tricks.sliding_window_view(self._values, width)[
                self._starts[rows]
            ]
        matrix = np.zeros((len(rows), width))
        matrix[np.arange(width) < lengths[:, None]] = self._leading(rows, lengths)
        return matrix


def residual_norms(projections: np.ndarray) -> np.ndarray:
    """Return the norm of each row's residual, given orthogonal projections of unit vectors."""
    return np.sqrt((1 - np.square(projections).sum(axis=1)).clip(min=0))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
