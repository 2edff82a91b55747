"""Nearest-centroid search using a vector-approximation file (VA-file; Weber, Schek and Blott, 1998).

Each dimension is quantized into a few equal-frequency cells, and a vector is compressed to its cell
indices. Two lookup tables store the minimum and maximum squared distance along each dimension for every
cell and centroid. Summing these over a vector's cells gives lower and upper bounds on its true distance,
so any centroid whose lower bound exceeds the smallest upper bound can be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Distances or vector components per block. Limits memory use regardless of the number of centroids and dimensions.
_BLOCK_VALUES = 1 << 17
# Tolerance for rounding error: the tables use doubles, whose sums cannot overflow but lose precision above 2**53.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class QuantizationGrid:
    """Cell boundaries per dimension. Cell ``c`` of dimension ``d`` covers ``[marks[d, c], marks[d, c + 1])``.

    The number of cells is a power of two, at most 256. Duplicate boundaries produce empty cells.
    """

    marks: np.ndarray

    @property
    def bits(self) -> int:
        """The number of bits per cell index."""
        return (self.marks.shape[1] - 2).bit_length()

    def compress(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each integer vector as a row of bit-packed cell indices. Values must lie within the grid."""
        cell_indices = np.column_stack(
            [
                boundaries.searchsorted(values, "right") - 1
                for boundaries, values in zip(self.marks, vectors.T)
            ]
        )
        bits = np.unpackbits(
            cell_indices.astype(np.uint8)[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(bits.reshape(len(vectors), -1), axis=1)

    def cells(self, compressed: np.ndarray) -> np.ndarray:
        """Unpack compressed vectors into cell indices."""
        bits = np.unpackbits(compressed, axis=1, count=len(self.marks) * self.bits)
        return sum(
            bits[:, bit_index :: self.bits] << bit_index
            for bit_index in range(self.bits)
        )


@dataclass(frozen=True)
class CentroidSearch:
    """Two-phase search: prune centroids by distance bounds, then compute exact distances for the remaining candidates."""

    grid: QuantizationGrid
    centroids: np.ndarray

    def intervals(self, compressed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each compressed vector to each centroid."""
        bounds = np.zeros((len(compressed), 2, len(self.centroids)))
        for table, cell_indices in zip(self._tables, self.grid.cells(compressed).T):
            bounds += table.take(cell_indices, axis=0)
        return bounds[:, 0], bounds[:, 1]

    def candidates(self, compressed: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of candidate nearest centroids for each block of vectors. All ties are included."""
        for block in _blocks(len(compressed), 2 * len(self.centroids)):
            lower, upper = self.intervals(compressed[block])
            yield lower <= upper.min(axis=1, keepdims=True) * _TOLERANCE_FACTOR

    def nearest(
        self, vectors: np.ndarray, candidates: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the nearest candidate centroid for each uncompressed vector, breaking ties by lowest index.

        ``offsets`` gives the start of each vector's entries in the flat ``candidates`` array.
        """
        counts = np.diff(offsets, append=len(candidates))
        vector_indices = np.arange(len(vectors)).repeat(counts)
        distances = np.empty(len(candidates), np.int64)
        for block in _blocks(len(candidates), vectors.shape[1]):
            diffs = vectors[vector_indices[block]] - self.centroids[candidates[block]]
            distances[block] = np.einsum("ij,ij->i", diffs, diffs)
        is_nearest = distances == np.minimum.reduceat(distances, offsets).repeat(counts)
        return np.minimum.reduceat(
            np.where(is_nearest, candidates, len(self.centroids)), offsets
        )

    @cached_property
    def _tables(self) -> np.ndarray:
        """Lookup tables of the minimum and maximum squared distance to each centroid, by dimension and cell."""
        boundaries = self.grid.marks[:, :, None].astype(np.float64)
        centroids = self.centroids.T[:, None, :]
        lower_diff = boundaries[:, :-1] - centroids
        upper_diff = centroids - (boundaries[:, 1:] - 1)
        min_dist = np.maximum(np.maximum(lower_diff, upper_diff), 0)
        max_dist = np.maximum(np.abs(lower_diff), np.abs(upper_diff))
        return np.stack([min_dist, max_dist], axis=2) ** 2


def _blocks(num_rows: int, row_width: int) -> Iterator[slice]:
    block_size = max(_BLOCK_VALUES // row_width, 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )
