"""Find near-duplicate 64-bit fingerprints with a meet-in-the-middle Hamming distance search.

Two fingerprints within a given Hamming radius share a bit-flipped variant that is within half the radius
of both. Each fingerprint therefore emits all such variants, and fingerprints that collide on a variant
become candidate pairs, which are verified and returned as edges.

A Hamming ball of radius 2 has 2,081 variants, too many to materialize. The shuffle key is therefore the
variant's *cell*, a bucket computed by XOR-folding its 64 bits into a few. Flipping a fingerprint bit flips
one cell bit, so a ball spans few cells (79 of 4,096). Only one row per fingerprint and cell is shuffled,
and the receiving task expands it into all of the ball's variants in that cell. Every bit contributes to
the cell, so a large group of similar fingerprints is spread over many cells, which limits skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from barloom.llm.texts import slice_by_size, concat_ranges

BITS = 64
MAX_RADIUS = 6
MIN_CELL_BITS = 12
# Upper bound on the average number of variants per cell, and roughly how many a task sorts at a time.
VARIANTS_AT_ONCE = 1 << 19

_LINK_BATCH_SIZE = 1 << 20
# 2^64 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ball:
    """A Hamming ball: all XOR masks that flip up to ``ceil(radius / 2)`` bits, sorted by their effect on the cell.

    The ``sizes[i]`` masks starting at index ``firsts[i]`` XOR the cell with ``moves[i]``.
    """

    radius: int
    cell_bits: int
    masks: np.ndarray
    moves: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, radius: int, num_fingerprints: int) -> "Ball":
        """Build a ball with the number of cells sized for ``num_fingerprints``."""
        flips = (
            bits
            for count in range(math.ceil(radius / 2) + 1)
            for bits in combinations(range(BITS), count)
        )
        masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
        cell_bits = max(
            (num_fingerprints * len(masks) // VARIANTS_AT_ONCE).bit_length(),
            MIN_CELL_BITS,
        )
        masks = masks[np.argsort(_fold_bits(masks, cell_bits))]
        return cls(
            radius,
            cell_bits,
            masks,
            *np.unique(
                _fold_bits(masks, cell_bits), return_index=True, return_counts=True
            ),
        )

    def links(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the edges within a batch of complete cells. Oversized cells are processed in multiple passes."""
        move_indices = self.moves.searchsorted(
            cells ^ _fold_bits(fingerprints, self.cell_bits)
        )
        starts = self.firsts[move_indices]
        sizes = self.sizes[move_indices]
        num_passes = math.ceil(sizes.sum() / (2 * VARIANTS_AT_ONCE))
        for pass_index in range(num_passes):
            sources, variants = [], []
            for chunk in slice_by_size(sizes, VARIANTS_AT_ONCE):
                repeated = np.repeat(fingerprints[chunk], sizes[chunk])
                flipped = (
                    repeated ^ self.masks[concat_ranges(starts[chunk], sizes[chunk])]
                )
                in_pass = (
                    slice(None)
                    if num_passes == 1
                    else (flipped * _MULTIPLIER >> np.uint64(32)) % num_passes
                    == pass_index
                )
                sources.append(repeated[in_pass])
                variants.append(flipped[in_pass])
            yield self._collisions(np.concatenate(sources), np.concatenate(variants))

    def _collisions(self, sources: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Link fingerprints that share a variant to the one nearest that variant, preserving all-pairs connectivity."""
        order = np.argsort(variants)
        is_duplicate = np.diff(variants[order]) == 0
        colliding = order[
            np.flatnonzero(
                np.append(is_duplicate, False) | np.append(False, is_duplicate)
            )
        ]
        sources = sources[colliding]
        variants = variants[colliding]
        sources = sources[
            np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
        ]
        hubs = sources[variants.searchsorted(variants)]
        verified = (hubs != sources) & (np.bitwise_count(hubs ^ sources) <= self.radius)
        return np.stack([hubs[verified], sources[verified]]).view(np.int64)


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``low``-``high`` edges with the same connected components as all ``fingerprint`` pairs within ``radius``.

    The input must be deduplicated and is scanned twice. Each task reduces its verified pairs to one edge
    per fingerprint, so the edge count of a dense group is linear in its size rather than quadratic.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS} bits, not {radius}."
        )
    ball = Ball.of(radius, fingerprints.count())
    min_batch_rows = max(VARIANTS_AT_ONCE * len(ball.moves) // len(ball.masks), 1)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.empty((2, 0), np.int64)
        for cells, batch_fingerprints in _rebatch_by_cell(batches, min_batch_rows):
            for new_edges in ball.links(cells, batch_fingerprints):
                edges = _to_star_edges(np.concatenate([edges, new_edges], axis=1))
                if edges.shape[1] >= _LINK_BATCH_SIZE:
                    yield pa.record_batch({"low": edges[0], "high": edges[1]})
                    edges = edges[:, :0]
        yield pa.record_batch({"low": edges[0], "high": edges[1]})

    fold_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})"
        for shift in range(0, BITS, ball.cell_bits)
    )
    moves_sql = ", ".join(f"{move}L" for move in ball.moves.tolist())
    return (
        fingerprints.selectExpr(
            "fingerprint", f"({fold_sql}) & {(1 << ball.cell_bits) - 1} AS home"
        )
        .select(
            "fingerprint", "home", explode(expr(f"array({moves_sql})")).alias("move")
        )
        .selectExpr("home ^ move AS cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "low LONG, high LONG")
    )


def _fold_bits(values: np.ndarray, bits: int) -> np.ndarray:
    folded = np.bitwise_xor.reduce(
        [values >> np.uint64(shift) for shift in range(0, BITS, bits)]
    )
    return folded & np.uint64((1 << bits) - 1)


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], min_batch_rows: int
) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell is split across batches."""
    buffer = np.empty((2, 0), np.uint64)
    for batch in batches:
        new_rows = np.stack(
            [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]
        ).view(np.uint64)
        buffer = np.concatenate([buffer, new_rows], axis=1)
        last_cell_start = buffer[0].searchsorted(buffer[0, -1])
        if last_cell_start >= min_batch_rows:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    yield buffer


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    """Reduce a graph to one edge between each non-root node and its root, the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
