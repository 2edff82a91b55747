"""Multi-pattern matching for byte strings (Wu and Manber, 1994).

A window as long as the shortest pattern slides over the text. Its suffix block is looked up in a shift table
to find how far it can advance without missing a match. When the shift is zero, the hashes of its suffix and
prefix blocks select a bucket of candidate patterns, which are verified against the text byte by byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched

import numpy as np

from barloom.llm.texts import slice_by_size, lengths_to_offsets, concat_ranges

# Minimum pattern length of each group. Groups are searched separately so a short pattern cannot limit every shift.
GROUP_LENGTHS = (1, 8, 24)

_MAX_WINDOW = 255
_MAX_BLOCK = 8
# The text is split into lanes of this many bytes, whose windows all advance in one vectorised step.
_LANE_BYTES = 256
_COMPARISON_BATCH_SIZE = 1 << 20
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _HashParams:
    """The window length, block length and number of hash bits for one pattern group."""

    window: int
    block: int
    bits: int

    def of_block(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        blocks = words[starts] & np.uint64((1 << 8 * self.block) - 1)
        return (blocks * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)).astype(np.int64)

    def of_suffix(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.of_block(words, starts + self.window - self.block)

    def bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.of_suffix(words, starts) << self.bits | self.of_block(words, starts)


@dataclass(frozen=True)
class ShiftTables:
    """The shift and hash tables for one pattern group. ``members`` holds its pattern IDs, sorted by ``buckets``."""

    hashing: _HashParams
    shifts: np.ndarray
    buckets: np.ndarray
    members: np.ndarray

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> "ShiftTables":
        """Build the tables for ``pattern_ids``, which index into ``starts`` and ``lengths``."""
        starts = starts[pattern_ids]
        window = min(int(lengths[pattern_ids].min()), _MAX_WINDOW)
        block = min(window // 2 + 1, _MAX_BLOCK)
        hashing = _HashParams(
            window,
            block,
            bits=min(max((len(pattern_ids) * window).bit_length(), 16), 24),
        )
        shifts = np.full(1 << hashing.bits, window - block + 1, np.uint8)
        for distance in range(window - block, -1, -1):
            shifts[hashing.of_suffix(words, starts - distance)] = distance
        buckets = hashing.bucket(words, starts)
        order = np.argsort(buckets)
        return cls(hashing, shifts, buckets[order], pattern_ids[order].astype(np.int32))

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate match positions, where the shift is zero."""
        end = len(words) - self.hashing.window + 1
        positions = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, end)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[self.hashing.of_suffix(words, positions)]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate positions and the IDs of the patterns to verify at them."""
        positions = self.stops(words)
        buckets = self.hashing.bucket(words, positions)
        bucket_starts = self.buckets.searchsorted(buckets)
        bucket_exists = self.buckets.take(bucket_starts, mode="clip") == buckets
        positions = positions[bucket_exists]
        buckets = buckets[bucket_exists]
        bucket_starts = bucket_starts[bucket_exists]
        sizes = self.buckets.searchsorted(buckets, "right") - bucket_starts
        for batch in slice_by_size(sizes, _COMPARISON_BATCH_SIZE):
            yield np.repeat(positions[batch], sizes[batch]), self.members[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]


@dataclass(frozen=True)
class PatternSet:
    """Patterns stored as non-empty slices of ``data``, with their search tables. Overlapping slices share bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: list[ShiftTables]

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "PatternSet":
        """Build the search tables. ``data`` must be smaller than 2 GiB."""
        words = _sliding_uint64_words(data)
        groups = np.searchsorted(GROUP_LENGTHS, lengths, "right")
        ids_by_group = (np.flatnonzero(groups == group) for group in np.unique(groups))
        tables = [
            ShiftTables.of(words, starts, lengths, pattern_ids)
            for pattern_ids in ids_by_group
        ]
        return cls(data, starts.astype(np.int32), lengths.astype(np.int32), tables)

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> "PatternSet":
        """Restore a pattern set from the output of :meth:`arrays`, without copying data or rebuilding tables."""
        data, starts, lengths, *rest = arrays
        groups = [
            ShiftTables(_HashParams(*hashing.tolist()), *tables)
            for hashing, *tables in batched(rest, 4)
        ]
        return cls(data, starts, lengths, groups)

    def arrays(self) -> Iterator[np.ndarray]:
        """Yield the patterns and their tables as flat arrays for serialisation."""
        yield from (self.data, self.starts, self.lengths)
        for group in self.groups:
            yield from (
                np.array(astuple(group.hashing)),
                group.shifts,
                group.buckets,
                group.members,
            )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern ID of every match in ``text``, including overlapping matches."""
        words = _sliding_uint64_words(text)
        lengths = self.lengths
        matches = [np.empty((2, 0), np.int64)]
        for tables in self.groups:
            for positions, pattern_ids in tables.candidates(words):
                candidates = np.stack([positions, pattern_ids])[
                    :, positions + lengths[pattern_ids] <= len(text)
                ]
                for batch in slice_by_size(
                    lengths[candidates[1]], _COMPARISON_BATCH_SIZE
                ):
                    matches.append(
                        candidates[:, batch][
                            :, self._occur(text, *candidates[:, batch])
                        ]
                    )
        return tuple(np.concatenate(matches, axis=1))

    def _occur(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[pattern_ids]
        lengths = self.lengths[pattern_ids]
        bytes_equal = (
            text[concat_ranges(positions, lengths)]
            == self.data[concat_ranges(starts, lengths)]
        )
        return np.logical_and.reduceat(bytes_equal, lengths_to_offsets(lengths)[:-1])


def _sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end of ``data``."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
