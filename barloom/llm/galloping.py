"""Align two segmentations of the same bytes using galloping intersection (Bentley and Yao, 1976).

Each segmentation is a sorted list of segment end offsets. Every offset in the shorter list is located in the
longer one by exponential then binary search, starting from the rank of an earlier offset. Shared offsets
split both lists into aligned groups, and two consecutive ranks bound the segments that a segment overlaps.
"""

from typing import NamedTuple

import numpy as np

from barloom.llm.texts import concat_ranges


class Overlaps(NamedTuple):
    """Indices into segmentations A and B of each group's last segments and of all overlapping segment pairs."""

    last_a: np.ndarray
    last_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def galloping_search(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Return the left insertion index in ``longer`` of each value in ``shorter``.

    Both arrays must be ascending, and the last value of ``longer`` must be at least that of ``shorter``.
    Starting each search from the previous value's rank would take one NumPy step per value, so searches are
    vectorised by level, with each level covering the midpoints between values already ranked.
    """
    ranks = np.zeros(len(shorter) + 1, np.int64)
    for level in reversed(range(len(shorter).bit_length())):
        stride = 1 << level
        targets = shorter[stride - 1 :: 2 * stride].copy()
        rank = ranks[:: 2 * stride][: len(targets)].copy()
        step = 1
        while (
            below_target := longer.take(rank + (step - 1), mode="clip") < targets
        ).any():
            rank += below_target * step
            step *= 2
        while step := step // 2:
            rank += (longer.take(rank + (step - 1), mode="clip") < targets) * step
        ranks[stride :: 2 * stride] = rank
    return ranks[1:]


def intersect(
    a_ends: np.ndarray, a_offsets: np.ndarray, b_ends: np.ndarray, b_offsets: np.ndarray
) -> Overlaps:
    """Align two segmentations of concatenated texts. The segments of text ``t`` start at index ``offsets[t]``.

    For each text, the side with fewer segments drives the search. Ties go to A.
    """
    ends = np.concatenate([a_ends, b_ends])
    b_offsets = b_offsets + len(a_ends)
    a_counts = np.diff(a_offsets)
    b_counts = np.diff(b_offsets)
    a_is_shorter = a_counts <= b_counts
    shorter = concat_ranges(
        np.where(a_is_shorter, a_offsets[:-1], b_offsets[:-1]),
        np.minimum(a_counts, b_counts),
    )
    longer = concat_ranges(
        np.where(a_is_shorter, b_offsets[:-1], a_offsets[:-1]),
        np.maximum(a_counts, b_counts),
    )
    shorter_ends = ends[shorter]
    longer_ends = ends[longer]
    ranks = galloping_search(shorter_ends, longer_ends)
    is_shared = longer_ends[ranks] == shorter_ends
    # A segment overlaps the other side's segments between the previous segment's end and its own end.
    starts = np.concatenate([[0], ranks + is_shared])[:-1]
    overlap_counts = ranks + 1 - starts

    def split_by_side(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(left, right), np.maximum(left, right) - len(a_ends)

    group_ends = np.flatnonzero(is_shared)
    groups = split_by_side(shorter[group_ends], longer[ranks[group_ends]])
    return Overlaps(
        *groups,
        *split_by_side(
            np.repeat(shorter, overlap_counts),
            longer[concat_ranges(starts, overlap_counts)],
        ),
    )
