"""Byte-pair merging with a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its byte, with the position in the low bits. Each internal
node stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves: those of the merged token, its left neighbour, and the removed right token. Each update is one
walk up the tree, so a piece of n bytes takes O(n log n) steps regardless of its content.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from barloom.llm.texts import lengths_to_offsets, concat_ranges

# Sentinel used as the rank of an unmergeable pair and to mark positions where no token starts.
NO_TOKEN = (1 << 31) - 1

_BITS = 32
_LOW_BITS = (1 << _BITS) - 1
# Approximate number of pieces needed to amortise NumPy's per-call overhead.
_MIN_LOCKSTEP_PIECES = 16


@dataclass(frozen=True)
class PairRanks:
    """Lookup table from a token pair to its merge rank, which is also the merged token's id.

    ``pairs`` is sorted and ends with an unmergeable sentinel pair that serves as the default for missing pairs.
    """

    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[bytes, int]) -> "PairRanks":
        """Build the table from every split of a ``vocabulary`` token into two other tokens."""
        merges = {_pack_pair(NO_TOKEN, NO_TOKEN): NO_TOKEN}
        for token, rank in vocabulary.items():
            for split in range(1, len(token)):
                if token[:split] in vocabulary and token[split:] in vocabulary:
                    merges[
                        _pack_pair(vocabulary[token[:split]], vocabulary[token[split:]])
                    ] = rank
        return cls(*np.array(sorted(merges.items()), np.int64).T.copy())

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge ranks of a batch of pairs."""
        return self.ranks[self._hashed.get_indexer(_pack_pair(left, right))]

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair."""
        key = _pack_pair(left, right)
        index = self.pairs.searchsorted(key)
        return self.ranks.item(index) if self.pairs.item(index) == key else NO_TOKEN

    @cached_property
    def _hashed(self) -> pd.Index:
        return pd.Index(self.pairs)


def merge_pieces(
    tokens: np.ndarray, lengths: np.ndarray, merges: PairRanks
) -> np.ndarray:
    """Merge single-byte ``tokens`` within each piece. Return the token starting at each byte, or ``NO_TOKEN``."""
    merged = tokens.astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Reserve at least one padding leaf as the neighbour of a piece's first and last tokens.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        pieces = np.flatnonzero(widths == width)
        positions = concat_ranges(starts[pieces], lengths[pieces])
        mask = np.arange(width) < lengths[pieces, None]
        padded = np.full(mask.shape, NO_TOKEN)
        padded[mask] = merged[positions]
        if len(pieces) >= _MIN_LOCKSTEP_PIECES:
            merged[positions] = merge_in_lockstep(padded, merges)[mask]
        else:
            merged[positions] = np.array(
                [merge_single_piece(piece, merges) for piece in padded.tolist()]
            )[mask]
    return merged


def merge_single_piece(piece: Sequence[int], merges: PairRanks) -> list[int]:
    """Merge one piece that is padded with ``NO_TOKEN`` to a power-of-two length."""
    tokens, width = list(piece), len(piece)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]

    def encode_leaf(pos: int) -> int:
        return merges.rank(tokens[pos], tokens[next_pos[pos]]) << _BITS | pos

    tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] >> _BITS != NO_TOKEN:
        pos = tree[1] & _LOW_BITS
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos] = tree[1] >> _BITS, NO_TOKEN
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        for changed_pos in (prev_pos[pos], pos, removed_pos):
            node = width + changed_pos
            minimum = encode_leaf(changed_pos)
            while node and tree[node] != minimum:
                tree[node] = minimum
                node, minimum = node >> 1, min(minimum, tree[node ^ 1])
    return tokens


def merge_in_lockstep(pieces: np.ndarray, merges: PairRanks) -> np.ndarray:
    """Vectorised :func:`merge_single_piece`: each row of ``pieces`` has its own tree and applies one merge per step."""
    num_pieces, width = pieces.shape
    tokens = pieces.flatten()
    positions = np.arange(pieces.size).reshape(pieces.shape)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()

    def encode_leaves(pos: np.ndarray) -> np.ndarray:
        return merges.look_up(tokens[pos], tokens[next_pos[pos]]) << _BITS | pos

    # Build the trees level by level, from the leaves up to one root per piece.
    levels = [encode_leaves(positions.ravel())]
    while len(levels[-1]) > num_pieces:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots, active = levels[-1], np.arange(num_pieces)
    while len(active := active[roots[active] >> _BITS != NO_TOKEN]):
        pos = roots[active] & _LOW_BITS
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos] = roots[active] >> _BITS, NO_TOKEN
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        nodes = np.column_stack([prev_pos[pos], pos, removed_pos]).ravel()
        levels[0][nodes] = encode_leaves(nodes)
        for child_level, parent_level in zip(levels, levels[1:]):
            minimum = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes = nodes >> 1
            parent_level[nodes] = minimum
    return tokens.reshape(num_pieces, width)


def _pack_pair[Tokens: (int, np.ndarray)](left: Tokens, right: Tokens) -> Tokens:
    return left << _BITS | right
