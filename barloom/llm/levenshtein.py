"""Find the nearest lexicon term to a word by intersecting its Levenshtein automaton with a trie.

A word's automaton has one state per combination of letters consumed and edits used (Schulz and Mihov,
2002). The intersection pairs each state with a trie node. The set of active pairs, or *frontier*, depends
only on the prefix consumed, so it is computed once, assigned an id, and reused for all words with that
prefix. Matching a batch of words then takes one transition table lookup per letter, stopping early once
no further input can change the frontier.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.texts import to_bytes_and_offsets, lengths_to_offsets

# A term with this suffix is a stem. It matches any longer word that starts with the stem or with a
# misspelling of it.
WILDCARD = "*"
NO_TERM = -1

_START, _UNKNOWN = 0, -1
# Shared id for all letters that appear in no term.
_OTHER = 0


class _AutomatonState(NamedTuple):
    """A trie node and edit count. ``owed`` is the letter required next to complete a transposition."""

    node: int
    edits: int
    owed: int | None = None


class LexiconTrie:
    """Trie of lexicon terms. Each term allows one edit per ``letters_per_edit`` letters, up to ``max_edits``.

    Within that cap, every term allows at least ``min_edits``. An edit is an insertion, deletion, substitution or
    adjacent transposition. ``budgets`` holds the maximum edits allowed by any term in each node's subtree.
    """

    def __init__(
        self,
        terms: Sequence[str],
        max_edits: int = 1,
        letters_per_edit: int = 5,
        min_edits: int = 0,
    ) -> None:
        self.letters = {
            letter: index
            for index, letter in enumerate(sorted(set("".join(terms))), _OTHER + 1)
        }
        self.children: list[dict[int, int]] = [{}]
        self.budgets = [max_edits]
        self.endings: dict[int, tuple[int, int]] = {}
        self.stems: dict[int, int] = {}
        for index, term in enumerate(terms):
            edit_budget = min(
                max(len(term.removesuffix(WILDCARD)) // letters_per_edit, min_edits),
                max_edits,
            )
            if term.endswith(WILDCARD):
                wildcard_node = self._new_node()
                self.stems[self._insert(term[:-1], edit_budget)] = self.stems[
                    wildcard_node
                ] = wildcard_node
                self.endings[wildcard_node], self.budgets[wildcard_node] = (
                    index,
                    edit_budget,
                ), edit_budget
            else:
                self.endings.setdefault(
                    self._insert(term, edit_budget), (index, edit_budget)
                )

    def _insert(self, term: str, edit_budget: int) -> int:
        node = 0
        for letter in map(self.letters.get, term):
            if letter not in self.children[node]:
                self.children[node][letter] = self._new_node()
            node = self.children[node][letter]
            self.budgets[node] = max(self.budgets[node], edit_budget)
        return node

    def _new_node(self) -> int:
        self.children.append({})
        self.budgets.append(0)
        return len(self.children) - 1


class FuzzyMatcher:
    """Lazily built intersection of the automaton and the trie. Its size is bounded by the lexicon."""

    def __init__(self, trie: LexiconTrie) -> None:
        self._trie = trie
        self._letter_of = np.zeros(max(map(ord, trie.letters), default=0) + 2, np.int64)
        self._letter_of[list(map(ord, trie.letters))] = list(trie.letters.values())
        self._numbers: dict[frozenset[_AutomatonState], int] = {}
        self._frontiers: list[frozenset[_AutomatonState]] = []
        self._nearest: list[tuple[int, int]] = []
        self._next = np.full((2, len(trie.letters) + 1), _UNKNOWN, np.int32)
        self._is_final = np.zeros(2, bool)
        self._number([_AutomatonState(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each word, the index of the nearest term within budget (or ``NO_TERM``) and the edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            to_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letters = self._letter_of.take(code_points, mode="clip")
        starts = lengths_to_offsets(lengths)
        frontiers = np.full(len(words), _START)
        active = np.flatnonzero(lengths)
        position = 0
        while len(active):
            frontiers[active] = self._advance(
                frontiers[active], letters[starts[active] + position]
            )
            position += 1
            active = active[
                ~self._is_final[frontiers[active]] & (lengths[active] > position)
            ]
        edits, term_ids = np.array(self._nearest)[frontiers].T
        return term_ids, edits

    def _advance(self, frontiers: np.ndarray, letters: np.ndarray) -> np.ndarray:
        alphabet_size = self._next.shape[1]
        transitions = frontiers * alphabet_size + letters
        for transition in np.unique(
            transitions[self._next.take(transitions) == _UNKNOWN]
        ).tolist():
            frontier, letter = divmod(transition, alphabet_size)
            next_frontier = self._number(
                [
                    successor
                    for state in self._frontiers[frontier]
                    for successor in self._read(state, letter)
                ]
            )
            self._next[frontier, letter] = next_frontier
        return self._next.take(transitions)

    def _read(self, state: _AutomatonState, letter: int) -> Iterator[_AutomatonState]:
        """Yield the successors of ``state`` after consuming ``letter``."""
        (node, edits, pending_letter), children = state, self._trie.children
        if pending_letter is not None:
            yield from [_AutomatonState(node, edits)] * (letter == pending_letter)
            return
        if node in self._trie.stems:
            yield _AutomatonState(self._trie.stems[node], edits)
        if letter in children[node]:
            yield _AutomatonState(children[node][letter], edits)
        if edits < self._trie.budgets[node]:
            yield _AutomatonState(node, edits + 1)
            for expected, child in children[node].items():
                yield _AutomatonState(child, edits + 1)
                if letter in children[child]:
                    yield _AutomatonState(children[child][letter], edits + 1, expected)

    def _number(self, states: list[_AutomatonState]) -> int:
        """Get or create the frontier id for the epsilon closure of ``states``, reached by skipping letters of a term."""
        trie, best_edits = self._trie, {}
        while states:
            node, edits, pending_letter = states.pop()
            if edits <= trie.budgets[node] and edits < best_edits.get(
                (node, pending_letter), edits + 1
            ):
                best_edits[node, pending_letter] = edits
                if pending_letter is None and edits < trie.budgets[node]:
                    states += [
                        _AutomatonState(child, edits + 1)
                        for child in trie.children[node].values()
                    ]
        frontier = frozenset(
            _AutomatonState(node, edits, pending_letter)
            for (node, pending_letter), edits in best_edits.items()
        )
        if frontier not in self._numbers:
            self._numbers[frontier] = len(self._frontiers)
            self._frontiers.append(frontier)
            self._nearest.append(min(self._matches(frontier), default=(0, NO_TERM)))
            if len(self._frontiers) > len(self._next):
                self._next = np.concatenate(
                    [self._next, np.full_like(self._next, _UNKNOWN)]
                )
                self._is_final = np.resize(self._is_final, len(self._next))
            # A stem's wildcard state is absorbing: it transitions to itself on every letter.
            self._is_final[self._numbers[frontier]] = all(
                trie.stems.get(node) == node for node, _, _ in frontier
            )
        return self._numbers[frontier]

    def _matches(
        self, frontier: frozenset[_AutomatonState]
    ) -> Iterator[tuple[int, int]]:
        for node, edits, pending_letter in frontier:
            term_id, edit_budget = self._trie.endings.get(node, (NO_TERM, -1))
            if pending_letter is None and edits <= edit_budget:
                yield edits, term_id
