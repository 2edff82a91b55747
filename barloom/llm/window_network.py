"""A small neural network that predicts a token from its left and right context.

An *input ID* identifies a token, the padding between texts, or a hash bucket of the words that share a token.
A bucket's embedding is its token's embedding plus a learned residual, so words with the same prediction target
can still differ as context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical softmax
over superclasses, classes and tokens. Superclass or class ``n`` has the children in ``[n**2, (n + 1)**2)``,
so with tokens in descending order of frequency, most predictions need only a few dozen logits.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.texts import concat_ranges

_SCORING_BATCH_SIZE = 1 << 15
# Sized so that a block's inputs fit in one CPU core's cache.
_BLOCK_ROWS = 1 << 10


@dataclass(frozen=True)
class Architecture:
    """The context size on each side (``reach``), the embedding dimension and the hidden layer size."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32


class Gradient(NamedTuple):
    """Gradients of the ``shared`` weights and of the residuals (``nuances``) of the ``buckets`` in a batch."""

    shared: np.ndarray
    buckets: np.ndarray
    nuances: np.ndarray


class Layers(NamedTuple):
    """Per-layer views of a flat weight or gradient array.

    ``mixing`` and ``shifts`` are the hidden layer's weights and biases. ``outputs`` and ``biases`` have one entry
    per softmax level: superclass, class and token. ``nuances`` are the buckets' residual embeddings.
    """

    embeddings: np.ndarray
    mixing: np.ndarray
    shifts: np.ndarray
    outputs: list[np.ndarray]
    biases: list[np.ndarray]
    nuances: np.ndarray


class _WindowBatch(NamedTuple):
    """Concatenated context windows for a batch of positions. Consecutive windows share their overlapping inputs.

    ``symbols`` holds the sorted unique input IDs, ``embeddings`` their vectors, and ``slots`` each input's index
    into both. ``starts`` holds the offset of each target position's window.
    """

    symbols: np.ndarray
    embeddings: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    reach: int

    @property
    def windows(self) -> int:
        return len(self.slots) - 2 * self.reach

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's row slice and its concatenated left and right context embeddings."""
        embedding_dim = self.embeddings.shape[1]
        embedded = np.empty(
            (_BLOCK_ROWS + 2 * self.reach, embedding_dim), self.embeddings.dtype
        )
        contexts = sliding_window_view(embedded.ravel(), self.reach * embedding_dim)[
            ::embedding_dim
        ]
        for start in range(0, self.windows, _BLOCK_ROWS):
            slots = self.slots[start : start + len(embedded)]
            count = min(_BLOCK_ROWS, self.windows - start)
            self.embeddings.take(slots, axis=0, out=embedded[: len(slots)], mode="clip")
            yield slice(start, start + count), np.hstack(
                [contexts[:count], contexts[self.reach + 1 :][:count]]
            )


@dataclass(frozen=True)
class WindowNetwork:
    """A context-window network with a vocabulary of size ``tokens``.

    Input IDs below ``tokens`` are tokens, ``tokens`` itself is the padding ID, and higher IDs are hash buckets.
    ``token_of`` maps each input ID to its token ID.
    """

    tokens: int
    architecture: Architecture
    weights: np.ndarray
    token_of: np.ndarray

    @classmethod
    def initial(
        cls,
        counts: np.ndarray,
        architecture: Architecture,
        seed: int,
        bucket_tokens: Iterable[int] = (),
    ) -> "WindowNetwork":
        """Initialise a network to approximate the unigram distribution of ``counts``, which must be positive."""
        token_of = np.array([*range(len(counts) + 1), *bucket_tokens], np.int64)
        num_weights = sum(map(math.prod, _layer_shapes(len(counts), architecture)))
        num_weights += (len(token_of) - len(counts) - 1) * architecture.embedding
        network = cls(
            len(counts), architecture, np.zeros(num_weights, np.float32), token_of
        )
        embeddings, hidden_weights, _, outputs, biases, residuals = network.layers(
            network.weights
        )
        rng = np.random.default_rng(seed)
        layer_stds = [
            (embeddings, 0.1),
            (hidden_weights, len(hidden_weights) ** -0.5),
            (residuals, 0.01),
            *((out, 0.1) for out in outputs),
        ]
        for layer, std in layer_stds:
            layer[:] = rng.normal(0, std, layer.shape)
        for bias in reversed(biases):
            bias[:], counts = np.log(counts), np.bincount(
                _parent_indices(np.arange(len(counts))), counts
            )
        return network

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat array into per-layer views. ``nuances`` is empty for a gradient's ``shared`` array."""
        shapes = _layer_shapes(self.tokens, self.architecture)
        *parts, residuals = np.split(flat, list(accumulate(map(math.prod, shapes))))
        views = [part.reshape(shape) for part, shape in zip(parts, shapes)]
        return Layers(
            *views[:3],
            views[3:6],
            views[6:],
            residuals.reshape(-1, self.architecture.embedding)
        )

    def pad(
        self, input_ids: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert padding around each text. Return the padded sequence and the inputs' positions in it."""
        radius = self.architecture.reach
        positions = np.arange(len(input_ids), dtype=text_indices.dtype) + radius * (
            text_indices + 1
        )
        sequence = np.full(
            positions.max(initial=0) + radius + 1,
            self.tokens,
            np.min_scalar_type(len(self.token_of)),
        )
        sequence[positions] = input_ids
        return sequence, positions

    def log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given only its surrounding context."""
        layers = self.layers(self.weights)
        result = np.zeros(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch_positions = positions[start : start + _SCORING_BATCH_SIZE]
            batch, (order, targets) = self._read(
                sequence, batch_positions
            ), self._by_class(sequence, batch_positions)
            windows = batch.starts.take(order)
            log_probs = np.zeros(len(batch_positions), self.weights.dtype)
            for level, rows, children, target_indices, hidden in self._face(
                targets, self._activate(batch), windows
            ):
                logits = _logits(
                    layers.outputs[level][children],
                    layers.biases[level][children],
                    hidden,
                )
                target_logits = logits.take(target_indices)
                log_probs[rows] += target_logits - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
            result[start + order] = log_probs
        return result

    def gradient(self, sequence: np.ndarray, positions: np.ndarray) -> Gradient:
        """Compute the gradient of the summed negative :meth:`log_probabilities`. Consecutive positions are cheapest."""
        layers = self.layers(self.weights)
        grad_shared = np.zeros(
            len(self.weights) - layers.nuances.size, self.weights.dtype
        )
        batch, (order, targets) = self._read(sequence, positions), self._by_class(
            sequence, positions
        )
        grads = self.layers(grad_shared)
        activations = self._activate(batch)
        windows = batch.starts.take(order)

        # The extra row stays 0 and is used for windows that are not centred on a target position.
        grad_hidden = np.zeros(
            (len(positions) + 1, len(grads.shifts)), grad_shared.dtype
        )
        for level, rows, children, target_indices, hidden in self._face(
            targets, activations, windows
        ):
            output_weights = layers.outputs[level][children]
            grad_logits = _logits(
                output_weights, layers.biases[level][children], hidden
            )
            np.exp(grad_logits, out=grad_logits)
            grad_logits *= 1 / grad_logits.sum(axis=0)
            grad_logits.ravel()[target_indices] -= 1
            grads.outputs[level][children] += grad_logits @ hidden
            grads.biases[level][children] += grad_logits.sum(axis=1)
            grad_hidden[rows] += grad_logits.T @ output_weights

        window_to_row = np.full(batch.windows, len(positions))
        window_to_row[windows] = np.arange(len(positions))
        grad_embedded = np.zeros(
            (len(batch.slots), self.architecture.embedding), grad_shared.dtype
        )
        offsets = np.delete(np.arange(2 * batch.reach + 1), batch.reach)
        transposed_weights = [
            part.T.copy() for part in np.split(layers.mixing, len(offsets))
        ]
        for rows, inputs in batch.blocks():
            deltas = grad_hidden.take(window_to_row[rows], axis=0)
            deltas *= 1 - np.square(activations[rows])
            grads.mixing[:] += inputs.T @ deltas
            grads.shifts[:] += np.ones(len(deltas), deltas.dtype) @ deltas
            for offset, part in zip(offsets, transposed_weights):
                grad_embedded[offset:][rows] += deltas @ part

        grad_by_id = _sum_rows_by_group(grad_embedded, batch.slots, len(batch.symbols))
        first_bucket = batch.symbols.searchsorted(self.tokens + 1)
        grads.embeddings[:] = _sum_rows_by_group(
            grad_by_id[first_bucket:],
            self.token_of[batch.symbols[first_bucket:]],
            self.tokens + 1,
        )
        grads.embeddings[batch.symbols[:first_bucket]] += grad_by_id[:first_bucket]
        return Gradient(
            grad_shared,
            batch.symbols[first_bucket:] - (self.tokens + 1),
            grad_by_id[first_bucket:],
        )

    def trained(
        self, sequence: np.ndarray, batches: Iterable[np.ndarray], learning_rate: float
    ) -> "WindowNetwork":
        """Return a copy trained with one AdaGrad step per batch of masked positions. Bucket updates are sparse."""

        def adagrad_step(grad: np.ndarray, accumulator: np.ndarray) -> np.ndarray:
            accumulator += grad * grad
            return learning_rate * grad / np.sqrt(accumulator)

        network = replace(self, weights=self.weights.copy())
        accumulator = np.ones_like(self.weights)
        residuals = self.layers(network.weights).nuances
        residual_accumulator = self.layers(accumulator).nuances
        for positions in batches:
            grad_shared, buckets, grad_residuals = network.gradient(sequence, positions)
            network.weights[: len(grad_shared)] -= adagrad_step(
                grad_shared, accumulator[: len(grad_shared)]
            )
            batch_accumulator = residual_accumulator.take(buckets, axis=0)
            residuals[buckets] = residuals.take(buckets, axis=0) - adagrad_step(
                grad_residuals, batch_accumulator
            )
            residual_accumulator[buckets] = batch_accumulator
        return network

    def _read(self, sequence: np.ndarray, positions: np.ndarray) -> _WindowBatch:
        layers = self.layers(self.weights)
        radius = self.architecture.reach
        is_run_start = np.diff(positions, prepend=positions[0]) != 1
        run_starts = np.flatnonzero(is_run_start)
        window_starts = np.arange(len(positions)) + 2 * radius * (
            is_run_start.cumsum() - 1
        )
        input_ids = sequence.take(
            concat_ranges(
                positions[run_starts] - radius,
                np.diff(run_starts, append=len(positions)) + 2 * radius,
            )
        )
        id_to_slot = np.bincount(input_ids, minlength=len(self.token_of))
        unique_ids = np.flatnonzero(id_to_slot)
        id_to_slot[unique_ids] = np.arange(len(unique_ids))
        embeddings = layers.embeddings.take(self.token_of[unique_ids], axis=0)
        first_bucket = unique_ids.searchsorted(self.tokens + 1)
        embeddings[first_bucket:] += layers.nuances.take(
            unique_ids[first_bucket:] - (self.tokens + 1), axis=0
        )
        return _WindowBatch(
            unique_ids, embeddings, id_to_slot.take(input_ids), window_starts, radius
        )

    def _activate(self, batch: _WindowBatch) -> np.ndarray:
        """Compute the hidden activations for every window."""
        _, hidden_weights, hidden_biases, *_ = self.layers(self.weights)
        activations = np.empty((batch.windows, len(hidden_biases)), self.weights.dtype)
        hidden_biases = np.tile(hidden_biases, (_BLOCK_ROWS, 1))
        for rows, inputs in batch.blocks():
            np.tanh(
                inputs @ hidden_weights + hidden_biases[: len(inputs)],
                out=activations[rows],
            )
        return activations

    def _by_class(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the positions by class, and the target tokens in that order."""
        targets = self.token_of.take(sequence.take(positions))
        order = np.argsort(_parent_indices(targets), kind="stable")
        return order, targets.take(order)

    def _face(
        self, targets: np.ndarray, activations: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each softmax node from :meth:`_choices` with its rows' activations, gathered one block at a time."""
        for block, nodes in groupby(
            self._choices(targets), lambda node: node[1].start // _BLOCK_ROWS
        ):
            block_start = block * _BLOCK_ROWS
            hidden = activations.take(
                windows[block_start : block_start + _BLOCK_ROWS], axis=0
            )
            for level, rows, children, target_indices in nodes:
                yield level, rows, children, target_indices, hidden[
                    rows.start - block_start : rows.stop - block_start
                ]

    def _choices(
        self, targets: np.ndarray
    ) -> list[tuple[int, slice, slice, np.ndarray]]:
        """List the softmax nodes for class-sorted targets as (level, rows, children, flat target logit indices)."""
        classes = _parent_indices(targets)
        sizes = _level_sizes(self.tokens)
        columns = np.arange(len(targets))
        path = [
            np.zeros_like(columns),
            _parent_indices(classes).astype(np.intp),
            classes.astype(np.intp),
            targets,
        ]
        nodes = []
        for level, (parents, labels) in enumerate(pairwise(path)):
            group_offsets = parents.searchsorted(
                np.arange(math.isqrt(sizes[level]) + 2)
            )
            boundaries = np.union1d(group_offsets, columns[::_BLOCK_ROWS])
            widths = np.diff(boundaries)
            target_indices = (
                (labels - parents * parents) * widths.repeat(widths)
                + columns
                - boundaries[:-1].repeat(widths)
            )
            for parent, (start, stop) in zip(
                parents[boundaries[:-1]].tolist(), pairwise(boundaries.tolist())
            ):
                # Below the root, parent 0 has a single child, so its softmax can be skipped.
                if parent or not level:
                    children = (
                        slice(parent**2, (parent + 1) ** 2) if level else slice(None)
                    )
                    nodes.append(
                        (
                            level,
                            slice(start, stop),
                            children,
                            target_indices[start:stop],
                        )
                    )
        return sorted(nodes, key=lambda node: node[1].start)


def _layer_shapes(vocab_size: int, architecture: Architecture) -> list[tuple[int, ...]]:
    """Return the shapes of all layers except the residual embeddings."""
    input_dim = 2 * architecture.reach * architecture.embedding
    level_sizes = _level_sizes(vocab_size)
    output_shapes = [(size, architecture.hidden) for size in level_sizes]
    return [
        (vocab_size + 1, architecture.embedding),
        (input_dim, architecture.hidden),
        (architecture.hidden,),
        *output_shapes,
        *zip(level_sizes),
    ]


def _level_sizes(vocab_size: int) -> tuple[int, int, int]:
    """Return the numbers of superclasses, classes and tokens."""
    num_classes = math.isqrt(vocab_size - 1) + 1
    return math.isqrt(num_classes - 1) + 1, num_classes, vocab_size


def _parent_indices(children: np.ndarray) -> np.ndarray:
    """Map tokens to their classes, or classes to their superclasses."""
    return np.sqrt(children).astype(np.int16)


def _sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum rows by group. ``np.add.at`` works per element, so column pairs are viewed as complex numbers for speed."""
    paired = (
        values.view(np.result_type(values, 1j)) if values.shape[1] % 2 == 0 else values
    )
    totals = np.zeros((num_groups, paired.shape[1]), paired.dtype)
    flat_indices = np.arange(totals.size).reshape(totals.shape).take(groups, axis=0)
    np.add.at(totals.ravel(), flat_indices.ravel(), paired.ravel())
    return totals.view(values.dtype)


def _logits(
    output_weights: np.ndarray, biases: np.ndarray, hidden: np.ndarray
) -> np.ndarray:
    """Compute one column of logits per row of ``hidden``, subtracting its maximum for numerical stability."""
    logits = output_weights @ hidden.T
    logits += biases[:, None]
    logits -= logits.max(axis=0)
    return logits
