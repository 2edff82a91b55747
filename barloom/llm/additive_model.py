"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of table lookups: one table per feature, indexed by quantile bin, and one per
selected feature pair. The tables are fitted by cyclic boosting of shallow trees with a low learning rate,
which spreads the effect across correlated features. Each table can be inspected or plotted independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# A rectangular region of a lookup table, with one slice per axis.
Box = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for main effects, pairwise interactions and boosting."""

    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    pair_bins: int = 16
    cycles: int = 60
    learning_rate: float = 0.03
    # L2 regularisation added to each leaf's Hessian sum, which shrinks leaves with few rows.
    penalty: float = 1.0

    def tree(self, histograms: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit the next tree for a term and return the per-cell updates and the gain."""
        if histograms.ndim == 2:
            return grow_tree(histograms, self.leaves, self.penalty)
        return grow_pair_tree(histograms, self.penalty)


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two ``features``. ``cuts`` holds the exclusive upper bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with an all-zero lookup table."""
        bin_edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            edges.searchsorted(feature_matrix[:, feature], "right")
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histograms(
        self, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Sum the log loss residuals and Hessians per cell."""
        probs = logistic(log_odds)
        sums = [
            np.bincount(cell_indices, weights, self.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(feature_matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(feature_matrix)]
        return logistic(log_odds)


def fit_additive_model(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the main effects, then the interactions whose first tree has the highest gain on the residuals.

    If either class is absent, return an intercept-only model with the smoothed log odds.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(feature_matrix.shape[1])

    main_edges = [_quantile_cuts(feature, config.bins) for feature in feature_matrix.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_effects, feature_matrix, labels, log_odds, config)

    def compute_gain(term: Term) -> float:
        return config.tree(
            term.histograms(term.cells(feature_matrix), labels, log_odds)
        )[1]

    interaction_edges = [
        _quantile_cuts(feature, config.pair_bins) for feature in feature_matrix.T
    ]
    candidates = (
        Term.blank(pair, interaction_edges) for pair in combinations(features, 2)
    )
    interactions = sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]
    _boost(interactions, feature_matrix, labels, log_odds, config)
    return AdditiveModel(intercept, main_effects + interactions)


def grow_tree(
    histograms: np.ndarray, leaves: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Greedily split a feature's bins into at most ``leaves`` ranges. Return the per-bin updates and the gain."""
    prefix_sums = np.pad(histograms.cumsum(axis=1), [(0, 0), (1, 0)])
    bin_indices, splits, total_gain = (
        np.arange(histograms.shape[1]),
        np.array([0, histograms.shape[1]]),
        0.0,
    )
    while len(splits) <= leaves:
        next_split = splits.searchsorted(bin_indices, "right")
        start = prefix_sums[:, splits[next_split - 1]]
        middle = prefix_sums[:, bin_indices]
        end = prefix_sums[:, splits[next_split]]
        gains = (
            _leaf_gain(middle - start, penalty)
            + _leaf_gain(end - middle, penalty)
            - _leaf_gain(end - start, penalty)
        )
        if gains.max() <= 0:
            break
        splits, total_gain = (
            np.sort(np.append(splits, gains.argmax())),
            total_gain + gains.max(),
        )
    return (
        _newton_steps(
            histograms, [(slice(*bounds),) for bounds in pairwise(splits)], penalty
        ),
        total_gain,
    )


def grow_pair_tree(histograms: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Split on one feature, then split each child on the other. Return the per-cell updates and the gain.

    The three splits are chosen jointly, because in a pure interaction the root split alone has no gain.
    """

    def split_rows_first(sums: np.ndarray) -> tuple[np.ndarray, float]:
        prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
        upper_gains, lower_gains = (
            _leaf_gain(left_sums, penalty)
            + _leaf_gain(left_sums[:, :, -1:] - left_sums, penalty)
            for left_sums in (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
        )
        best_row = int((upper_gains.max(axis=1) + lower_gains.max(axis=1)).argmax())
        child_splits = (
            (slice(best_row + 1), upper_gains[best_row].argmax() + 1),
            (slice(best_row + 1, None), lower_gains[best_row].argmax() + 1),
        )
        leaf_regions = [
            (rows, columns)
            for rows, split in child_splits
            for columns in (slice(split), slice(split, None))
        ]
        gain = (
            upper_gains[best_row].max()
            + lower_gains[best_row].max()
            - _leaf_gain(prefix_sums[:, -1, -1], penalty)
        )
        return _newton_steps(sums, leaf_regions, penalty), gain

    (updates, gain), (transposed_updates, transposed_gain) = split_rows_first(
        histograms
    ), split_rows_first(histograms.swapaxes(1, 2))
    return (
        (updates, gain)
        if gain >= transposed_gain
        else (transposed_updates.T, transposed_gain)
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boost(
    terms: Sequence[Term],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cell_indices_by_term = [term.cells(feature_matrix) for term in terms]
    for _ in range(config.cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            updates = (
                config.learning_rate
                * config.tree(term.histograms(cell_indices, labels, log_odds))[0]
            )
            term.table[...] += updates
            log_odds += updates.ravel()[cell_indices]


def _leaf_gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Return twice the loss reduction for a leaf with the given residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + penalty)


def _newton_steps(
    histograms: np.ndarray, leaf_regions: Sequence[Box], penalty: float
) -> np.ndarray:
    residuals, hessians = histograms
    updates = np.zeros(residuals.shape)
    for region in leaf_regions:
        updates[region] = residuals[region].sum() / (hessians[region].sum() + penalty)
    return updates


def _quantile_cuts(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges halfway between each quantile and the next distinct value."""
    unique_values = np.unique(values)
    lower_indices = np.unique(
        unique_values.searchsorted(
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
        )
    )
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2
