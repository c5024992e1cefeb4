"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

A row's log-odds are an intercept plus one lookup value per *term* (a feature or a feature pair).
Boosting visits the terms round-robin, adding a shallow tree to each term's lookup table (Lou et
al., "Accurate intelligible models with pairwise interactions", 2013).
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

Term = tuple[int, ...]
Shape = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic boosting.

    ``bins`` limits the bins per feature and ``pair_bins`` the bins per axis of an interaction.
    ``cycles`` is the number of boosting rounds, each of which fits one tree per term.
    """

    bins: int = 256
    pair_bins: int = 16
    pairs: int = 10
    cycles: int = 60
    learning_rate: float = 0.05
    leaf_penalty: float = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass
class AdditiveModel:
    """A model defined by per-feature bin ``edges`` and a log-odds lookup table for each term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def cells(self, bins: list[np.ndarray], term: Term, shape: Shape) -> np.ndarray:
        """Return each row's flat index into a term's table, which may be coarser than the bins."""
        indices = [
            bins[feature_idx] * size // (len(self.edges[feature_idx]) + 1)
            for feature_idx, size in zip(term, shape)
        ]
        return np.ravel_multi_index(indices, shape)

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(bins[0]), self.intercept)
        for term, table in self.tables.items():
            total += table.ravel()[self.cells(bins, term, table.shape)]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(self.binned(features)))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each placed midway between consecutive distinct values."""
    distinct = np.unique(values).astype(float)
    if len(distinct) <= max_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_best_tree(
    cells: np.ndarray,
    shape: Shape,
    labels: np.ndarray,
    log_odds: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature of a term. Return its gain and lookup table."""
    predicted = _sigmoid(log_odds)
    derivatives = labels - predicted, predicted * (1 - predicted)
    sums = np.reshape(
        [np.bincount(cells, weights, np.prod(shape)) for weights in derivatives],
        (2, *shape),
    )
    # Compute the left and right sums for every candidate split. This adds one axis per feature.
    for axis in range(1, len(shape) + 1):
        left_sums = sums.cumsum(axis)
        sums = np.stack([left_sums, left_sums.take([-1], axis) - left_sums], axis=-1)
    leaf_values = sums[0] / (sums[1] + penalty)
    gains = (sums[0] * leaf_values).reshape(*shape, -1).sum(axis=-1)
    best_splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = (
        (np.arange(size) > split).astype(int) for size, split in zip(shape, best_splits)
    )
    return gains[best_splits], leaf_values[best_splits][np.ix_(*leaf_indices)]


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a binary classifier on 0/1 labels. With no training rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values, config.bins) for values in features.T], intercept
    )
    bins = model.binned(features)

    def compute_layout(term: Term) -> tuple[np.ndarray, Shape]:
        max_bins = config.bins if len(term) == 1 else config.pair_bins
        shape = tuple(
            min(max_bins, len(model.edges[feature_idx]) + 1) for feature_idx in term
        )
        return model.cells(bins, term, shape), shape

    def boost(terms: Iterable[Term]) -> np.ndarray:
        layouts = {term: compute_layout(term) for term in terms}
        log_odds = model.log_odds(bins)
        for _ in range(config.cycles):
            for term, (cells, shape) in layouts.items():
                _, tree = _fit_best_tree(
                    cells, shape, labels, log_odds, config.leaf_penalty
                )
                model.tables[term] = (
                    model.tables.get(term, 0) + config.learning_rate * tree
                )
                log_odds += config.learning_rate * tree.ravel()[cells]
        return log_odds

    non_constant_features = [
        feature_idx for feature_idx, edges in enumerate(model.edges) if len(edges)
    ]
    main_effect_log_odds = boost(combinations(non_constant_features, 1))
    # Add interaction terms for the pairs that best explain the residuals of the main effects.
    gains = {
        pair: _fit_best_tree(
            *compute_layout(pair), labels, main_effect_log_odds, config.leaf_penalty
        )[0]
        for pair in combinations(non_constant_features, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[: config.pairs])
    return model
