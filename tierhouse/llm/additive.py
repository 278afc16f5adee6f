"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. Training uses
cyclic gradient boosting: each step updates one table with a shallow tree that splits only on its features.
See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``smoothing`` is an L2 penalty that shrinks leaves with few examples towards zero."""

    bins: int = 48
    cycles: int = 60
    rate: float = 0.1
    depth: int = 2
    pairs: int = 4
    smoothing: float = 5.0


@dataclass
class AdditiveModel:
    """``edges[f]`` holds the bin edges of feature ``f``. ``tables`` maps a feature or pair to its per-bin log-odds."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T, strict=True)
        ]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each row."""
        bins = self.bins(features)
        return np.stack(
            [
                table[tuple(bins[i] for i in term)]
                for term, table in self.tables.items()
            ],
            axis=1,
        )

    def probability(self, contributions: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(self.intercept + contributions.sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With no data, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(values, params.bins) for values in features.T],
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_cell_layout(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(model.edges[i]) + 1 for i in term)
        return np.ravel_multi_index([bins[i] for i in term], shape), shape

    def build_histogram(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the residuals and their variances (Hessians) per cell."""
        probs = sigmoid(log_odds)
        sums = [
            np.bincount(cells, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        layouts = {term: get_cell_layout(term) for term in terms}
        model.tables.update(
            {term: np.zeros(shape) for term, (_, shape) in layouts.items()}
        )
        for _ in range(params.cycles):
            for term, (cells, shape) in layouts.items():
                step = params.rate * fit_tree(build_histogram(cells, shape))
                model.tables[term] += step
                log_odds[:] += step.reshape(-1)[cells]

    feature_indices = range(features.shape[1])
    boost(
        [(i,) for i in feature_indices],
        lambda sums: _fit_interval_tree(sums, params.depth, params.smoothing),
    )
    pairs = combinations(feature_indices, 2)
    gains = {
        pair: _fit_quadrant_tree(
            build_histogram(*get_cell_layout(pair)), params.smoothing
        )[1]
        for pair in pairs
    }
    top_pairs = sorted(gains, key=gains.get, reverse=True)[: params.pairs]
    boost(top_pairs, lambda sums: _fit_quadrant_tree(sums, params.smoothing)[0])
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    split_idx = np.union1d(quantiles[quantiles < len(distinct) - 1], widest_gaps)
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


def _leaf_value(sums: np.ndarray, smoothing: float) -> np.ndarray:
    return sums[0] / (sums[1] + smoothing)


def _gain(sums: np.ndarray, smoothing: float) -> np.ndarray:
    return sums[0] * _leaf_value(sums, smoothing)


def _fit_interval_tree(sums: np.ndarray, depth: int, smoothing: float) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(_leaf_value(total, smoothing), sums.shape[1])
    left = np.cumsum(sums, axis=1)[:, :-1]
    split = np.argmax(_gain(left, smoothing) + _gain(total - left, smoothing)) + 1
    return np.concatenate(
        [
            _fit_interval_tree(side, depth - 1, smoothing)
            for side in (sums[:, :split], sums[:, split:])
        ]
    )


def _fit_quadrant_tree(sums: np.ndarray, smoothing: float) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features. Return its per-cell leaf values and its gain."""
    upper_left = sums.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    quadrants = np.stack(
        [
            upper_left,
            upper - upper_left,
            left - upper_left,
            total - upper - left + upper_left,
        ],
        axis=1,
    )
    gains = _gain(quadrants, smoothing).sum(axis=0)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        _leaf_value(quadrants[:, :, row, column], smoothing)[
            2 * (rows > row) + (columns > column)
        ],
        gains[row, column],
    )
