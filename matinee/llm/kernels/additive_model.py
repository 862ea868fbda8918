"""A generalised additive model with pairwise interactions, fitted by cyclic boosting (Lou et al., 2013)."""

from collections.abc import Callable
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

BINS = 256
# Number of bins per axis in a pairwise interaction table.
PAIR_BINS = 16
N_PAIRS = 8
CYCLES = 40
PAIR_CYCLES = 15
LEARNING_RATE = 0.08
LEAVES = 3
# L2 regularisation added to each leaf's Hessian sum to limit the influence of a few mislabelled examples.
RIDGE = 5.0


class AdditiveModel(NamedTuple):
    """Models log odds as an intercept plus one table lookup per term, so each term can be inspected or plotted alone.

    `edges` holds each feature's bin edges. `tables` maps each term (a feature or feature pair) to a flat lookup table.
    """

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_cells(bins, term)]
        return _sigmoid(log_odds)


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals. Labels are 0 or 1."""
    edges = [_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), edges, {}
    )
    log_odds = np.full(len(labels), model.intercept)

    def build_histogram(cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and Hessian of the loss for each cell."""
        predicted = _sigmoid(log_odds)
        return np.stack(
            [
                np.bincount(cells, weights, BINS)
                for weights in (labels - predicted, predicted * (1 - predicted))
            ]
        )

    def boost(
        terms: list[tuple[int, ...]],
        fit_tree: Callable[[np.ndarray], np.ndarray],
        cycles: int,
    ) -> None:
        cells = {term: _cells(bins, term) for term in terms}
        for term in terms * cycles:
            step = LEARNING_RATE * fit_tree(build_histogram(cells[term]))
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[cells[term]]

    def score_interaction(pair: tuple[int, int]) -> float:
        sums = build_histogram(_cells(bins, pair))
        return _fit_quadrant_tree(sums) @ sums[0]

    boost([(feature,) for feature in range(len(edges))], _fit_interval_tree, CYCLES)
    boost(
        sorted(combinations(range(len(edges)), 2), key=score_interaction, reverse=True)[
            :N_PAIRS
        ],
        _fit_quadrant_tree,
        PAIR_CYCLES,
    )
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `BINS - 1` quantiles, each shifted halfway to the next distinct value. Ties can yield duplicate edges."""
    if not len(values):
        return np.zeros(BINS - 1)
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    return (
        quantiles + distinct.take(np.searchsorted(distinct, quantiles) + 1, mode="clip")
    ) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.searchsorted, edges, features.T))


def _cells(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] * PAIR_BINS // BINS for feature in term)
    return row * PAIR_BINS + column


def _fit_interval_tree(sums: np.ndarray) -> np.ndarray:
    """Grow a tree best-first to at most `LEAVES` leaves and return the leaf value for each bin."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, BINS]
    for _ in range(LEAVES - 1):
        gains = np.zeros(BINS)
        for low, high in pairwise(splits):
            left = prefix_sums[:, low:high] - prefix_sums[:, [low]]
            total = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low:high] = _gain(left) + _gain(total - left) - _gain(total)
        splits = sorted({*splits, int(gains.argmax())})
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each feature of a pair once and return the leaf value for each cell."""
    top_left = sums.reshape(2, PAIR_BINS, PAIR_BINS).cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    row, column = divmod(int(_gain(quadrants).sum(axis=0).argmax()), PAIR_BINS)
    bins = np.arange(PAIR_BINS)
    return _leaf_value(quadrants[:, :, row, column])[
        2 * (bins[:, None] > row) + (bins > column)
    ].ravel()


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + RIDGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
