"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of table lookups: one table per feature, and one per selected feature pair.
Training uses cyclic boosting: shallow trees are fitted to one term at a time, and each tree is
added directly to that term's lookup table. The tables can be inspected to interpret the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``shrinkage`` (L2 penalty) pulls low-weight leaves toward 0."""

    bins: int = 32
    leaves: int = 3
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    rate: float = 0.05
    shrinkage: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges and a log-odds lookup table per term, indexed by feature bins."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(self.edges, features.T, strict=True)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binned(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _logistic(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit on one row of ``features`` per label in [0, 1]. With no rows, the model predicts 0.5."""
    quantiles = np.arange(1, config.bins) / config.bins
    edges = [
        np.unique(np.quantile(col, quantiles)) if len(col) else col
        for col in features.T
    ]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
    )
    bins = model.binned(features)
    log_odds = np.full(len(labels), model.intercept)

    def get_cell_indices(term: Term) -> tuple[np.ndarray, list[int]]:
        shape = [len(edges[feature]) + 1 for feature in term]
        return np.ravel_multi_index(bins[list(term)], shape), shape

    def fit_tree(cells: np.ndarray, shape: list[int]) -> tuple[np.ndarray, float]:
        probs = _logistic(log_odds)
        derivatives = labels - probs, probs * (1 - probs)
        histograms = np.array(
            [np.bincount(cells, d, np.prod(shape)) for d in derivatives], float
        )
        fit_fn = _fit_main_effect_tree if len(shape) == 1 else _fit_interaction_tree
        steps = fit_fn(histograms.reshape(2, *shape), config)
        return steps, float(steps.ravel() @ histograms[0])

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for term in terms * cycles:
            steps = config.rate * fit_tree(*cells_by_term[term])[0]
            model.tables[term] = model.tables.get(term, 0) + steps
            np.add(log_odds, steps.ravel()[cells_by_term[term][0]], out=log_odds)

    boost([(feature,) for feature in range(len(edges))], config.cycles)
    gains = {
        pair: fit_tree(*get_cell_indices(pair))[1]
        for pair in combinations(range(len(edges)), 2)
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: config.pairs], config.pair_cycles
    )
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _leaf_gain(sums: np.ndarray, config: BoostingConfig) -> np.ndarray:
    """Return the gain of a Newton step for a leaf with the given residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + config.shrinkage)


def _newton_step(histograms: np.ndarray, config: BoostingConfig) -> float:
    return histograms[0].sum() / (histograms[1].sum() + config.shrinkage)


def _fit_main_effect_tree(histograms: np.ndarray, config: BoostingConfig) -> np.ndarray:
    """Greedily split one feature's bins by highest gain, and return each bin's Newton step."""
    cumsum = np.pad(histograms.cumsum(axis=1), [(0, 0), (1, 0)])
    candidates, splits = np.arange(histograms.shape[1]), np.array(
        [0, histograms.shape[1]]
    )
    for _ in range(config.leaves - 1):
        leaf = np.searchsorted(splits, candidates, side="right")
        start = cumsum[:, splits[leaf - 1]]
        at_split = cumsum[:, :-1]
        end = cumsum[:, splits[leaf]]
        child_gain = _leaf_gain(at_split - start, config) + _leaf_gain(
            end - at_split, config
        )
        splits = np.union1d(
            splits, [np.argmax(child_gain - _leaf_gain(end - start, config))]
        )
    return np.repeat(
        [_newton_step(histograms[:, a:b], config) for a, b in pairwise(splits)],
        np.diff(splits),
    )


def _fit_interaction_tree(histograms: np.ndarray, config: BoostingConfig) -> np.ndarray:
    """Split two features once each by exhaustive search, and return each cell's Newton step."""
    cumsum = histograms.cumsum(axis=1).cumsum(axis=2)
    top = cumsum[:, :, -1:]
    left = cumsum[:, -1:, :]
    total = cumsum[:, -1:, -1:]
    quadrants = cumsum, top - cumsum, left - cumsum, total - top - left + cumsum
    gains = sum(_leaf_gain(quadrant, config) for quadrant in quadrants)
    row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    steps = np.empty(gains.shape)
    for row_slice in (slice(row_split), slice(row_split, None)):
        for col_slice in (slice(col_split), slice(col_split, None)):
            steps[row_slice, col_slice] = _newton_step(
                histograms[:, row_slice, col_slice], config
            )
    return steps
