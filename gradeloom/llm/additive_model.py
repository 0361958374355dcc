"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Features are
binned, and shallow trees are boosted on one feature at a time in round-robin order. The feature
pairs that best explain the residuals are then boosted in the same way. Each tree is accumulated
into its term's lookup table, so inference takes one lookup per term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning and boosting.

    Attributes:
        cycles: Number of boosting rounds over the main effects, and again over the selected pairs.
        smoothing: L2 penalty on leaf values, which shrinks sparsely populated bins toward zero.
    """

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 30
    depth: int = 2
    learning_rate: float = 0.05
    smoothing: float = 1.0


@dataclass(frozen=True)
class Term:
    """Log-odds contribution of a feature or pair, as a lookup table with a bin axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            bin_edges.searchsorted(X[:, f])
            for f, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(cls, X: np.ndarray, y: np.ndarray, config: BoostingConfig) -> AdditiveModel:
        """Fit the model to a matrix ``X`` of finite feature values and labels ``y`` in [0, 1].

        Empty or single-class data gives an intercept-only model of the smoothed positive rate.
        """
        intercept = float(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
        if len(np.unique(y)) < 2:
            return cls(intercept, ())
        log_odds = np.full(len(y), intercept)
        features = range(X.shape[1])

        main_edges = [_quantile_bin_edges(column, config.bins) for column in X.T]
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        _run_boosting_cycle(main_effects, X, y, log_odds, config)

        def estimate_gain(term: Term) -> float:
            histograms = _gradient_histograms(term, term.cells(X), y, log_odds)
            return float(
                (
                    histograms[0]
                    * _fit_tree(*histograms, config.depth, config.smoothing)
                ).sum()
            )

        pair_edges = [_quantile_bin_edges(column, config.pair_bins) for column in X.T]
        candidates = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=estimate_gain, reverse=True)[
            : config.pairs
        ]
        _run_boosting_cycle(interactions, X, y, log_odds, config)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``X``."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(distinct.searchsorted(quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _run_boosting_cycle(
    terms: list[Term],
    X: np.ndarray,
    y: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Fit one shallow tree per term per round, updating the tables and ``log_odds`` in place."""
    cell_indices_by_term = [term.cells(X) for term in terms]
    for _ in range(config.cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            histograms = _gradient_histograms(term, cell_indices, y, log_odds)
            step = config.learning_rate * _fit_tree(
                *histograms, config.depth, config.smoothing
            )
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]


def _gradient_histograms(
    term: Term, cell_indices: np.ndarray, y: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-loss residuals (negative gradients) and Hessians per cell of the term's table."""
    probs = _sigmoid(log_odds)
    return [
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (y - probs, probs * (1 - probs))
    ]


def _fit_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int, l2_penalty: float
) -> np.ndarray:
    """Fit a greedy tree to the histograms and return the Newton step of each cell's leaf."""
    total_residual = residual.sum()
    total_hessian = hessian.sum()
    best_gain = total_residual**2 / (total_hessian + l2_penalty)
    best_split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left_residual, left_hessian = (
            hist.sum(other_axes).cumsum()[:-1] for hist in (residual, hessian)
        )
        gains = left_residual**2 / (left_hessian + l2_penalty)
        gains += (total_residual - left_residual) ** 2 / (
            total_hessian - left_hessian + l2_penalty
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residual.shape, total_residual / (total_hessian + l2_penalty))
    children = zip(np.split(residual, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1, l2_penalty) for child in children], best_split[1]
    )
