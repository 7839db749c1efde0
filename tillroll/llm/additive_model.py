"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are an intercept plus one lookup table entry per term, where a term is a binned feature
or feature pair. The tables are trained by cyclic gradient boosting: each round fits one shallow
tree per term to the residuals and adds it, scaled by the learning rate, to that term's table. See
Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for binning and boosting."""

    bins: int = 64
    rounds: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 40
    tree_depth: int = 2
    learning_rate: float = 0.1
    # L2 regularisation: added to each leaf's Hessian to shrink updates for leaves with few rows.
    smoothing: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature in `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its size depends on the hyperparameters, not on the training set size."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, the model predicts the smoothed positive rate for every row.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())

    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        _bin_edges(values, bins) for bins in (params.bins, params.pair_bins)
    )
    main_effects = [
        _empty_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, values, labels, log_odds, params.rounds, params)

    grad_hess = _compute_gradients_and_hessians(labels, log_odds)
    pairs = [
        _empty_term(pair, pair_edges)
        for pair in combinations(range(len(pair_edges)), 2)
    ]
    pairs.sort(
        key=lambda t: -_quadrant_gains(
            _build_histogram(t, t.cells(values), grad_hess), params
        ).max()
    )
    pairs = pairs[: params.pairs]
    _boost(pairs, values, labels, log_odds, params.pair_rounds, params)
    return AdditiveModel(intercept, (*main_effects, *pairs))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _bin_edges(values: np.ndarray, num_bins: int) -> list[np.ndarray]:
    """Combine quantile and equal-width edges per feature, so that sparse ranges are split too."""
    probs = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995], axis=0)
    edges = np.vstack(
        [np.quantile(values, probs, axis=0), low + probs[:, None] * (high - low)]
    )
    return [np.unique(column) for column in edges.T]


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    params: BoostingParams,
) -> None:
    """Fit one tree per term in each round, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            hist = _build_histogram(
                term, cells, _compute_gradients_and_hessians(labels, log_odds)
            )
            update = params.learning_rate * _fit_tree(hist, params.tree_depth, params)
            term.table[...] += update
            log_odds += update.take(cells)


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row gradient and negative Hessian of the log-likelihood."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per cell of the term's table, stacked on a new last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + params.smoothing)


def _quadrant_gains(hist: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Return the gain of a four-way split at the upper bin edges of each cell in a pair's table."""
    top_left = hist.cumsum(axis=0).cumsum(axis=1)
    top_right = top_left[:, -1:] - top_left
    bottom_left = top_left[-1:] - top_left
    quadrants = (
        top_left,
        top_right,
        bottom_left,
        top_left[-1, -1] - top_left - top_right - bottom_left,
    )
    return sum(_gain(quadrant, params) for quadrant in quadrants)


def _fit_tree(hist: np.ndarray, depth: int, params: BoostingParams) -> np.ndarray:
    """Fit a regression tree to the histogram and return the leaf value for each cell.

    For a feature pair, splits alternate between the axes and are chosen with one step of lookahead,
    because a pure interaction shows no gain on either axis alone.
    """
    total = hist.reshape(-1, 2).sum(axis=0)
    if depth == 0 or len(hist) == 1:
        return np.full(hist.shape[:-1], total[0] / (total[1] + params.smoothing))
    is_pair = hist.ndim == 3
    if is_pair and depth > 1:
        gains = _quadrant_gains(hist, params).max(axis=1)
    else:
        left_sums = hist.reshape(len(hist), -1, 2).sum(axis=1).cumsum(axis=0)
        gains = _gain(left_sums, params) + _gain(total - left_sums, params)
    parts = np.split(hist, [gains[:-1].argmax() + 1])
    if is_pair:
        return np.vstack(
            [_fit_tree(part.swapaxes(0, 1), depth - 1, params).T for part in parts]
        )
    return np.concatenate([_fit_tree(part, depth - 1, params) for part in parts])
