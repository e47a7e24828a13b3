"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn, with a low learning rate so that their order hardly matters.
"""

from dataclasses import dataclass, field
from itertools import combinations, product

import numpy as np

# Pairwise tables merge this many adjacent bins along each feature.
PAIR_BIN_FACTOR = 4
LEAF_L2_PENALTY = 1.0
# Splits below the root must exceed a gain that noise rarely reaches, to avoid overfitting to single examples.
MIN_SPLIT_GAIN = 10.0


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    rounds: int = 60
    pairs: int = 6
    pair_rounds: int = 30
    rate: float = 0.05
    depth: int = 2


@dataclass
class AdditiveModel:
    """A fitted model: bin `edges` for each feature, and a log-odds table for each main effect or pairwise term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(self.bins_of(features)))

    def bins_of(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            edges.searchsorted(column) for edges, column in zip(self.edges, features.T)
        ]

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        base_log_odds = np.full(len(bins[0]), self.intercept)
        return sum(
            (
                table[_get_cell_indices(bins, term)]
                for term, table in self.tables.items()
            ),
            base_log_odds,
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairs that best explain the residuals. With no rows, the model predicts 0.5."""
    prior_log_odds = float(
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T],
        prior_log_odds,
    )
    bins = model.bins_of(features)
    _boost_terms(
        model,
        bins,
        labels,
        [(feature,) for feature in range(len(bins))],
        config.rounds,
        config,
    )

    probabilities = _sigmoid(model.log_odds(bins))

    def compute_interaction_gain(pair: tuple[int, int]) -> float:
        gradients, hessians = _build_histograms(
            *_get_flat_cell_indices(bins, pair, config), labels, probabilities
        )
        return float((gradients * _fit_tree(gradients, hessians, config.depth)).sum())

    top_pairs = sorted(
        combinations(range(len(bins)), 2), key=compute_interaction_gain, reverse=True
    )[: config.pairs]
    _boost_terms(model, bins, labels, top_pairs, config.pair_rounds, config)
    return model


def _boost_terms(
    model: AdditiveModel,
    bins: list[np.ndarray],
    labels: np.ndarray,
    terms: list[tuple],
    rounds: int,
    config: BoostingConfig,
) -> None:
    log_odds = model.log_odds(bins)
    cells_by_term = {term: _get_flat_cell_indices(bins, term, config) for term in terms}
    for term in terms * rounds:
        cell_indices, shape = cells_by_term[term]
        step = config.rate * _fit_tree(
            *_build_histograms(cell_indices, shape, labels, _sigmoid(log_odds)),
            config.depth
        )
        model.tables[term] = model.tables.get(term, 0) + step
        log_odds += step.ravel()[cell_indices]


def _fit_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int, min_gain: float = -np.inf
) -> np.ndarray:
    """Fit a regression tree and return each cell's Newton step. Pairwise trees split both axes at once, into quadrants."""
    step = gradients.sum() / (hessians.sum() + LEAF_L2_PENALTY)
    steps = np.full(gradients.shape, step)
    if depth > 0 and min(gradients.shape) > 1:
        gain, split_indices = _find_best_split(gradients, hessians)
        if gain - step * gradients.sum() > min_gain:
            for region in product(*map(_split_slices, split_indices)):
                steps[region] = _fit_tree(
                    gradients[region],
                    hessians[region],
                    depth - len(split_indices),
                    MIN_SPLIT_GAIN,
                )
    return steps


def _split_slices(cut: int) -> tuple[slice, slice]:
    return slice(cut), slice(cut, None)


def _find_best_split(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, list[int]]:
    """Return the maximum gain from splitting each axis once into constant leaves, and the split index per axis."""
    region_sums = [np.stack([gradients, hessians])]
    for axis in range(1, gradients.ndim + 1):
        left_sums = [np.delete(sums.cumsum(axis), -1, axis) for sums in region_sums]
        region_sums = left_sums + [
            sums.sum(axis, keepdims=True) - left
            for sums, left in zip(region_sums, left_sums)
        ]
    gains = sum(
        gradient**2 / (hessian + LEAF_L2_PENALTY) for gradient, hessian in region_sums
    )
    return gains.max(), [
        index + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
    ]


def _build_histograms(
    cell_indices: np.ndarray,
    shape: tuple,
    labels: np.ndarray,
    probabilities: np.ndarray,
) -> list[np.ndarray]:
    """Sum the gradient and the negated Hessian of the log-likelihood per cell."""
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cell_indices, values, np.prod(shape)).reshape(shape).astype(float)
        for values in derivatives
    ]


def _get_cell_indices(
    bins: list[np.ndarray], term: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    return tuple(
        bins[feature] // PAIR_BIN_FACTOR ** (len(term) - 1) for feature in term
    )


def _get_flat_cell_indices(
    bins: list[np.ndarray], term: tuple[int, ...], config: BoostingConfig
) -> tuple[np.ndarray, tuple]:
    shape = (max(-(-config.bins // PAIR_BIN_FACTOR ** (len(term) - 1)), 2),) * len(term)
    return np.ravel_multi_index(_get_cell_indices(bins, term), shape), shape


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges for approximately equal-frequency bins, each at the midpoint of two adjacent observed values."""
    distinct_values, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        counts.cumsum().searchsorted(np.arange(1, n_bins) * len(values) / n_bins)
    )
    lower_indices = lower_indices[lower_indices < len(distinct_values) - 1]
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))
