"""Weighted shingle sets, probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

See Moulton and Jiang, 2018, for the similarity and Ertl, 2020, for the signatures.
"""

from typing import NamedTuple

import numpy as np

from regatlas.llm.words import hash_shingles, hash_words, splitmix64_mix, split_words

MATRIX_CELLS = 1 << 22

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


class WeightedSet(NamedTuple):
    """Distinct hashes in ascending order, each with a positive weight."""

    elements: np.ndarray
    weights: np.ndarray


def build_weighted_shingles(text: bytes, width: int) -> WeightedSet:
    """Return the hashed word shingles of a text, each weighted by `1 + log(count)`."""
    elements, counts = np.unique(
        hash_shingles(hash_words(split_words(text)), width), return_counts=True
    )
    return WeightedSet(elements, 1 + np.log(counts))


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two non-empty sets.

    This is the sum over shared elements i of `1 / sum over j of max(x[j] / x[i], y[j] / y[i])`. After sorting by
    x / y, the maximum switches arguments only once, so two cumulative sums give every denominator. With equal
    weights, this reduces to the standard Jaccard similarity.
    """
    positions = right.elements.searchsorted(left.elements)
    is_shared = right.elements.take(positions, mode="clip") == left.elements
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    left_sums = left.weights.sum() - x.cumsum()
    right_sums = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (left_sums / x + right_sums / y)).sum())


def similarity_upper_bound(left_fraction, right_fraction):
    """Return an upper bound on the similarity of two sets, given each set's fraction of weight on shared elements.

    The bound is exact for equal weights. The fractions must be positive and can be scalars, arrays or columns.
    """
    return (
        left_fraction
        * right_fraction
        / (left_fraction + right_fraction - left_fraction * right_fraction)
    )


def build_weight_matrix(sets: list[WeightedSet]) -> np.ndarray:
    """Build a matrix of normalized weights, with a row per set and a column per element found in multiple sets.

    If the matrix would exceed `MATRIX_CELLS`, rarer elements share columns, which can only overestimate overlap.
    """
    elements = np.concatenate([weighted_set.elements for weighted_set in sets])
    normalized_weights = np.concatenate(
        [weighted_set.weights / weighted_set.weights.sum() for weighted_set in sets]
    )
    rows = np.repeat(
        np.arange(len(sets)), [len(weighted_set.elements) for weighted_set in sets]
    )
    _, element_indices, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_indices] > 1
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))[
        element_indices[is_shared]
    ]
    width = max(min(np.count_nonzero(frequencies > 1), MATRIX_CELLS // len(sets)), 2)
    columns = np.where(ranks < width, ranks, width - 1 - ranks % (width // 2))
    cells = np.bincount(
        rows[is_shared] * width + columns,
        normalized_weights[is_shared],
        len(sets) * width,
    )
    return cells.reshape(-1, width)


def compute_signatures(sets: list[WeightedSet], registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `registers` elements for each set.

    The probability that two signatures match in a given register equals the similarity of their sets.

    Each element generates a Poisson process with its weight as the rate, and each arrival is hashed to a register.
    A register stores the element with the earliest arrival. An element is pruned once its arrival time passes the
    maximum over its set's registers, since it can no longer update any of them. In long texts, most elements are
    pruned after one arrival. An empty set produces an all-zero signature.
    """
    elements = np.concatenate([weighted_set.elements for weighted_set in sets])
    rates = np.concatenate([weighted_set.weights for weighted_set in sets])
    set_indices = np.repeat(
        np.arange(len(sets)), [len(weighted_set.elements) for weighted_set in sets]
    )
    last_times = np.zeros(len(elements))
    min_times = np.full(len(sets) * registers, np.inf)
    signatures = np.zeros(len(sets) * registers, np.uint64)

    n_draws = 0
    while len(elements):
        # Short texts need many arrivals from few elements, so the batch size grows as iterations proceed.
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        n_draws += len(draw_indices)
        random_bits = splitmix64_mix(elements + draw_indices[:, None] * _STREAM_STEP)
        wait_times = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2**40) / rates
        times = last_times + wait_times.cumsum(axis=0)
        register_indices = set_indices * registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * registers >> 24
        )
        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        arrival_indices, element_indices = np.nonzero(
            min_times[register_indices] == times
        )
        signatures[register_indices[arrival_indices, element_indices]] = elements[
            element_indices
        ]

        is_active = (
            times[-1] < min_times.reshape(-1, registers).max(axis=1)[set_indices]
        )
        elements = elements[is_active]
        rates = rates[is_active]
        set_indices = set_indices[is_active]
        last_times = times[-1, is_active]
    return signatures.reshape(-1, registers)
