"""Exact Shapley values for an additive tree ensemble, vectorized over batches of rows.

Given a subset of known features, a tree follows the splits on those features and weights the
branches of all other splits by their training row counts. A leaf's weight is then a product of one
factor per feature on its path, and the Shapley value of that product is a polynomial integral.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Condition(NamedTuple):
    """The bounds set by a path's splits on one feature, and the fraction of rows passing them."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's value and the conditions a row must meet to reach it, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the prediction with no known features, i.e. the mean over the training rows."""
    fractions = (
        np.prod([c.share for c in leaf.conditions.values()]) for leaf in leaves
    )
    return float(
        sum(
            leaf.value * fraction
            for leaf, fraction in zip(leaves, fractions, strict=True)
        )
    )


def compute_shapley_values(
    leaves: Sequence[Leaf], feature_indices: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """Return the Shapley value of each cell in ``rows``, whose columns match ``feature_indices``."""
    position_by_feature = {
        feature: position for position, feature in enumerate(feature_indices)
    }
    columns = np.ascontiguousarray(rows.T)
    shapley_values = np.zeros_like(columns)
    # Use enough Gauss-Legendre points to integrate every leaf's polynomial exactly.
    max_conditions = max(len(leaf.conditions) for leaf in leaves)
    quadrature = np.polynomial.legendre.leggauss(max((max_conditions + 1) // 2, 1))
    for leaf in leaves:
        positions = [position_by_feature[feature] for feature in leaf.conditions]
        met = np.empty((len(positions), len(rows)), bool)
        for mask, position, (lower, upper, _) in zip(
            met, positions, leaf.conditions.values()
        ):
            np.logical_and(
                columns[position] > lower, columns[position] <= upper, out=mask
            )
        patterns, pattern_indices = _get_condition_patterns(met)
        for position, contributions in zip(
            positions, _integrated(leaf, patterns, *quadrature), strict=True
        ):
            shapley_values[position] += contributions.take(pattern_indices)
    return shapley_values.T


def _get_condition_patterns(met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all met/unmet condition patterns and each row's pattern index.

    If there are fewer rows than possible patterns, each row is used as its own pattern.
    """
    num_conditions, num_rows = met.shape
    if 1 << num_conditions > num_rows:
        return met, np.arange(num_rows)
    bits = np.arange(
        num_conditions, dtype=np.min_scalar_type((1 << num_conditions) - 1)
    )[:, None]
    pattern_indices = np.bitwise_or.reduce(met << bits).astype(np.intp)
    return np.arange(1 << num_conditions) >> bits & 1, pattern_indices


def _integrated(
    leaf: Leaf, met: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a leaf's contribution per feature, which depends only on which conditions are met."""
    fractions = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    # The change in a feature's factor when its value becomes known.
    delta = met - fractions
    integral = np.zeros_like(delta)
    for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = fractions + point * delta
        integral += leaf.value * weight * factors.prod(axis=0) / factors
    return delta * integral
