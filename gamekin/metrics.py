"""Similarity and distance metrics for feature vectors.

Every metric is a function of the dot product and the two squared norms, and all support the same pruning bound.
Suppose a pair's shared features account for at most ``reachable`` of a vector's squared norm ``total``. This gives
the vector a penalty (``handicap``). The pair can meet the score threshold ``floor`` only if its two penalties sum to
at most the threshold's budget (``allowance``). ``gamekin.operators.signatures`` uses this to prune candidate pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The smallest positive score after rounding.
MIN_POSITIVE_SCORE = 1e-6


@dataclass(frozen=True)
class Metric:
    """A vector similarity or distance metric.

    Attributes:
        from_products: Converts a matrix of dot products to scores in place, given the squared norms of its rows
            and columns.
        handicap: SQL expression for a vector's penalty, in terms of ``reachable`` and ``total``; null means infinity.
        allowance: SQL expression for a pair's penalty budget, in terms of ``floor``; null means infinity.
        is_distance: Whether lower scores mean closer vectors.
        by_presence: Whether features are binary, with every weight treated as 1.
    """

    name: str
    from_products: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    handicap: str
    allowance: str
    is_distance: bool = False
    by_presence: bool = False

    @property
    def sign(self) -> int:
        """The multiplier that makes higher scores mean closer vectors."""
        return -1 if self.is_distance else 1


def _dot(products: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return products


def _cosine(products: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    products *= np.where(ours > 0, ours, 1) ** -0.5
    products *= np.where(theirs > 0, theirs, 1) ** -0.5
    return products


def _euclidean(
    products: np.ndarray, ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    products *= -2
    products += ours
    products += theirs
    # Zero out the floating-point error between identical vectors, which the square root would amplify.
    np.putmask(products, products < 2e-14 * ours, 0)
    return np.sqrt(products, out=products)


def _jaccard(shared: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    union_size = np.maximum(ours, 1) - shared
    union_size += theirs
    return np.divide(shared, union_size, out=shared)


# By Cauchy-Schwarz, a dot product is at most sqrt(reachable_a * reachable_b).
DOT = Metric("dot", _dot, handicap="-ln(reachable)", allowance="-2 * ln(floor)")
COSINE = Metric(
    "cosine", _cosine, handicap="ln(total) - ln(reachable)", allowance="-2 * ln(floor)"
)
# Unshared features contribute their full squared weight to the squared distance.
EUCLIDEAN = Metric(
    "euclidean",
    _euclidean,
    handicap="total - reachable",
    allowance="floor * floor",
    is_distance=True,
)
# 1 / jaccard - 1 is the ratio of unshared to shared features.
JACCARD = Metric(
    "jaccard",
    _jaccard,
    handicap="try_divide(total - reachable, reachable)",
    allowance="if(floor > 0, 1 / floor - 1, NULL)",
    by_presence=True,
)

METRICS = {metric.name: metric for metric in (DOT, COSINE, EUCLIDEAN, JACCARD)}


def get_metric(name: str, allowed_names: tuple[str, ...] = tuple(METRICS)) -> Metric:
    """Look up a metric by name, failing fast if it is not supported."""
    if name not in allowed_names:
        raise ValueError(
            f"Unknown metric {name!r}; choose from {', '.join(allowed_names)}"
        )
    return METRICS[name]
