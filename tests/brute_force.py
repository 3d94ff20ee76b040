"""Brute-force reference implementations of the operators in pure Python."""

import math
from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import cache

Vector = dict[object, float]


@cache
def fuzzy_score(ours: str, theirs: str, lower: bool = True) -> int:
    """Compute the fuzzy match score from the longest common subsequence, using dynamic programming."""
    if lower:
        ours, theirs = ours.lower(), theirs.lower()
    previous_row = [0] * (len(theirs) + 1)
    for char in ours:
        row = [0]
        for index, other_char in enumerate(theirs):
            row.append(
                previous_row[index] + 1
                if char == other_char
                else max(previous_row[index + 1], row[-1])
            )
        previous_row = row
    return round(Fraction(200 * previous_row[-1], len(ours) + len(theirs)))


def vector_score(metric: str, ours: Vector, theirs: Vector) -> float:
    """Compute the unrounded similarity or distance between two sparse vectors."""
    features = ours.keys() | theirs.keys()
    dot = sum(weight * theirs.get(feature, 0) for feature, weight in ours.items())
    if metric == "dot":
        return dot
    if metric == "cosine":
        return dot and dot / math.hypot(*ours.values()) / math.hypot(*theirs.values())
    if metric == "euclidean":
        return math.hypot(
            *(ours.get(feature, 0) - theirs.get(feature, 0) for feature in features)
        )
    return len(ours.keys() & theirs.keys()) / max(len(features), 1)


def round_score(score: float) -> float:
    """Round half up to six decimal places."""
    return math.floor(round(score * 1e6, 7) + 0.5) / 1e6


def ranked(
    queries: Iterable[int],
    items: Iterable[int],
    k: int,
    score: Callable[[int, int], float | None],
    *,
    lowest: bool,
) -> list[tuple]:
    """Return ``(id, rank, neighbor_id, score)`` for each query's top ``k`` items, excluding pairs that score None."""
    rows = []
    for query in queries:
        scored = [
            (item, value)
            for item in sorted(items)
            if (value := score(query, item)) is not None
        ]
        scored.sort(key=lambda entry: entry[1], reverse=not lowest)
        rows += [
            (query, rank, item, float(value))
            for rank, (item, value) in enumerate(scored[:k], start=1)
        ]
    return rows


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
