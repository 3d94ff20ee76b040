"""Check indexed search against brute force for short vectors with full top-k lists. All vectors are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gamekin.kernels import impacts, prefixes
from gamekin.kernels.impacts import Ranking, with_score_thresholds
from gamekin.metrics import COSINE, DOT, MIN_POSITIVE_SCORE
from gamekin.operators import blocks
from gamekin.operators.neighbors import find_nearest_neighbors
from tests.brute_force import Vector
from tests.support import override_limits, rows_of
from tests.test_short_vectors import K, assert_matches_reference, make_short_vectors
from tests.test_sparse_search import make_block, make_packed_vectors


def make_profile_vectors(count: int, weights: list[float]) -> dict[int, Vector]:
    """Generate sparse vectors, each with two common features and two to seven rarer ones."""
    rng = random.Random(4)
    feature_lists = (
        [*rng.sample(range(5), 2), *rng.sample(range(5, 120), rng.randint(2, 7))]
        for _ in range(count)
    )
    return {
        id_: {feature: rng.choice(weights) for feature in features}
        for id_, features in enumerate(feature_lists)
    }


def run_intra_block_search(
    ranking: Ranking, vectors: dict[int, Vector]
) -> tuple[pa.Table, pa.Table]:
    """Search within one block and return the block with updated score thresholds, and the neighbors found."""
    block = make_block(vectors, lambda _: True)
    neighbors, thresholds = ranking.best([ranking.within(block)])
    return with_score_thresholds(block, thresholds), neighbors


@pytest.mark.parametrize("table_pairs", [1, 60, 10**9])
@pytest.mark.parametrize(
    "weights", [[1, 1, 1, 2], [0, 1, 3, 400], [1e-4, 0.31, 0.7], [-1, 1, 2]], ids=str
)
def test_indexed_tiles_match_brute_force(monkeypatch, weights, table_pairs):
    monkeypatch.setattr(impacts, "INDEXED_ROWS", 50)
    for name, value in {
        "TABLE_PAIRS": table_pairs,
        "TABLE_CELLS": 40,
        "BATCH_PAIRS": 500,
    }.items():
        monkeypatch.setattr(prefixes, name, value)
    left_vectors = make_short_vectors(0, weights)
    right_vectors = make_short_vectors(1000, weights)
    ranking = Ranking([DOT, COSINE], K, None, lambda **_: None)
    (left, left_neighbors), (right, right_neighbors) = run_intra_block_search(
        ranking, left_vectors
    ), run_intra_block_search(ranking, right_vectors)
    assert_matches_reference(
        ranking,
        [left_neighbors, right_neighbors, ranking.between(left, right)],
        [*left_vectors, *right_vectors],
        left_vectors | right_vectors,
    )


def test_dot_search_updates_full_top_k_without_all_pairs_products(monkeypatch):
    vectors = make_profile_vectors(9000, [1, 1, 1, 1, 2])
    counters = Counter()
    ranking = Ranking([DOT], K, None, lambda **increments: counters.update(increments))
    (left, left_neighbors), (right, right_neighbors) = (
        run_intra_block_search(ranking, dict([*vectors.items()][offset::2]))
        for offset in range(2)
    )
    monkeypatch.delattr(impacts, "count_products")
    counters.clear()
    actual = ranking.best(
        [left_neighbors, right_neighbors, ranking.between(left, right)]
    )[0]
    assert counters["scored"] < 0.002 * len(left) * len(right)

    matrix = np.array(
        [
            [vector.get(feature, 0) for feature in range(120)]
            for vector in vectors.values()
        ],
        np.float32,
    )
    expected = np.argsort(-matrix[::10] @ matrix.T, kind="stable")[:, :K]
    assert (
        actual["neighbor_id"].to_numpy().reshape(-1, K)[::10].tolist()
        == expected.tolist()
    )


def test_larger_blocks_of_short_vectors_return_same_neighbors(spark, monkeypatch):
    vectors = make_profile_vectors(
        40 * spark.sparkContext.defaultParallelism, [1, 1, 2]
    )
    packed_vectors = make_packed_vectors(
        spark,
        {
            id_: {f"m{feature}": count for feature, count in vectors[id_].items()}
            for id_ in vectors
        },
    )
    expected = rows_of(find_nearest_neighbors(packed_vectors, packed_vectors, DOT, K))
    block_counts = []
    original_search = blocks.search_in_waves
    monkeypatch.setattr(blocks, "INDEXED_ROWS", 1)
    monkeypatch.setattr(
        blocks,
        "search_in_waves",
        lambda *args: block_counts.append(args[3]) or original_search(*args),
    )
    with override_limits(spark, block_rows=10):
        assert (
            rows_of(find_nearest_neighbors(packed_vectors, packed_vectors, DOT, K))
            == expected
        )
    assert max(block_counts) <= len(vectors) // 40 + 1


def test_cosine_search_updates_full_top_k_without_all_pairs_products(monkeypatch):
    vectors = make_profile_vectors(9000, list(range(1, 900)))
    counters = Counter()
    ranking = Ranking(
        [COSINE],
        K,
        MIN_POSITIVE_SCORE,
        lambda **increments: counters.update(increments),
    )
    (left, left_neighbors), (right, right_neighbors) = (
        run_intra_block_search(ranking, dict([*vectors.items()][offset::2]))
        for offset in range(2)
    )
    monkeypatch.delattr(impacts, "all_products")
    counters.clear()
    actual = ranking.best(
        [left_neighbors, right_neighbors, ranking.between(left, right)]
    )[0]
    assert counters["scored"] < 0.002 * len(left) * len(right)

    matrix = np.array(
        [
            [vector.get(feature, 0) for feature in range(120)]
            for vector in vectors.values()
        ],
        float,
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.argsort(
        -np.floor(matrix[::10] @ matrix.T * 1e6 + 0.5), kind="stable"
    )[:, :K]
    assert (
        actual["neighbor_id"].to_numpy().reshape(-1, K)[::10].tolist()
        == expected.tolist()
    )
