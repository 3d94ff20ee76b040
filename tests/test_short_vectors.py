"""Tests that short-vector tiles are searched with integer arithmetic and match brute force. All vectors are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gamekin.kernels import impacts
from gamekin.kernels.impacts import Ranking
from gamekin.metrics import DOT, EUCLIDEAN
from tests.brute_force import Vector, ranked, round_score, vector_score
from tests.support import assert_close
from tests.test_sparse_search import make_block

K = 3


def make_short_vectors(first_id: int, weights: list[float]) -> dict[int, Vector]:
    """Generate sparse vectors with a few common and rare features each. Some are empty, and many have tied scores."""
    rng = random.Random(first_id)
    return {
        first_id
        + offset: {
            int(rng.paretovariate(0.5)): rng.choice(weights) for _ in range(offset % 9)
        }
        for offset in range(230)
    }


def assert_matches_reference(
    ranking: Ranking,
    tile_results: list[pa.Table],
    query_ids: list[int],
    vectors: dict[int, Vector],
) -> None:
    neighbors = ranking.best(tile_results)[0].to_pylist()
    for metric_index, metric in enumerate(ranking.metrics):
        rank_by_id, actual = Counter(), []
        for row in (row for row in neighbors if row["metric"] == metric_index):
            rank_by_id[row["id"]] += 1
            actual.append(
                (
                    row["id"],
                    rank_by_id[row["id"]],
                    row["neighbor_id"],
                    metric.sign * row["closeness"] / 1e6,
                )
            )
        scores = {
            (a, b): round_score(vector_score(metric.name, vectors[a], vectors[b]))
            for a in query_ids
            for b in vectors
        }
        assert_close(
            actual,
            ranked(
                query_ids,
                vectors,
                K,
                lambda *pair: scores[pair],
                lowest=metric.is_distance,
            ),
        )


@pytest.mark.parametrize(
    "weights", [[1, 1, 1, 2], [0, 1, 3, 40]], ids=["one_byte", "two_bytes"]
)
def test_counts_are_ranked_without_floating_point_products(monkeypatch, weights):
    monkeypatch.delattr(impacts, "all_products")
    left_vectors = make_short_vectors(0, weights)
    right_vectors = make_short_vectors(1000, weights)
    left_block, right_block = (
        make_block(vectors, lambda _: True) for vectors in (left_vectors, right_vectors)
    )
    ranking = Ranking([DOT, EUCLIDEAN], K, None, lambda **_: None)
    tile_results = [
        ranking.within(left_block),
        ranking.within(right_block),
        ranking.between(left_block, right_block),
    ]
    assert_matches_reference(
        ranking,
        tile_results,
        [*left_vectors, *right_vectors],
        left_vectors | right_vectors,
    )


def test_counts_too_large_for_two_bytes_stay_exact():
    vectors = make_short_vectors(0, [1, 2, 300])
    ranking = Ranking([DOT, EUCLIDEAN], K, None, lambda **_: None)
    assert_matches_reference(
        ranking,
        [ranking.within(make_block(vectors, lambda _: True))],
        list(vectors),
        vectors,
    )


def test_dot_only_ranking_matches_reference_when_right_block_has_no_queries(
    monkeypatch,
):
    monkeypatch.delattr(impacts, "all_products")
    left_vectors = make_short_vectors(1000, [1, 1, 2])
    right_vectors = make_short_vectors(0, [1, 1, 2])
    left_block = make_block(left_vectors, lambda _: True)
    right_block = make_block(right_vectors, lambda _: False)
    ranking = Ranking([DOT], K, None, lambda **_: None)
    assert_matches_reference(
        ranking,
        [ranking.within(left_block), ranking.between(left_block, right_block)],
        list(left_vectors),
        left_vectors | right_vectors,
    )
