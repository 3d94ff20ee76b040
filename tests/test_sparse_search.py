"""Tests that sparse vector search matches brute force regardless of routing and partitioning."""

import random
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamekin import effort
from gamekin.kernels.impacts import Ranking
from gamekin.metrics import COSINE, DOT, METRICS, MIN_POSITIVE_SCORE, get_metric
from gamekin.operators.neighbors import find_nearest_neighbors, find_nearest_by_metric
from gamekin.operators.vectors import pack_vectors
from gamekin.sources.workspace import create_local_table
from tests.brute_force import Vector, ranked, round_score, vector_score
from tests.catalogs import make_topic_vectors
from tests.support import (
    LARGE_SCALE_LIMITS,
    assert_close,
    override_limits,
    rows_of,
    shuffled,
)

K = 3


def make_random_vectors() -> dict[int, Vector]:
    """Build count vectors of common and rare terms, some with low-weight text features.

    Also includes duplicate, empty, orthogonal, long and negative-weight vectors.
    """
    rng = random.Random(11)
    vectors = {}
    for i in range(240):
        counts = {
            f"m{int(rng.paretovariate(0.5))}": rng.choice([1, 1, 1, 2])
            for _ in range(rng.randint(1, 9))
        }
        vectors[i * 7 - 50] = counts | {
            f"t{rng.randrange(40)}": rng.random() / 2 for _ in range(i % 3 * 4)
        }
    vectors |= {5000 + i: vectors[-8] for i in range(30)}
    vectors |= {6000 + i: {} for i in range(6)}
    vectors |= {7000 + i: {f"m_only{i}": 1 + i % 2} for i in range(12)}
    vectors |= {
        8000 + i: {f"m{word}": 1 for word in range(1 + i, 60)} for i in range(3)
    }
    return vectors | {
        9000: {"m1": -2, "m2": -1},
        9001: {"m1": -3, "m3": 1},
        2**40: {"t1": 0.6, "t2": 0.8},
    }


VECTORS = make_random_vectors()


def make_packed_vectors(spark, vectors: dict[int, Vector]):
    rows = [
        (id_, name, float(weight), name[0] == "t")
        for id_ in vectors
        for name, weight in vectors[id_].items()
    ]
    entries_df = create_local_table(
        spark, rows, "id long, feature string, weight double, trailing boolean"
    )
    return pack_vectors(entries_df, create_local_table(spark, zip(vectors), "id long"))


def score(metric: str, a: int, b: int) -> float:
    return round_score(vector_score(metric, VECTORS[a], VECTORS[b]))


@pytest.fixture(scope="module")
def vectors(spark):
    return make_packed_vectors(spark, VECTORS)


@pytest.mark.parametrize("metric", METRICS)
def test_nearest_neighbors_match_brute_force(vectors, any_scale, metric):
    is_distance = metric == "euclidean"
    expected = ranked(
        VECTORS,
        VECTORS,
        K,
        lambda a, b: None if a == b else score(metric, a, b),
        lowest=is_distance,
    )
    assert_close(
        rows_of(find_nearest_neighbors(vectors, vectors, METRICS[metric], K)), expected
    )


def test_multi_metric_search_compares_each_pair_at_most_once(spark, vectors):
    with override_limits(spark, block_rows=24), effort.measured(spark) as counters:
        results = [
            rows_of(df)
            for df in find_nearest_by_metric(vectors, list(METRICS.values()), K)
        ]
    for metric, actual in zip(METRICS, results, strict=True):
        scores = {
            (a, b): score(metric, a, b) for a in VECTORS for b in VECTORS if a != b
        }
        assert_close(
            actual,
            ranked(
                VECTORS,
                VECTORS,
                K,
                lambda *pair: scores.get(pair),
                lowest=metric == "euclidean",
            ),
        )
    assert 0 < counters["met"] <= len(VECTORS) * (len(VECTORS) - 1) / 2


def make_block(vectors: dict[int, Vector], is_query) -> pa.Table:
    floors_type = pa.list_(
        pa.struct(
            {"metric": pa.int64(), "neighbor_id": pa.int64(), "closeness": pa.float64()}
        )
    )
    return pa.table(
        {
            "id": list(vectors),
            "features": pa.array(
                [list(vector) for vector in vectors.values()], pa.list_(pa.int64())
            ),
            "weights": pa.array(
                [list(vector.values()) for vector in vectors.values()],
                pa.list_(pa.float64()),
            ),
            "floors": pa.array([[]] * len(vectors), floors_type),
            "asks": list(map(is_query, vectors)),
        }
    )


weights = st.sampled_from([1.0, 1.0, 2.0, 0.03, 0.07, 0.31, 0.0, -1.0, 40.0])
block_strategy = st.lists(
    st.dictionaries(st.integers(0, 12), weights, max_size=8), min_size=1, max_size=40
)


@settings(max_examples=150, deadline=None, database=None)
@given(block_strategy, block_strategy, st.integers(1, 3))
def test_tile_ranking_matches_brute_force_within_and_between_blocks(
    left_vectors, right_vectors, k
):
    left = dict(enumerate(left_vectors))
    right = dict(enumerate(right_vectors, start=100))
    ranking = Ranking(list(METRICS.values()), k, None, effort.make_work_counter())
    all_vectors = left | right

    def assert_top_k(
        results: pa.Table, metric: str, queries: list[int], items: dict[int, Vector]
    ) -> None:
        rows = [
            row
            for row in results.to_pylist()
            if row["metric"] == list(METRICS).index(metric)
        ]
        scores = {
            (row["id"], row["neighbor_id"]): METRICS[metric].sign
            * row["closeness"]
            / 1e6
            for row in rows
        }
        top_k = partial(ranked, queries, items, k, lowest=metric == "euclidean")
        assert len(scores) == len(rows)
        assert top_k(lambda *pair: scores.get(pair)) == top_k(
            lambda a, b: round_score(
                vector_score(metric, all_vectors[a], all_vectors[b])
            )
        )

    within_results = ranking.within(make_block(left, lambda _: True))
    between_results = ranking.between(
        *(make_block(side, lambda id_: id_ % 4 < 3) for side in (left, right))
    )
    for metric in METRICS:
        assert_top_k(within_results, metric, list(left), left)
        for query_side, item_side in ((left, right), (right, left)):
            assert_top_k(
                between_results,
                metric,
                [id_ for id_ in query_side if id_ % 4 < 3],
                item_side,
            )


def test_scored_pair_fraction_is_small_and_decreases_with_table_size(spark):
    def measure_scored_fraction(size: int) -> float:
        vectors_df = make_packed_vectors(spark, make_topic_vectors(size))
        with override_limits(spark, block_rows=1000), effort.measured(
            spark
        ) as counters:
            assert (
                find_nearest_neighbors(vectors_df, vectors_df, COSINE, 10).count()
                == 10 * size
            )
        return counters["scored"] / size**2

    assert 2 * measure_scored_fraction(12_000) < measure_scored_fraction(1000) < 0.1


@pytest.mark.parametrize("among_themselves", [True, False])
def test_search_prunes_blocks_that_cannot_improve_top_k(spark, among_themselves):
    rng = random.Random(3)
    genre_vectors = {
        id_: {"m_game": 0.1}
        | {f"m{id_ % 30}_{word}": 1 for word in [9, *rng.sample(range(9), 4)]}
        for id_ in range(600)
    }
    vectors_df = make_packed_vectors(spark, genre_vectors)
    with override_limits(spark, block_rows=30), effort.measured(spark) as counters:
        actual = rows_of(
            find_nearest_neighbors(
                vectors_df if among_themselves else vectors_df.select("*"),
                vectors_df,
                COSINE,
                K,
            )
        )

    def score_pair(a: int, b: int) -> float | None:
        return (
            None
            if a == b
            else round_score(vector_score("cosine", genre_vectors[a], genre_vectors[b]))
        )

    assert_close(
        actual, ranked(genre_vectors, genre_vectors, K, score_pair, lowest=False)
    )
    assert counters["met"] < 0.12 * len(genre_vectors) ** 2


@pytest.mark.parametrize("among_themselves", [True, False])
def test_shuffle_volume_does_not_scale_with_block_count(spark, among_themselves):
    vectors_df = make_packed_vectors(spark, make_topic_vectors(1600))

    def run_search(num_blocks: int) -> tuple[list[tuple], int]:
        with override_limits(spark, block_rows=1600 // num_blocks), shuffled(
            spark
        ) as shuffle_stats:
            rows = rows_of(
                find_nearest_neighbors(
                    vectors_df if among_themselves else vectors_df.select("*"),
                    vectors_df,
                    COSINE,
                    K,
                )
            )
        return rows, shuffle_stats["bytes"]

    (coarse_rows, coarse_bytes), (fine_rows, fine_bytes) = run_search(2), run_search(16)
    assert fine_rows == coarse_rows
    assert 0 < fine_bytes < 1.7 * coarse_bytes


def make_similar_vectors(count: int) -> dict[int, Vector]:
    """Build vectors that share common terms and differ in a few rarer terms and in their term counts."""
    rng = random.Random(12)
    return {
        id_: {
            "m_studio": 1,
            "m_tag": rng.choice([1, 1, 2]),
            f"m_series{id_ // 3}": rng.choice([1, 1, 2]),
        }
        | {f"m{word}": 1 for word in rng.sample(range(4), rng.randint(0, 2))}
        for id_ in range(count)
    }


@pytest.mark.parametrize("metric", ["dot", "euclidean"])
def test_nearest_neighbors_of_similar_vectors_match_brute_force(spark, metric):
    vectors_by_id = make_similar_vectors(400) | {
        id_: vector for id_, vector in VECTORS.items() if 1200 < id_ < 9000
    }

    def score_pair(a: int, b: int) -> float | None:
        return (
            None
            if a == b
            else round_score(vector_score(metric, vectors_by_id[a], vectors_by_id[b]))
        )

    vectors_df = make_packed_vectors(spark, vectors_by_id)
    with override_limits(spark, **LARGE_SCALE_LIMITS):
        actual = rows_of(
            find_nearest_neighbors(vectors_df, vectors_df, METRICS[metric], K)
        )
    assert_close(
        actual,
        ranked(
            vectors_by_id, vectors_by_id, K, score_pair, lowest=metric == "euclidean"
        ),
    )


def test_search_avoids_all_pairs_comparison_of_similar_vectors(spark):
    vectors_df = make_packed_vectors(
        spark,
        {id_: {"m_studio": 1, "m_tag": 1, f"m_title{id_}": 1} for id_ in range(1200)},
    )
    with override_limits(spark, block_rows=20), effort.measured(spark) as counters:
        actual = rows_of(find_nearest_neighbors(vectors_df, vectors_df, DOT, 1))
    assert actual == [(id_, 1, int(id_ == 0), 2.0) for id_ in range(1200)]
    assert counters["met"] < 0.35 * 1200**2


def test_orthogonal_items_outrank_items_with_negative_dot_product(spark):
    queries_df = make_packed_vectors(spark, {99: {"m_disliked": -1}})
    items_df = make_packed_vectors(
        spark, {id_: {"m_disliked" if id_ < 9 else f"m{id_}": 1} for id_ in range(20)}
    )
    with override_limits(spark, **LARGE_SCALE_LIMITS):
        assert rows_of(find_nearest_neighbors(queries_df, items_df, DOT, 2)) == [
            (99, 1, 9, 0),
            (99, 2, 10, 0),
        ]


def test_nearest_neighbors_with_min_score_label_exclusion_and_separate_queries(
    vectors, any_scale
):
    def score_if_eligible(a: int, b: int) -> float | None:
        shares_label = a % 4 == b % 4 != 0
        return (
            None
            if shares_label or score("cosine", a, b) <= 0
            else score("cosine", a, b)
        )

    labeled_df = vectors.withColumn(
        "labels", F.array_remove(F.array(F.pmod("id", F.lit(4))), 0)
    )
    actual_df = find_nearest_neighbors(
        labeled_df.filter("id > 900"),
        labeled_df.filter("id < 7005"),
        COSINE,
        K,
        floor=MIN_POSITIVE_SCORE,
        itself="keep",
    )
    query_ids = [id_ for id_ in VECTORS if id_ > 900]
    item_ids = [id_ for id_ in VECTORS if id_ < 7005]
    assert_close(
        rows_of(actual_df),
        ranked(query_ids, item_ids, K, score_if_eligible, lowest=False),
    )


def test_returns_fewer_than_k_neighbors_when_items_are_few_or_empty(spark):
    vectors_df = make_packed_vectors(spark, {1: {"m": 1}, 2: {}})
    assert rows_of(find_nearest_neighbors(vectors_df, vectors_df, DOT, 20)) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]
    assert (
        rows_of(find_nearest_neighbors(vectors_df, vectors_df.limit(0), DOT, 20)) == []
    )


def test_invalid_arguments_fail_fast(vectors):
    with pytest.raises(ValueError, match="Unknown metric 'manhattan'"):
        get_metric("manhattan")
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbors(vectors, vectors, DOT, 0)
