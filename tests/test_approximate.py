"""Tests that approximate jobs stay within their error bounds relative to the exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from gamekin import effort
from gamekin.jobs import datasets, ratings, similarity
from gamekin.metrics import COSINE, MIN_POSITIVE_SCORE
from gamekin.operators.neighbors import (
    find_approximate_neighbors,
    find_nearest_neighbors,
)
from tests.brute_force import vector_score
from tests.catalogs import make_topic_vectors
from tests.support import (
    connect_duckdb,
    expected_rows,
    override_limits,
    rows_of,
    shuffled,
)
from tests.test_sparse_search import make_packed_vectors


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def small_buckets(spark):
    """Shrink buckets to force approximation; at the default size these tables would fit in a single bucket."""
    with override_limits(spark, pack_rows=48):
        yield


def get_exact_results(tables: str, job_name: str) -> list[dict]:
    return expected_rows(connect_duckdb(tables), job_name).to_pylist()


def assert_neighbour_quality(
    actual: list[tuple], exact_rows: list[tuple], score_fn, sign: int
) -> None:
    """Assert valid rankings, exact scores and at least 90% recall, counting ties with the last exact neighbor."""
    neighbors_by_id = defaultdict(list)
    for id_, rank, neighbor, score in actual:
        assert neighbor != id_ and rank == len(neighbors_by_id[id_]) + 1 <= 20
        assert score == pytest.approx(score_fn(id_, neighbor), abs=6e-7)
        neighbors_by_id[id_].append((-sign * score, neighbor))
    assert all(entries == sorted(set(entries)) for entries in neighbors_by_id.values())
    cutoff_scores = {id_: score for id_, _, _, score in sorted(exact_rows)}
    assert sum(
        sign * score >= sign * cutoff_scores[id_] for id_, _, _, score in actual
    ) >= 0.9 * len(exact_rows)


def test_content_neighbors(spark, tables):
    pairs = [
        pair
        for pair in get_exact_results(tables, "pair_scores")
        if pair["with_description"]
    ]
    cosines = {(pair["appid"], pair["neighbor_id"]): pair["cosine"] for pair in pairs}
    exact_rows = [
        tuple(row.values())
        for row in get_exact_results(tables, "top_k_neighbors")
        if row["score"] > 0
    ]
    actual = rows_of(similarity.approx_content_neighbors(spark, tables))
    assert_neighbour_quality(actual, exact_rows, lambda a, b: cosines[a, b], sign=1)
    assert all(score > 0 for *_, score in actual)


def test_meets_recall_with_smaller_fraction_of_pairs_as_table_grows(spark):
    def measure_compared_fraction(size: int) -> float:
        vectors = make_topic_vectors(size)
        vectors_df = make_packed_vectors(spark, vectors)
        with effort.measured(spark) as counters:
            actual = rows_of(find_approximate_neighbors(vectors_df, 20))
        exact_rows = rows_of(
            find_nearest_neighbors(
                vectors_df, vectors_df, COSINE, 20, floor=MIN_POSITIVE_SCORE
            )
        )
        assert_neighbour_quality(
            actual,
            exact_rows,
            lambda a, b: vector_score("cosine", vectors[a], vectors[b]),
            sign=1,
        )
        return counters["met"] / (size * (size - 1) / 2)

    assert 2 * measure_compared_fraction(4500) < measure_compared_fraction(1500) < 0.7


def test_multi_block_table_meets_recall_without_shuffling_candidates(spark):
    vectors = make_topic_vectors(1500)
    vectors_df = make_packed_vectors(spark, vectors)
    with override_limits(spark, block_rows=100), shuffled(spark) as shuffle_metrics:
        actual = rows_of(find_approximate_neighbors(vectors_df, 20))
    exact_rows = rows_of(
        find_nearest_neighbors(
            vectors_df, vectors_df, COSINE, 20, floor=MIN_POSITIVE_SCORE
        )
    )
    assert_neighbour_quality(
        actual,
        exact_rows,
        lambda a, b: vector_score("cosine", vectors[a], vectors[b]),
        sign=1,
    )
    assert 0 < shuffle_metrics["rows"] < 100 * len(vectors)


def test_dense_neighbors(spark, tables):
    vectors = dict(
        connect_duckdb(tables)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    exact_rows = [
        tuple(row.values())[1:]
        for row in get_exact_results(tables, "knn_join")
        if row["metric"] == "euclidean"
    ]
    actual = rows_of(similarity.approx_knn_join(spark, tables))
    assert_neighbour_quality(
        actual, exact_rows, lambda a, b: math.dist(vectors[a], vectors[b]), sign=-1
    )


def test_jaccard_pairs(spark, tables):
    actual = rows_of(similarity.approx_jaccard_pairs(spark, tables))
    exact = {
        (p["with_description"], p["appid_a"], p["appid_b"], p["score"])
        for p in get_exact_results(tables, "pairwise_jaccard")
    }
    missing = exact - set(actual)
    assert len(actual) == len(exact) - len(missing)
    assert all(score < 1 for *_, score in missing)
    for setting in (False, True):
        assert sum(pair[0] == setting for pair in missing) <= math.ceil(
            0.05 * sum(pair[0] == setting for pair in exact)
        )


def test_rating_quantiles(spark, tables):
    tags_by_appid = dict(
        connect_duckdb(tables)
        .sql("SELECT appid, coalesce(steamspy_tags, '') FROM games")
        .fetchall()
    )
    tag_ratings = defaultdict(list)
    for game in get_exact_results(tables, "rating_dataset"):
        for tag in set(tags_by_appid[game["appid"]].split(";")) - {""}:
            tag_ratings[tag].append(game["rating_percentage"])
    actual = rows_of(ratings.approx_rating_quantiles(spark, tables))
    expected = [
        (tag, percent, len(tag_ratings[tag]))
        for tag in sorted(tag_ratings)
        for percent in (10, 25, 50, 75, 90)
    ]
    assert [row[:3] for row in actual] == expected
    for tag, percent, _, rating in actual:
        assert rating in tag_ratings[tag]
        assert 100 * np.less(tag_ratings[tag], rating).mean() <= percent + 1
        assert 100 * np.less_equal(tag_ratings[tag], rating).mean() >= percent - 1


@pytest.mark.parametrize(
    ("share", "error"), [(0.05, 0.01), (0.3, 0.2), (0.05, 0.00001)]
)
def test_frequent_terms(spark, sample, share, error):
    num_games = len(get_exact_results(sample, "content_dataset"))
    exact = {
        row["term"]: row["game_count"] / num_games
        for row in get_exact_results(sample, "term_statistics_stream")
    }
    actual = dict(
        rows_of(datasets.approx_frequent_terms(spark, sample, share=share, error=error))
    )
    assert (
        {t for t in exact if exact[t] >= share}
        <= actual.keys()
        <= {t for t in exact if exact[t] >= share - error}
    )
    assert all(
        abs(estimate / num_games - exact[term]) <= error
        for term, estimate in actual.items()
    )
