"""Tests that nearest-neighbor search on dense vectors and scalars matches brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from gamekin import effort
from gamekin.operators import dense
from gamekin.operators.dense import knn_join
from gamekin.operators.pivots import PivotTree
from gamekin.operators.search import CALIBRATION_QUERIES
from gamekin.sources.workspace import create_local_table, stage
from tests.brute_force import ranked, round_score, vector_score
from tests.support import assert_close, override_limits, rows_of, shuffled


def make_valid_vectors() -> dict[int, list[float]]:
    """Clusters, with copies, zero vectors, other lengths, and near copies far from the origin."""
    rng = random.Random(4)
    centroids = [[rng.gauss(0, 3) for _ in range(4)] for _ in range(6)]
    vectors = [
        [value + rng.gauss(0, 1) for value in rng.choice(centroids)] for _ in range(200)
    ]
    vectors += [vectors[0]] * 40 + [[0.0] * 4] * 3 + [[1.0, 2.0], [2.0, 1.0], [5.0]]
    vectors += [[1e6, 1e6, 1e6, rng.random() / 100] for _ in range(8)]
    return dict(enumerate(vectors))


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_knn_join(spark, any_scale, metric):
    vectors = make_valid_vectors()
    invalid_vectors = {
        -1: None,
        -2: [],
        -3: [1.0, None],
        -4: [math.nan, 1.0],
        -5: [1.0, -math.inf],
    }

    def distance(a: int, b: int) -> float | None:
        if a == b or len(vectors[a]) != len(vectors[b]):
            return None
        score = vector_score(
            metric, dict(enumerate(vectors[a])), dict(enumerate(vectors[b]))
        )
        return round_score(1 - score if metric == "cosine" else score)

    df = create_local_table(
        spark, (vectors | invalid_vectors).items(), "id long, vector array<double>"
    )
    assert_close(
        rows_of(knn_join(df, df, metric, 5)),
        ranked(vectors, vectors, 5, distance, lowest=True),
    )


def make_clustered_vectors(spark, size: int) -> tuple[np.ndarray, DataFrame]:
    rng = np.random.default_rng(3)
    points = rng.normal(0, 3, (40, 8))[rng.integers(40, size=size)] + rng.normal(
        0, 1, (size, 8)
    )
    return points, create_local_table(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )


def test_approximate_search_meets_recall_with_fraction_of_pairs(spark):
    size, k = 2000, 10
    points, df = make_clustered_vectors(spark, size)
    with override_limits(spark, pack_rows=48), effort.measured(spark) as counters:
        actual = dense.approximate_knn_join(df, k).collect()
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[k] for point in points
    ]
    assert (
        sum(row.score <= kth_distances[row.id] + 1e-6 for row in actual)
        >= 0.9 * size * k
    )
    assert 0 < counters["met"] - CALIBRATION_QUERIES * size < 0.1 * size**2


def test_multilevel_tree_prunes_pairs_and_finds_exact_neighbors_for_query_subset(spark):
    points, df = make_clustered_vectors(spark, 6000)
    with override_limits(
        spark, block_rows=40, comparisons_per_signature=0
    ), effort.measured(spark) as counters:
        actual = rows_of(
            knn_join(df.filter("id < 300"), df, "euclidean", 5),
            "id",
            "rank",
            "neighbor_id",
        )
    nearest = [
        np.argsort(np.linalg.norm(points - point, axis=1))[1:6]
        for point in points[:300]
    ]
    assert actual == [
        (id_, rank, other)
        for id_, ids in enumerate(nearest)
        for rank, other in enumerate(ids, start=1)
    ]
    assert counters["met"] < 0.1 * 300 * len(points)


@pytest.mark.parametrize(("metric", "asking"), [("euclidean", 600), ("cosine", 500)])
def test_unclustered_vectors_are_not_replicated_to_every_cell(spark, metric, asking):
    points = np.random.default_rng(5).normal(size=(600, 200))
    df = create_local_table(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    queries_df = df if asking == len(points) else df.filter(f"id < {asking}")
    with override_limits(spark, block_rows=40, comparisons_per_signature=0), shuffled(
        spark
    ) as shuffle_metrics:
        actual = rows_of(knn_join(queries_df, df, metric, 3))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    dists = (
        1 - unit @ unit.T
        if metric == "cosine"
        else [np.linalg.norm(points - point, axis=1) for point in points]
    )
    expected = ranked(
        range(asking),
        range(600),
        3,
        lambda a, b: None if a == b else round_score(dists[a][b]),
        lowest=True,
    )
    assert_close(actual, expected)
    assert 0 < shuffle_metrics["bytes"] < 22 * points.nbytes


def test_approximate_search_does_not_replicate_unclustered_vectors_to_most_cells(spark):
    points = np.random.default_rng(6).normal(size=(600, 200))
    k = 10
    df = create_local_table(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    with override_limits(spark, block_rows=60, pack_rows=16), shuffled(
        spark
    ) as shuffle_metrics:
        actual = dense.approximate_knn_join(df, k).collect()
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[k] for point in points
    ]
    assert (
        sum(row.score <= kth_distances[row.id] + 1e-6 for row in actual)
        >= 0.9 * len(points) * k
    )
    assert 0 < shuffle_metrics["bytes"] < 45 * points.nbytes


def test_cells_respect_size_and_radius_bounds_for_equidistant_vectors(spark):
    one_hot = np.eye(400).tolist()
    tree = PivotTree(
        stage(
            create_local_table(
                spark, enumerate(one_hot), "id long, vector array<double>"
            )
        ),
        cell_rows=30,
    )
    leaves = {
        node.id: node
        for level in tree.levels
        for node in level.frame.filter("leaf").collect()
    }
    members = tree.members.frame.collect()
    assert sorted(row.id for row in members) == list(range(400))
    assert (
        max(Counter(row.group for row in members).values()) <= 30
        and len(tree.levels) <= 5
    )
    assert all(
        math.dist(row.vector, leaves[row.group].vector)
        <= leaves[row.group].radius + 1e-9
        for row in members
    )
