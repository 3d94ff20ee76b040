"""Test that k-means with Ptolemaic bounds matches a reference Lloyd's algorithm in integer arithmetic."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from gamekin.llm.centroids import cluster_vectors, distance_lower_bounds, quantize
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import sort_rows, rows_of

COLUMNS = (
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid_sha256",
)


def reference_kmeans(
    rows: list[tuple], k: int, iterations: int, seed: int
) -> list[tuple]:
    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        diffs_by_cluster = (
            [a - b for a, b in zip(vector, centroid, strict=True)]
            for centroid in centroids
        )
        return min(
            (sum(diff * diff for diff in diffs), cluster_id)
            for cluster_id, diffs in enumerate(diffs_by_cluster)
        )

    def to_long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    shuffled_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in shuffled_rows[:k]]
    for _ in range(iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels, strict=True)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]
    assignments = [find_nearest_centroid(vector) for _, vector in rows]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return sort_rows(
        (
            vec_id,
            label,
            to_long_or_none(distance),
            to_long_or_none(inertias[label]),
            to_long_or_none(sum(inertias)),
            digests[label],
        )
        for (vec_id, _), (distance, label) in zip(rows, assignments, strict=True)
    )


def run_clustering(spark, rows: list[tuple], k: int, iterations: int):
    vectors = with_conflicting_columns(
        table(spark, rows, "vec_id long, vector array<long>")
    )
    assignments, clusters = cluster_vectors(vectors, k, iterations, seed=5)
    return assignments.join(clusters, "cluster")


def make_blobs(
    count: int, num_centers: int, spread: int, offset: int = 0
) -> list[tuple]:
    rng = random.Random(count)
    centers = [
        [offset + rng.randint(-1000, 1000) for _ in range(16)]
        for _ in range(num_centers)
    ]
    return [
        (
            vec_id,
            [x + rng.randint(-spread, spread) for x in centers[vec_id % num_centers]],
        )
        for vec_id in range(count)
    ]


CASES = {
    "ties on a grid": [(i, [i % 5 - 2, i // 5 % 5 - 2]) for i in range(100)],
    "points on a line, where the bounds are tight": [
        (i, [3 * (i % 41), 7 * (i % 41)]) for i in range(120)
    ],
    "far from the origin": make_blobs(90, 3, 900, offset=2**61),
    "distances beyond 64 bits": [
        *make_blobs(40, 3, 50),
        *((100 + i, [2**50 * (i - 4)] * 16) for i in range(9)),
    ],
    "copies, repeated and null ids": [(1, [4, 4])] * 40
    + [(1, [0, 9]), (None, [7, 7]), (None, [-3, 2]), (2, [4, 4])],
    "more vectors than are drawn from": [(i, [i % 97, i % 89]) for i in range(3000)],
    "too few ids below the first bar": [
        (i if i < 4 else None, [i % 31, i % 7]) for i in range(3000)
    ],
    "fewer vectors than centroids": [(1, [5]), (2, [5])],
    "no vectors": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_kmeans(spark, case):
    assert rows_of(
        run_clustering(spark, CASES[case], 6, 4), *COLUMNS
    ) == reference_kmeans(CASES[case], 6, 4, 5)


def test_prunes_most_distance_computations_on_clustered_data(spark):
    rows = make_blobs(600, 8, 60)
    result = run_clustering(spark, rows, 16, 3)
    assert rows_of(result, *COLUMNS) == reference_kmeans(rows, 16, 3, 5)
    assert np.mean(rows_of(result, "n_measured")) < 16 / 4


def test_lower_bound_never_exceeds_distance():
    points = np.random.default_rng(3).integers(
        -(10**7), 10**7, (300, 1)
    ) * np.array([3, 5, 11])
    distances = np.sqrt(np.square(points[:, None] - points).sum(axis=2).astype(float))
    bounds = distance_lower_bounds(
        distances[:, :5], distances[:, :5], distances[:5, :5]
    )
    assert (bounds <= distances).all() and np.median(
        bounds / np.maximum(distances, 1)
    ) > 0.999


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 0.0],
    ]
    embeddings = table(
        spark,
        enumerate([[0.5, -0.0001], *invalid_vectors]),
        "vec_id long, embedding array<float>",
    )
    assert rows_of(quantize(with_conflicting_columns(embeddings), 2, 1024)) == [
        (0, [512, -1])
    ]
