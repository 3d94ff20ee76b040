"""Exact k-means on integer vectors, using Ptolemy's inequality to prune candidate centroids.

For any four points of a Euclidean space, ``|xc| |pq| >= abs(|xp| |cq| - |xq| |cp|)`` (Hetland, "Ptolemaic indexing",
2015). The pivots ``p`` and ``q`` are fixed, so each vector's distances to them are computed once. Every pair of pivots
then gives a lower bound on its distance to any centroid without reading its components. Bounds are rounded down and
distances to the remaining centroids use integer arithmetic, so the result matches Lloyd's algorithm exactly.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import flatten_lists, row_chunks
from gamekin.sources.workspace import create_local_table, checkpoint_to_parquet

# Well above the relative floating-point error of the few square roots, products and quotients in a bound.
ROUNDING_TOLERANCE = 2.0**-46
# Number of sampled vectors to select the pivots from.
PIVOT_CANDIDATES = 256
# Centroids are serialized with every task, so cap their total number of components.
MAX_CENTROID_CELLS = 1 << 22
_LONG_LIMIT = 1 << 63


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``. Distances and sums that overflow 64 bits are null.

    Attributes:
        members: ``(vec_id, cluster, distance, n_measured)``: the squared distance to the assigned centroid, and the
            number of exact distance computations needed to find it.
        clusters: ``(cluster, centroid, size, cluster_inertia, inertia, centroid_sha256)``: the per-cluster and overall
            sums of squared distances, and a digest of the comma-separated components. At most ``k`` rows.
    """

    members: DataFrame
    clusters: DataFrame


def quantize(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, where ``vector`` is ``embedding`` multiplied by ``scale`` and rounded down.

    Drops embeddings that are null, have the wrong length, or contain a component that is null, non-finite or
    overflows 64 bits after scaling. Other columns are ignored.
    """
    scaled_df = embeddings.select(
        "vec_id",
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
    )
    in_range = F.forall(
        "scaled", lambda x: F.coalesce(F.abs(x) < float(_LONG_LIMIT), F.lit(False))
    )
    valid_df = scaled_df.filter((F.size("scaled") == dimensions) & in_range)
    return valid_df.select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, *, seed: int = 0, pivots: int = 8
) -> Clustering:
    """Run k-means on the output of ``quantize``.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``seed:vec_id``. Each round assigns every
    vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the mean of its vectors,
    rounded down. Empty clusters keep their centroid. A final assignment follows the last round. Only per-task partial
    sums are shuffled, so skewed cluster sizes are safe.

    Rows are not deduplicated. During initialization, duplicate ids are ordered by vector and null ids sort last.
    Fewer than ``k`` vectors yield one centroid per vector, and empty input yields two empty DataFrames.
    """
    if k < 1 or rounds < 0 or pivots < 2:
        raise ValueError(
            f"Need k >= 1, rounds >= 0 and pivots >= 2, not {k}, {rounds} and {pivots}"
        )
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector")
    if any(k * len(row.vector) > MAX_CENTROID_CELLS for row in vectors.take(1)):
        raise ValueError(
            f"{k} centroids would have more than {MAX_CENTROID_CELLS} components"
        )
    sample = _sample_by_hash(vectors, max(k, PIVOT_CANDIDATES), seed)
    pivot_vectors = _select_farthest_first(sample[:PIVOT_CANDIDATES], pivots)
    centroids = sample[:k].copy()

    schema = "vec_id long, vector array<long>, to_pivots array<double>"
    indexed_df = checkpoint_to_parquet(
        vectors.mapInArrow(partial(_with_pivot_distances, pivots=pivot_vectors), schema)
    )
    for _ in range(rounds):
        new_centroids = _update_centroids(
            indexed_df, _CentroidAssigner(centroids, pivot_vectors)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    schema = "vec_id long, cluster int, distance long, n_measured long"
    members_df = checkpoint_to_parquet(
        indexed_df.mapInArrow(
            _CentroidAssigner(centroids, pivot_vectors).members, schema
        )
    )
    return Clustering(members_df, _summarize_clusters(members_df, centroids))


class _CentroidAssigner(NamedTuple):
    """Assigns vectors to their nearest centroids using precomputed pivot distances."""

    centroids: np.ndarray
    pivots: np.ndarray

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, labels, sq_distances, n_measured in self._assigned(batches):
            fits_int64 = sq_distances < _LONG_LIMIT
            distance = pa.array(
                np.where(fits_int64, sq_distances, 0).astype(np.int64), mask=~fits_int64
            )
            columns = [ids, labels.astype(np.int32), distance, n_measured]
            yield pa.record_batch(
                columns, ["vec_id", "cluster", "distance", "n_measured"]
            )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial sums ``(cluster, place, total, size)`` for each dimension of each cluster in the partition."""
        totals = np.zeros(self.centroids.shape, object)
        sizes = np.zeros(len(self.centroids), np.int64)
        for _, vectors, labels, _, _ in self._assigned(batches):
            order = np.argsort(labels)
            unique_labels, starts, counts = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            dtype = (
                np.int64 if len(vectors) * _max_abs(vectors) < _LONG_LIMIT else object
            )
            totals[unique_labels] += np.add.reduceat(
                vectors[order].astype(dtype), starts
            ).astype(object)
            sizes[unique_labels] += counts
        if sizes.any():
            clusters, dims = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
            decimal_totals = pa.array(
                totals[clusters, dims].tolist(), pa.decimal128(38)
            )
            yield pa.record_batch(
                [clusters, dims, decimal_totals, sizes[clusters]],
                ["cluster", "place", "total", "size"],
            )

    def _assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        centroid_distances = _distances(self.centroids, self.pivots)
        pivot_distances = _distances(self.pivots, self.pivots)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in row_chunks(len(batch), max(self.centroids.shape))
        ):
            vectors = _to_matrix(chunk["vector"])
            bounds = distance_lower_bounds(
                _to_matrix(chunk["to_pivots"]), centroid_distances, pivot_distances
            )
            yield chunk["vec_id"], vectors, *self._nearest(vectors, bounds)

    def _nearest(
        self, vectors: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search centroids by ascending lower bound, stopping once a bound exceeds the best distance so far."""
        order = np.argsort(bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        vectors, centroids = _widen_on_overflow(vectors, self.centroids)
        nearest = order[:, 0].copy()
        n_measured = np.ones(len(vectors), np.int64)
        min_sq_dist = _squared_distances(vectors, centroids[nearest])
        for rank in range(1, len(centroids)):
            rows = np.flatnonzero(
                bounds[:, rank]
                <= np.sqrt(min_sq_dist.astype(float)) * (1 + ROUNDING_TOLERANCE)
            )
            if not len(rows):
                break
            candidates = order[rows, rank]
            sq_dist = _squared_distances(vectors[rows], centroids[candidates])
            is_better = (sq_dist < min_sq_dist[rows]) | (
                sq_dist == min_sq_dist[rows]
            ) & (candidates < nearest[rows])
            nearest[rows[is_better]], min_sq_dist[rows[is_better]] = (
                candidates[is_better],
                sq_dist[is_better],
            )
            n_measured[rows] += 1
        return nearest, min_sq_dist, n_measured


def distance_lower_bounds(
    left_distances: np.ndarray, right_distances: np.ndarray, pivot_distances: np.ndarray
) -> np.ndarray:
    """Compute pairwise distance lower bounds for two point sets from point-to-pivot and pivot-to-pivot distances."""
    bounds = np.zeros((len(left_distances), len(right_distances)))
    for p, q in combinations(range(len(pivot_distances)), 2):
        pq = np.outer(left_distances[:, p], right_distances[:, q])
        qp = np.outer(left_distances[:, q], right_distances[:, p])
        np.maximum(
            bounds,
            (np.abs(pq - qp) - ROUNDING_TOLERANCE * (pq + qp)) / pivot_distances[p, q],
            out=bounds,
        )
    return bounds


def _sample_by_hash(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """Return the ``count`` vectors with the lowest hashes, in hash order.

    A hash threshold prefilters the input to a small multiple of ``count``; otherwise every task would send its own top
    rows to be merged. The threshold is raised if duplicate or null ids leave too few rows below it.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    fraction = 2 * count / max(vectors.count(), 1)
    while True:
        candidates_df = (
            vectors.filter(id_hash < f"{int(fraction * 2**64):016x}")
            if fraction < 1
            else vectors
        )
        sampled_rows = candidates_df.orderBy(id_hash.asc_nulls_last(), "vector").take(
            count
        )
        if len(sampled_rows) == count or fraction >= 1:
            return np.array([row.vector for row in sampled_rows], np.int64)
        fraction *= 16


def _update_centroids(indexed_df: DataFrame, assigner: _CentroidAssigner) -> np.ndarray:
    sums_df = indexed_df.mapInArrow(
        assigner.sums, "cluster long, place long, total decimal(38), size long"
    )
    new_centroids = assigner.centroids.copy()
    for cluster, dim, total, size in (
        sums_df.groupBy("cluster", "place").agg(F.sum("total"), F.sum("size")).collect()
    ):
        new_centroids[cluster, dim] = int(total) // size
    return new_centroids


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    capped_distance = F.coalesce(
        F.col("distance").cast("decimal(38)"),
        F.lit(str(_LONG_LIMIT)).cast("decimal(38)"),
    )
    stats = (
        members_df.groupBy("cluster")
        .agg(F.count("*"), F.sum(capped_distance))
        .collect()
    )
    sizes = {row[0]: row[1] for row in stats}
    sums = {row[0]: int(row[2]) for row in stats}

    def build_row(cluster: int, centroid: list[int]) -> tuple:
        inertias = (
            total if total < _LONG_LIMIT else None
            for total in (sums.get(cluster, 0), sum(sums.values()))
        )
        digest = sha256(",".join(map(str, centroid)).encode()).hexdigest()
        return cluster, centroid, sizes.get(cluster, 0), *inertias, digest

    schema = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long, centroid_sha256 string"
    return create_local_table(
        members_df.sparkSession,
        (build_row(*entry) for entry in enumerate(centroids.tolist())),
        schema,
    )


def _select_farthest_first(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct vectors by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances(candidates, candidates[selected[-1:]])[:, 0]
        )
    return candidates[selected]


def _with_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        distances = _distances(_to_matrix(batch["vector"]), pivots).reshape(-1)
        offsets = np.arange(0, len(distances) + 1, len(pivots), dtype=np.int32)
        yield batch.append_column(
            "to_pivots", pa.ListArray.from_arrays(offsets, distances)
        )


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from exact squared distances, so each is accurate to one or two ULPs."""
    vectors, pivots = _widen_on_overflow(vectors, pivots)
    return np.sqrt(
        np.array([_squared_distances(vectors, pivot) for pivot in pivots], float).T
    )


def _widen_on_overflow(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to Python integers if a squared distance between them could overflow int64."""
    if left.shape[-1] * (_max_abs(left) + _max_abs(right)) ** 2 < _LONG_LIMIT:
        return left, right
    return left.astype(object), right.astype(object)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left - right).sum(axis=1)


def _max_abs(vectors: np.ndarray) -> int:
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)
