"""Dense vector distance kernels: k-nearest neighbours within a tile, and pivot-based space partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.kernels.arrays import (
    top_k_per_row,
    closeness_thresholds,
    flatten_lists,
    concat_chunks,
    row_chunks,
    to_millionths,
    nonzero_cells,
)
from gamekin.kernels.impacts import EMPTY_NEIGHBORS, Ranking
from gamekin.metrics import COSINE

# Relative tolerance for treating distances as equal. It is well above their floating-point error.
TOLERANCE = 1e-9
# A row this much further away may still tie once its Euclidean or cosine distance is rounded.
ROUNDING_MARGIN = 2e-3
CENTRING_PASSES = 4


class DenseRanking(Ranking):
    """A ``Ranking`` of dense vectors by a single metric, Euclidean or cosine distance, without block pruning."""

    def within(self, block: pa.Table) -> pa.Table:
        return self._nearest(block, block)

    def between(self, left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [self._nearest(left, right), self._nearest(right, left)]
        )

    def in_reach(self, left: pa.Table, right: pa.Table) -> tuple[pa.Table, pa.Table]:
        return left, right

    def _nearest(self, rows: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries := rows.filter(rows["asks"])):
            return EMPTY_NEIGHBORS
        self.count(met=len(queries) * len(items))
        has_threshold = np.asarray(pc.list_value_length(queries["floors"])) > 0
        kth_neighbors = (
            queries["floors"]
            .combine_chunks()
            .flatten()
            .take(pa.array(np.cumsum(has_threshold) - 1, mask=~has_threshold))
        )
        _, ids, closeness = kth_neighbors.flatten()
        bounded_queries = queries.append_column(
            "floor", pc.divide(closeness, -1e6)
        ).append_column("floor_id", ids)
        neighbors = nearest_in_tile(
            bounded_queries, items, COSINE in self.metrics, self.k
        )
        closeness = 0 - np.rint(neighbors["score"].to_numpy() * 1e6)
        fields = [
            neighbors["id"],
            np.zeros(len(neighbors), int),
            neighbors["neighbor_id"],
            closeness,
        ]
        return pa.table(fields, schema=EMPTY_NEIGHBORS.schema)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to the matching row indices and a matrix of their vectors."""
    values, lengths = flatten_lists(vectors)
    groups = {}
    for dimension in np.unique(lengths).tolist():
        mask = lengths == dimension
        groups[dimension] = np.flatnonzero(mask), values[
            np.repeat(mask, lengths)
        ].reshape(-1, dimension)
    return groups


def nearest_in_tile(
    queries: pa.Table, items: pa.Table, on_sphere: bool, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest items of equal dimension: cosine distance if ``on_sphere``, else Euclidean."""
    items = items.sort_by("id")
    candidates = group_by_dimension(items["vector"])
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for dimension, (query_rows, query_vectors) in group_by_dimension(
        queries["vector"]
    ).items():
        if dimension not in candidates:
            continue
        item_rows, item_vectors = candidates[dimension]
        thresholds = closeness_thresholds(
            queries, items["id"].to_numpy()[item_rows], sign=-1
        )
        for chunk, distances in (
            _cosine_distances(query_vectors, item_vectors)
            if on_sphere
            else _euclidean_distances(query_vectors, item_vectors)
        ):
            closeness = np.negative(to_millionths(distances), out=distances)
            rows, columns = top_k_per_row(closeness, k, thresholds[query_rows[chunk]])
            results.append(
                (
                    query_rows[chunk][rows],
                    item_rows[columns],
                    -closeness[rows, columns] / 1e6,
                )
            )
    rows, columns, scores = concat_chunks(results)
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "neighbor_id": items["id"].take(columns),
            "score": scores,
        }
    )


def select_pivots(sample: pa.Table, max_cell_rows: int, max_pivots: int) -> pa.Table:
    """Return one node's pivots as ``(group, place, vector, family)``, using a few k-means iterations on its sample.

    A node is ``stuck`` if splitting by distance barely separated it from its parent. It gets identical pivots, so its
    rows are split by the ``lot`` tie-breaker instead.
    """
    node = sample.drop_columns("vector").slice(0, 1).to_pylist()[0]
    ((_, vectors),) = group_by_dimension(sample.sort_by("rank")["vector"]).values()
    num_pivots = (
        1
        if node["size"] <= max_cell_rows
        else min(
            -(-2 * node["size"] // max(max_cell_rows, 1)), max_pivots, len(vectors)
        )
    )
    pivots = (
        np.tile(vectors.mean(axis=0), (num_pivots, 1))
        if node["stuck"]
        else vectors[:num_pivots].copy()
    )
    for _ in range(0 if node["stuck"] else CENTRING_PASSES):
        assignments = np.concatenate(
            [
                distances.argmin(axis=1)
                for _, distances in _euclidean_distances(vectors, pivots)
            ]
        )
        for cluster in np.unique(assignments):
            pivots[cluster] = vectors[assignments == cluster].mean(axis=0)
    groups = np.full(num_pivots, node["group"])
    parent_sizes = np.full(num_pivots, node["size"])
    return pa.table(
        {
            "group": groups,
            "place": np.arange(num_pivots),
            "vector": list(pivots),
            "family": parent_sizes,
        }
    )


def nearest_pivots(rows: pa.Table, pivots: pa.Table) -> pa.Table:
    """Return ``(id, group, distance)`` for each row's nearest pivot, breaking ties with the ``lot`` column."""
    pivots, results = pivots.sort_by("id"), []
    for chunk, distances in _euclidean_distances(_to_matrix(rows), _to_matrix(pivots)):
        tie_counts = np.cumsum(
            distances <= distances.min(axis=1, keepdims=True) * (1 + TOLERANCE), axis=1
        )
        assignments = (
            tie_counts
            > rows["lot"].to_numpy()[chunk, None] % np.maximum(tie_counts[:, -1:], 1)
        ).argmax(axis=1)
        results.append(
            (assignments, distances[np.arange(len(assignments)), assignments])
        )
    assignments, distances = concat_chunks(results)
    return pa.table(
        {
            "id": rows["id"],
            "group": pivots["id"].take(assignments),
            "distance": distances,
        }
    )


def children_in_reach(queries: pa.Table, children: pa.Table, k: int) -> pa.Table:
    """Return ``(id, group, leaf, distance, reach)`` for a node's children within each query's search radius, ``reach``.

    Children are pruned by their bounding radius and by the hyperplane bisecting their pivot and the query's nearest
    pivot. A child with at least ``k`` rows also caps the search radius at its pivot distance plus its own radius.
    """
    pivots = _to_matrix(children)
    radii = children["radius"].to_numpy()
    has_k_rows = children["size"].to_numpy() >= k
    pivot_distances = np.vstack(
        [distances for _, distances in _euclidean_distances(pivots, pivots)]
    )
    query_radii = queries["reach"].fill_null(np.inf).to_numpy()
    results = []
    slack = 1 + 10 * TOLERANCE
    for chunk, distances in _euclidean_distances(_to_matrix(queries), pivots):
        upper_bound = (distances + radii).min(
            axis=1, where=has_k_rows, initial=1e150
        ) * slack + ROUNDING_MARGIN
        search_radius = np.minimum(query_radii[chunk], upper_bound)[:, None]
        squared_gap = distances**2 - slack * distances.min(axis=1, keepdims=True) ** 2
        beyond_hyperplane = (
            squared_gap
            > 2 * slack * pivot_distances[distances.argmin(axis=1)] * search_radius
        )
        rows, columns = nonzero_cells(
            (distances <= (radii + search_radius) * slack) & ~beyond_hyperplane
        )
        results.append(
            (
                rows + chunk.start,
                columns,
                distances[rows, columns],
                search_radius[rows, 0],
            )
        )
    rows, columns, distances, search_radius = concat_chunks(results)
    nodes = {
        "group": children["id"].take(columns),
        "leaf": children["leaf"].take(columns),
    }
    return pa.table(
        {
            "id": queries["id"].take(rows),
            **nodes,
            "distance": distances,
            "reach": search_radius,
        }
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["vector"])[0].reshape(rows.num_rows, -1)


def _cosine_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for chunk in row_chunks(len(left), len(right)):
        yield chunk, 1 - left[chunk] @ right.T


def _euclidean_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    left_sq_norms = (left**2).sum(axis=1, keepdims=True)
    right_sq_norms = (right**2).sum(axis=1)
    for chunk in row_chunks(len(left), len(right)):
        squared = (-2 * left[chunk]) @ right.T
        squared += left_sq_norms[chunk]
        squared += right_sq_norms
        # Recompute very close pairs directly, since the expanded form suffers from catastrophic cancellation.
        rows, columns = nonzero_cells(squared < 1e-4 * left_sq_norms[chunk])
        for batch in row_chunks(len(rows), left.shape[1]):
            diffs = left[chunk][rows[batch]] - right[columns[batch]]
            squared[rows[batch], columns[batch]] = (diffs**2).sum(axis=1)
        yield chunk, np.sqrt(squared, out=squared)
