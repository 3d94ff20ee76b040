"""Top-k search over a tile of sparse vectors, using MaxScore (Turtle and Flood, "Query evaluation", 1995).

A tile's posting lists are ordered by impact: their squared weight relative to the cost of traversing them. Low-impact
lists, such as those of common words, are skipped, and their contribution is bounded by a few norms per vector.
A pair is scored only if its partial product plus that bound reaches the threshold of one of its two rows.
Short vectors that already have k neighbours can skip most of a tile; ``gamekin.kernels.prefixes`` selects their pairs.

The ``asks`` column marks the rows that are queries in this tile, and ``floors`` holds their thresholds: the k-th entry
of each full top-k list found so far. *Closeness* is a score in millionths, negated for distances.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.effort import CounterFn
from gamekin.kernels import prefixes
from gamekin.kernels.arrays import (
    flatten_lists,
    concat_chunks,
    concat_ranges,
    to_millionths,
    nonzero_cells,
)
from gamekin.kernels.counts import COUNT_DTYPE, has_small_counts, count_products
from gamekin.kernels.sparse import (
    DENSE_SHARE,
    Entries,
    CandidateDotProducts,
    all_products,
    reindex_features,
)
from gamekin.metrics import COSINE, DOT, EUCLIDEAN, Metric

NEIGHBORS_SCHEMA = "id long, metric long, neighbor_id long, closeness double"
EMPTY_NEIGHBORS = pa.table(
    {name: np.empty(0, int) for name in ("id", "metric", "neighbor_id")}
    | {"closeness": np.empty(0)}
)
# Skipped posting lists may account for this fraction of the dot product needed to reach a typical row's threshold.
SKIPPED_SHARE = 0.15
# Until thresholds are known, neighbours are assumed to share this fraction of their squared weight.
ASSUMED_OVERLAP = 0.15
# Skipped posting lists are grouped into this many tiers, each with its own bound.
NUM_TIERS = 15
# Bounds are computed in single precision, so they are widened by far more than its relative error.
BOUND_MARGIN = 1e-5
# The metrics that ``prefixes`` can bound, and the minimum rows on a tile's larger side to make indexing worthwhile.
INDEXED_METRICS = frozenset({DOT, COSINE})
INDEXED_ROWS = 4096
_MAX_ID = np.iinfo(np.int64).max


class Ranking(NamedTuple):
    """Top-``k`` search under each of ``metrics``, identified by index, excluding scores worse than ``floor``."""

    metrics: Sequence[Metric]
    k: int
    floor: float | None
    count: CounterFn

    def within(self, block: pa.Table) -> pa.Table:
        """Find neighbours among a block's own rows. The result follows ``NEIGHBORS_SCHEMA``."""
        if len(block) >= 2 * INDEXED_ROWS and self._can_index(block):
            halves = block[: len(block) // 2], block[len(block) // 2 :]
            neighbors, kth_neighbors = self.best([self.within(half) for half in halves])
            return pa.concat_tables(
                [
                    neighbors,
                    self.between(
                        *(with_score_thresholds(half, kth_neighbors) for half in halves)
                    ),
                ]
            )
        block = block.sort_by("id")
        return pa.concat_tables(self._finds(block, block))

    def between(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Find each block's neighbours in the other block. The result follows ``NEIGHBORS_SCHEMA``."""
        left = left.sort_by("id")
        right = right.sort_by("id")
        index_results = []
        if (
            max(len(left), len(right)) >= INDEXED_ROWS
            and self._can_index(left)
            and self._can_index(right)
        ):
            left, right, index_results = self._through_index(left, right)
        left_non_queries = left.filter(pc.invert(left["asks"]))
        subtiles = (left.filter(left["asks"]), right), (
            right.filter(right["asks"]),
            left_non_queries,
        )
        scan_results = (
            neighbors
            for sides in subtiles
            if all(map(len, sides))
            for neighbors in self._finds(*sides)
        )
        return pa.concat_tables([EMPTY_NEIGHBORS, *index_results, *scan_results])

    def in_reach(self, left: pa.Table, right: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return both blocks, clearing ``asks`` where the other block's maximum weights rule out a better neighbour."""
        left_entries, right_entries, features = reindex_features(
            *(Entries.of(side, "features", "weights") for side in (left, right))
        )

        def prune_queries(
            rows: pa.Table,
            entries: Entries,
            candidates: pa.Table,
            candidate_entries: Entries,
        ) -> pa.Table:
            def sum_by_row(
                values: np.ndarray | None, side: Entries = entries
            ) -> np.ndarray:
                return np.bincount(side.rows, values, side.height).astype(float)

            if not pc.any(rows["asks"]).as_py():
                return rows
            max_weights = np.full(features, -1.0)
            np.maximum.at(
                max_weights,
                candidate_entries.features,
                np.abs(candidate_entries.weights),
            )
            impacts = max_weights[entries.features]
            can_improve = False
            weights = np.abs(entries.weights) * (impacts >= 0)
            num_shared = sum_by_row(impacts >= 0)
            sq_norm_range, size_range = (
                (stat.min(), stat.max())
                for stat in (
                    candidate_entries.squared_norms(),
                    sum_by_row(None, candidate_entries),
                )
            )
            weighted_stats = (
                sum_by_row(weights * impacts),
                sum_by_row(weights**2),
                entries.squared_norms(),
                sq_norm_range,
            )
            presence_stats = num_shared, num_shared, sum_by_row(None), size_range
            for metric_index, metric in enumerate(self.metrics):
                upper_bound = _closeness_upper_bound(
                    metric, *(presence_stats if metric.by_presence else weighted_stats)
                )
                can_improve |= _Lists(self, metric_index, rows, None).admits(
                    slice(None), upper_bound, pc.min(candidates["id"]).as_py()
                )
            return restrict_queries(rows, can_improve)

        return prune_queries(left, left_entries, right, right_entries), prune_queries(
            right, right_entries, left, left_entries
        )

    def best(self, finds: Sequence[pa.Table]) -> tuple[pa.Table, pa.Table]:
        """Merge neighbour tables, returning the top ``k`` per id and metric, and the k-th entry of each full list."""
        sort_keys = (
            ("id", "ascending"),
            ("metric", "ascending"),
            ("closeness", "descending"),
            ("neighbor_id", "ascending"),
        )
        neighbors = (
            pa.concat_tables([EMPTY_NEIGHBORS, *finds])
            .combine_chunks()
            .sort_by(sort_keys)
        )
        ids = neighbors["id"].to_numpy()
        metrics = neighbors["metric"].to_numpy()
        positions = np.arange(len(neighbors))
        is_group_start = (ids != np.roll(ids, 1)) | (metrics != np.roll(metrics, 1))
        ranks = positions - np.maximum.accumulate(positions * is_group_start)
        return neighbors.filter(ranks < self.k), neighbors.filter(ranks == self.k - 1)

    def _can_index(self, block: pa.Table) -> bool:
        is_eligible = (
            len(block)
            and "labels" not in block.column_names
            and INDEXED_METRICS.issuperset(self.metrics)
        )
        return bool(is_eligible) and prefixes.supports_prefix_filter(
            Entries.of(block, "features", "weights")
        )

    def _through_index(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[pa.Table, pa.Table, list[pa.Table]]:
        """Use the prefix index for queries whose top-k lists are full and have positive thresholds.

        Returns both blocks, with ``asks`` cleared for those queries, and the neighbours found.
        """
        blocks = (left, right)
        metric_indices = range(len(self.metrics))
        ids = [block["id"].to_numpy() for block in blocks]
        top_k_lists = [
            [
                _Lists(self, metric_index, blocks[side], ids[1 - side])
                for metric_index in metric_indices
            ]
            for side in (0, 1)
        ]
        uses_index = [
            np.all([top_k.ends_above_zero() for top_k in side], axis=0)
            for side in top_k_lists
        ]
        if not any(map(np.any, uses_index)):
            return left, right, []
        self.count(
            met=len(left) * len(right) - (~uses_index[0]).sum() * (~uses_index[1]).sum()
        )
        *sides, features = reindex_features(
            *(Entries.of(block, "features", "weights") for block in blocks)
        )
        sq_norms = [side.squared_norms() for side in sides]
        inverse_norms = [np.where(values > 0, values, 1) ** -0.5 for values in sq_norms]
        normalized = [
            s._replace(weights=s.weights * scale[s.rows])
            for s, scale in zip(sides, inverse_norms, strict=True)
        ]
        for metric_index, metric in enumerate(self.metrics):
            postings = prefixes.build_postings(
                *(normalized if metric == COSINE else sides), features
            )
            for query_side, item_side in ((0, 1), (1, 0)):
                top_k, exact_products = top_k_lists[query_side][metric_index], None
                min_scores = np.where(
                    uses_index[query_side], top_k.needed_scores(), np.inf
                )
                for rows, columns, bounds in prefixes.generate_candidate_pairs(
                    postings[query_side], postings[item_side], min_scores
                ):
                    is_candidate = top_k.admits(
                        rows, to_millionths(bounds), top_k.partner_ids[columns]
                    )
                    pair_keys = np.sort(
                        (rows * sides[item_side].height + columns)[is_candidate]
                    )
                    rows, columns = np.divmod(
                        pair_keys[np.diff(pair_keys, prepend=-1) > 0],
                        sides[item_side].height,
                    )
                    self.count(scored=len(rows))
                    exact_products = exact_products or CandidateDotProducts(
                        sides[query_side], sides[item_side]
                    )
                    pair_sq_norms = (
                        sq_norms[query_side][rows],
                        sq_norms[item_side][columns],
                    )
                    top_k.offer(
                        rows,
                        columns,
                        products_to_closeness(
                            metric, exact_products(rows, columns), *pair_sq_norms
                        ),
                    )
        neighbors = [top_k.finds() for side in top_k_lists for top_k in side]
        return (
            restrict_queries(left, ~uses_index[0]),
            restrict_queries(right, ~uses_index[1]),
            neighbors,
        )

    def _finds(self, left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        """Yield neighbour tables, reusing dot products across metrics with the same weights and both pair directions."""
        self.count(
            met=(
                len(left) * (len(left) + 1) // 2
                if left is right
                else len(left) * len(right)
            )
        )
        for by_presence in {metric.by_presence for metric in self.metrics}:
            metric_indices = [
                i
                for i, metric in enumerate(self.metrics)
                if metric.by_presence == by_presence
            ]
            left_lists = [
                _Lists(self, i, left, right["id"].to_numpy()) for i in metric_indices
            ]
            right_lists = (
                []
                if left is right
                else [
                    _Lists(self, i, right, left["id"].to_numpy())
                    for i in metric_indices
                ]
            )
            self._fill(
                left,
                right,
                by_presence,
                list(zip(left_lists, right_lists or left_lists, strict=True)),
            )
            yield from (top_k.finds() for top_k in left_lists + right_lists)

    def _fill(
        self,
        left: pa.Table,
        right: pa.Table,
        by_presence: bool,
        top_k_lists: list[tuple["_Lists", "_Lists"]],
    ) -> None:
        triangle = left is right
        right_has_queries = pc.any(right["asks"]).as_py()
        weight_column = None if by_presence else "weights"
        left_entries, right_entries, features = reindex_features(
            Entries.of(left, "features", weight_column),
            Entries.of(right, "features", weight_column),
        )
        has_labels = "labels" in left.column_names
        metrics = {left_top_k.metric for left_top_k, _ in top_k_lists}
        if (
            not has_labels
            and metrics <= {DOT, EUCLIDEAN}
            and has_small_counts(left_entries)
            and has_small_counts(right_entries)
        ):
            self._fill_by_counts(
                left_entries,
                right_entries,
                features,
                top_k_lists,
                triangle,
                right_has_queries,
            )
            return
        left_sq_norms = left_entries.squared_norms()
        right_sq_norms = right_entries.squared_norms()
        median_sq_norms = np.median(left_sq_norms), np.median(right_sq_norms)
        tiers = _assign_tiers(
            left_entries,
            right_entries,
            features,
            SKIPPED_SHARE
            * min(
                left_top_k.product_needed(*median_sq_norms)
                for left_top_k, _ in top_k_lists
            ),
        )
        skipped_products = CandidateDotProducts(
            left_entries.having(tiers >= 0), right_entries.having(tiers >= 0)
        )

        fits_float32 = (
            (side == 0) | (side > 1e-15) & (side < 1e15)
            for side in (left_sq_norms, right_sq_norms)
        )
        bound_dtype = np.float32 if all(map(np.all, fits_float32)) else np.float64
        left_tier_norms, right_tier_norms = (
            _tier_norms(side, tiers).astype(bound_dtype)
            for side in (left_entries, right_entries)
        )
        label_overlaps = has_labels and all_products(
            *(Entries.of(s, "labels", None) for s in (left, right)), triangle=triangle
        )

        for chunk, partial_products in all_products(
            left_entries.having(tiers < 0),
            right_entries.having(tiers < 0),
            triangle=triangle,
        ):
            column_slice = slice(partial_products.shape[1])
            allowed = next(label_overlaps)[1] == 0 if has_labels else None
            upper_bounds = left_tier_norms[chunk] @ right_tier_norms[column_slice].T
            upper_bounds += partial_products
            sq_norms = left_sq_norms[chunk, None], right_sq_norms[column_slice]
            approx_sq_norms = [side.astype(bound_dtype) for side in sq_norms]
            is_candidate = np.zeros(partial_products.shape, bool)
            for left_top_k, right_top_k in top_k_lists:
                left_top_k.foresee(
                    chunk, partial_products, sq_norms, bound_dtype, allowed
                )
                meets_threshold = (
                    np.less_equal if left_top_k.metric.is_distance else np.greater_equal
                )
                score_bounds = left_top_k.metric.from_products(
                    (
                        upper_bounds
                        if left_top_k is top_k_lists[-1][0]
                        else upper_bounds.copy()
                    ),
                    *approx_sq_norms,
                )
                is_candidate |= meets_threshold(
                    score_bounds,
                    left_top_k.lenient_floors(chunk).astype(bound_dtype)[:, None],
                )
                if right_has_queries:
                    is_candidate |= meets_threshold(
                        score_bounds,
                        right_top_k.lenient_floors(column_slice).astype(bound_dtype),
                    )
            if triangle:
                is_candidate[:, chunk] &= np.tri(len(is_candidate), dtype=bool)
            chunk_rows, columns = nonzero_cells(
                is_candidate & allowed if has_labels else is_candidate
            )
            rows = chunk_rows + chunk.start
            products = partial_products[chunk_rows, columns] + skipped_products(
                rows, columns
            )
            self._offer(
                top_k_lists,
                rows,
                columns,
                products,
                left_sq_norms[rows],
                right_sq_norms[columns],
            )

    def _fill_by_counts(
        self,
        left_entries: Entries,
        right_entries: Entries,
        features: int,
        top_k_lists: list,
        triangle: bool,
        right_has_queries: bool,
    ) -> None:
        """Score count vectors exactly: their integer products and squared distances cost less to compute than to bound."""
        left_sq_norms = left_entries.squared_norms()
        right_sq_norms = right_entries.squared_norms()
        left_int_sq_norms = left_sq_norms.astype(COUNT_DTYPE)
        right_int_sq_norms = right_sq_norms.astype(COUNT_DTYPE)
        for chunk, products in count_products(
            left_entries, right_entries, features, triangle
        ):
            column_slice = slice(products.shape[1])
            is_candidate = np.zeros(products.shape, bool)
            for left_top_k, right_top_k in top_k_lists:
                left_top_k.foresee(
                    chunk,
                    products,
                    (left_sq_norms[chunk, None], right_sq_norms[column_slice]),
                    np.float32,
                    None,
                )
                int_scores = products
                if left_top_k.metric.is_distance:
                    int_scores = products - right_int_sq_norms[column_slice]
                    int_scores += products
                    int_scores -= left_int_sq_norms[chunk, None]
                is_candidate |= (
                    int_scores
                    >= left_top_k.whole_floors(chunk, int_scores.dtype)[:, None]
                )
                if right_has_queries:
                    is_candidate |= int_scores >= right_top_k.whole_floors(
                        column_slice, int_scores.dtype
                    )
            if triangle:
                is_candidate[:, chunk] &= np.tri(len(is_candidate), dtype=bool)
            chunk_rows, columns = nonzero_cells(is_candidate)
            rows = chunk_rows + chunk.start
            self._offer(
                top_k_lists,
                rows,
                columns,
                products[chunk_rows, columns],
                left_sq_norms[rows],
                right_sq_norms[columns],
            )

    def _offer(
        self,
        top_k_lists: list,
        rows: np.ndarray,
        columns: np.ndarray,
        products: np.ndarray,
        *sq_norms,
    ) -> None:
        """Score each pair and submit it to the top-k lists of both of its rows."""
        self.count(scored=len(rows))
        for left_top_k, right_top_k in top_k_lists:
            closeness = products_to_closeness(
                left_top_k.metric, products.astype(float), *sq_norms
            )
            mirrored = rows != columns if left_top_k is right_top_k else slice(None)
            left_top_k.offer(rows, columns, closeness)
            right_top_k.offer(columns[mirrored], rows[mirrored], closeness[mirrored])


def restrict_queries(block: pa.Table, mask: np.ndarray) -> pa.Table:
    """Return the block with ``asks`` cleared for rows outside ``mask``."""
    return block.drop_columns("asks").append_column(
        "asks", pc.and_(block["asks"], pa.array(mask))
    )


def with_score_thresholds(block: pa.Table, kth_neighbors: pa.Table) -> pa.Table:
    """Return the block with ``floors`` set to the k-th neighbours that ``Ranking.best`` found for its rows."""
    ids = block["id"].to_numpy()
    query_ids = kth_neighbors["id"].to_numpy()
    list_type = block["floors"].type
    starts = np.searchsorted(query_ids, ids)
    ends = np.searchsorted(query_ids, ids, "right")
    matched = kth_neighbors.take(concat_ranges(starts, ends - starts)).drop_columns(
        "id"
    )
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matched.columns], matched.column_names
    )
    thresholds = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(ends - starts)), entries, list_type
    )
    return block.drop_columns("floors").append_column("floors", thresholds)


def score_candidate_cosines(
    left: pa.Table, right: pa.Table, count: CounterFn
) -> pa.Table:
    """Return cosine scores as ``(id, neighbor_id, score)`` for each left row and the right rows in its ``partners``."""
    left_entries = Entries.of(left, "features", "weights")
    right_entries = Entries.of(right, "features", "weights")
    candidate_ids, lengths = flatten_lists(left["partners"])
    rows = np.repeat(np.arange(len(left)), lengths)
    columns = np.asarray(pc.index_in(candidate_ids, right["id"]))
    count(met=len(rows), scored=len(rows))
    products = CandidateDotProducts(left_entries, right_entries)(rows, columns)
    closeness = products_to_closeness(
        COSINE,
        products,
        left_entries.squared_norms()[rows],
        right_entries.squared_norms()[columns],
    )
    return pa.table(
        {
            "id": left["id"].take(rows),
            "neighbor_id": candidate_ids,
            "score": closeness / 1e6,
        }
    )


def products_to_closeness(
    metric: Metric,
    products: np.ndarray,
    left_sq_norms: np.ndarray,
    right_sq_norms: np.ndarray,
) -> np.ndarray:
    """Convert dot products to closeness in place, given the squared norms."""
    closeness = to_millionths(
        metric.from_products(products, left_sq_norms, right_sq_norms)
    )
    return np.subtract(0, closeness, out=closeness) if metric.is_distance else closeness


class _Lists:
    """Per-row top-k lists for one block and one metric. Candidate ids must be sorted."""

    def __init__(
        self,
        ranking: Ranking,
        number: int,
        block: pa.Table,
        partner_ids: np.ndarray | None,
    ):
        self.number = number
        self.metric = ranking.metrics[number]
        self.k = ranking.k
        self.ids = block["id"]
        self.partner_ids = partner_ids
        min_closeness = (
            -np.inf
            if ranking.floor is None
            else self.metric.sign * np.rint(ranking.floor * 1e6)
        )
        self.floors = np.full(len(block), min_closeness)
        self.floor_ids = np.full(len(block), _MAX_ID)
        kth_neighbors = block["floors"].combine_chunks()
        metric_indices, ids, thresholds = map(
            np.asarray, kth_neighbors.flatten().flatten()
        )
        rows = np.asarray(kth_neighbors.value_parent_indices())[
            metric_indices == number
        ]
        self.floors[rows], self.floor_ids[rows] = (
            thresholds[metric_indices == number],
            ids[metric_indices == number],
        )
        self.floors[~block["asks"].to_numpy()] = np.inf
        self.found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.unsettled = 0

    def product_needed(self, left_sq_norm: float, right_sq_norm: float) -> float:
        """Estimate the dot product at which two vectors with these squared norms reach the median threshold."""
        thresholds = self.floors[np.isfinite(self.floors) & (self.floor_ids != _MAX_ID)]
        products = np.linspace(0, np.sqrt(left_sq_norm * right_sq_norm), 100)
        if not len(thresholds):
            return ASSUMED_OVERLAP * products[-1]
        return products[
            np.argmax(
                products_to_closeness(
                    self.metric, products.copy(), left_sq_norm, right_sq_norm
                )
                >= np.median(thresholds)
            )
        ]

    def admits(
        self, rows: np.ndarray | slice, closeness: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        thresholds = self.floors[rows]
        return (closeness > thresholds) | (closeness == thresholds) & (
            ids <= self.floor_ids[rows]
        )

    def lenient_floors(self, rows: slice) -> np.ndarray:
        """Return relaxed score thresholds that a pair's bound always meets if its rounded score qualifies."""
        thresholds = self.floors[rows] - 1
        return (
            thresholds
            * (1 - BOUND_MARGIN * np.sign(thresholds))
            * (self.metric.sign / 1e6)
        )

    def ends_above_zero(self) -> np.ndarray:
        """Return a mask of queries with a full list and a positive threshold, which requires a shared feature to meet."""
        return (
            (self.floor_ids != _MAX_ID) & (self.floors > 0) & np.isfinite(self.floors)
        )

    def needed_scores(self) -> np.ndarray:
        """Return, for each row, a score just below the smallest one that rounds to its threshold."""
        return (self.floors - 0.501) / 1e6

    def whole_floors(self, rows: slice, kind: np.dtype) -> np.ndarray:
        """Return the smallest integer dot product, or negated squared distance, that meets ``lenient_floors``."""
        thresholds = self.lenient_floors(rows)
        limits = np.iinfo(kind)
        int_thresholds = np.ceil(
            -thresholds * np.abs(thresholds) if self.metric.is_distance else thresholds
        )
        return int_thresholds.clip(limits.min, limits.max).astype(kind)

    def foresee(
        self,
        chunk: slice,
        partial_products: np.ndarray,
        sq_norms: tuple,
        bound_dtype: type,
        allowed: np.ndarray | None,
    ) -> None:
        """Seed thresholds for rows without a full list. Skipped posting lists can only increase the partial products."""
        num_buckets = 8 * self.k
        rows = np.flatnonzero(self.floor_ids[chunk] == _MAX_ID)
        if (bucket_size := partial_products.shape[1] // num_buckets) < 1 or not len(
            rows
        ):
            return
        left_sq_norms = sq_norms[0][rows]
        right_sq_norms = sq_norms[1][: num_buckets * bucket_size]
        products = partial_products[rows, : len(right_sq_norms)].astype(
            bound_dtype, copy=False
        )
        scores = self.metric.from_products(
            products,
            left_sq_norms.astype(bound_dtype),
            right_sq_norms.astype(bound_dtype),
        )
        arg_best = np.argmin if self.metric.is_distance else np.argmax
        columns = arg_best(
            scores.reshape(-1, num_buckets, bucket_size), axis=2
        ) + bucket_size * np.arange(num_buckets)
        lower_bounds = products_to_closeness(
            self.metric,
            partial_products[rows[:, None], columns].astype(float),
            left_sq_norms,
            right_sq_norms[columns],
        )
        if allowed is not None:
            lower_bounds[~allowed[rows[:, None], columns]] = -np.inf
        np.maximum.at(
            self.floors,
            rows + chunk.start,
            np.partition(lower_bounds, -self.k)[:, -self.k] - 2,
        )

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, closeness: np.ndarray
    ) -> None:
        accepted = np.flatnonzero(
            self.admits(rows, closeness, self.partner_ids[columns])
        )
        self.found.append((rows[accepted], columns[accepted], closeness[accepted]))
        self.unsettled += len(accepted)
        if self.unsettled > self.k * len(self.floors):
            self._settle()

    def finds(self) -> pa.Table:
        rows, columns, closeness = self._settle()
        fields = (
            self.ids.take(rows),
            np.full(len(rows), self.number),
            self.partner_ids[columns],
            closeness,
        )
        return pa.table(fields, ["id", "metric", "neighbor_id", "closeness"])

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate candidates, keep each row's top ``k``, and use the k-th entry of a full list as its threshold."""
        rows, columns, closeness = concat_chunks(self.found)
        distinct_scores, score_ranks = np.unique(-closeness, return_inverse=True)
        order = np.argsort(
            sort_keys := (rows * len(distinct_scores) + score_ranks)
            * len(self.partner_ids)
            + columns
        )
        order = order[np.diff(sort_keys[order], prepend=-1) > 0]
        counts = np.bincount(rows[order])
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        kth = order[ranks == self.k - 1]
        top_k = order[ranks < self.k]
        kth = kth[closeness[kth] >= self.floors[rows[kth]]]
        self.floors[rows[kth]], self.floor_ids[rows[kth]] = (
            closeness[kth],
            self.partner_ids[columns[kth]],
        )
        self.found, self.unsettled = [
            (rows[top_k], columns[top_k], closeness[top_k])
        ], 0
        return self.found[0]


def _assign_tiers(
    left: Entries, right: Entries, features: int, room: float
) -> np.ndarray:
    """Return each skipped feature's tier, or -1 for features that are traversed.

    The skipped features' total squared weight, averaged over rows, stays within the budget ``room``.
    """
    frequencies = [
        np.bincount(side.features, minlength=features) / side.height
        for side in (left, right)
    ]
    costs = np.minimum(frequencies[0] * frequencies[1], DENSE_SHARE)
    for side in (left, right):
        costs[side.features[side.weights < 0]] = 0
    mean_sq_weights = (
        sum(
            np.bincount(side.features, side.weights**2, features) / side.height
            for side in (left, right)
        )
        / 2
    )
    skippable = np.flatnonzero(costs)
    by_impact = skippable[np.argsort(mean_sq_weights[skippable] / costs[skippable])]
    cumulative_weights = np.cumsum(mean_sq_weights[by_impact])
    tiers = np.full(features, -1)
    within_budget = cumulative_weights < room
    tiers[by_impact[within_budget]] = np.minimum(
        cumulative_weights[within_budget] / room * NUM_TIERS, NUM_TIERS - 1
    )
    return tiers


def _tier_norms(side: Entries, tiers: np.ndarray) -> np.ndarray:
    """Return per-tier norms whose dot products bound the skipped features' by Cauchy-Schwarz, plus ``BOUND_MARGIN``."""
    skipped = side.having(tiers >= 0)
    sq_norms = np.bincount(
        skipped.rows * NUM_TIERS + tiers[skipped.features],
        skipped.weights**2,
        side.height * NUM_TIERS,
    )
    return np.sqrt(
        np.column_stack(
            [sq_norms.reshape(-1, NUM_TIERS), BOUND_MARGIN * side.squared_norms()]
        )
    )


def _closeness_upper_bound(
    metric: Metric,
    max_products: np.ndarray,
    shared_sq_norms: np.ndarray,
    sq_norms: np.ndarray,
    sq_norm_range,
) -> np.ndarray:
    """Return an upper bound on each row's closeness to any candidate whose squared norm lies in ``sq_norm_range``.

    The rows have squared norms ``sq_norms``, of which at most ``shared_sq_norms`` comes from features shared with the
    candidate, and no dot product exceeds ``max_products``. Under every metric the best candidate has the smallest norm,
    the largest norm, or the smallest norm that can attain both limits.
    """
    optimal_sq_norms = np.clip(
        np.minimum(
            shared_sq_norms,
            max_products**2 / np.where(shared_sq_norms > 0, shared_sq_norms, 1),
        ),
        *sq_norm_range,
    )
    candidate_sq_norms = np.stack(
        [
            np.full_like(optimal_sq_norms, sq_norm_range[0]),
            np.full_like(optimal_sq_norms, sq_norm_range[1]),
            optimal_sq_norms,
        ]
    )
    products = np.minimum(
        max_products, np.sqrt(shared_sq_norms * candidate_sq_norms)
    ) * (1 + 1e-13)
    return products_to_closeness(metric, products, sq_norms, candidate_sq_norms).max(
        axis=0
    )
