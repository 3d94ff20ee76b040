"""Nearest-neighbour search over sparse vectors, either exact or approximate with a measured recall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gamekin.metrics import COSINE, MIN_POSITIVE_SCORE, Metric
from gamekin.operators import blocks, descent
from gamekin.operators.search import (
    SelfMatchMode,
    calibration_sample,
    top_k_neighbors,
    rank_neighbors_per_search,
    rank_neighbors,
)
from gamekin.operators.tiles import block_rows
from gamekin.sources.workspace import Staged, checkpoint


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    metric: Metric,
    k: int,
    *,
    floor: float | None = None,
    itself: SelfMatchMode = "exclude",
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours as ``(id, rank, neighbor_id, score)``.

    Scores are rounded half up to six decimals before ranking, and ties resolve to the lower ``neighbor_id``. Items that
    share no feature with the query are also ranked, unless ``floor`` sets a worst acceptable score.
    """

    def search(
        distinct_queries: Staged, candidates: Staged, num_neighbors: int
    ) -> DataFrame:
        return blocks.search(
            None if queries is items else distinct_queries,
            candidates,
            [metric],
            num_neighbors,
            floor,
        )[0]

    return rank_neighbors(queries, items, k, search, sign=metric.sign, itself=itself)


def find_nearest_by_metric(
    items: DataFrame, metrics: Sequence[Metric], k: int
) -> list[DataFrame]:
    """Find exact nearest neighbours within ``items`` for each metric, in one search that compares each pair once."""

    def search_all_metrics(
        distinct_queries: Staged, candidates: Staged, num_neighbors: int
    ) -> list[tuple[DataFrame, int]]:
        results = blocks.search(None, candidates, metrics, num_neighbors)
        return [
            (neighbors, metric.sign)
            for neighbors, metric in zip(results, metrics, strict=True)
        ]

    return rank_neighbors_per_search(items, items, k, search_all_metrics)


def find_approximate_neighbors(
    items: DataFrame, k: int, recall: float = 0.9
) -> DataFrame:
    """Approximate ``find_nearest_neighbors`` within ``items`` by positive cosine similarity, at a target ``recall``.

    Scores are exact, and the search continues until the recall is reached on a sample whose neighbours are computed
    exactly. A table that fits in one block uses NN-descent. Across blocks, that would shuffle thousands of candidate
    pairs and dozens of copies per item, so larger tables search the blocks near each item instead.
    """

    def search(
        distinct_queries: Staged, candidates: Staged, num_neighbors: int
    ) -> DataFrame:
        (ground_truth,) = blocks.search(
            calibration_sample(distinct_queries),
            candidates,
            [COSINE],
            num_neighbors,
            MIN_POSITIVE_SCORE,
        )
        ground_truth = top_k_neighbors(ground_truth, num_neighbors, COSINE.sign)
        if candidates.rows > block_rows(candidates):
            return blocks.search_nearby_blocks(
                candidates,
                COSINE,
                num_neighbors,
                MIN_POSITIVE_SCORE,
                checkpoint(ground_truth),
                recall,
            )
        return descent.similar_pairs(candidates, num_neighbors, ground_truth, recall)

    return rank_neighbors(items, items, k, search, sign=COSINE.sign)
