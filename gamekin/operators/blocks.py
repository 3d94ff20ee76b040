"""Exact nearest-neighbor search over sparse vectors with block-max pruning.

Items are sorted by their most frequent leading features and split into disjoint blocks of similar items. Each row
first searches its own block to set its score threshold, then searches the surrounding blocks in progressively wider
rounds (*waves*). The maximum weight of each feature in a block bounds the row's score in that block (Ding and Suel,
"Faster top-k document retrieval using block-max indexes", 2011), and the block is skipped unless that bound meets the
row's threshold. Thresholds tighten with each wave.

In a self-join, each pair of blocks is compared in a single tile that covers both directions and all metrics, so no
pair is compared twice. ``gamekin.kernels.impacts`` scores only the few pairs in a tile that could reach the top k.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin import effort
from gamekin.kernels.counts import MAX_MEAN_FEATURES
from gamekin.kernels.impacts import (
    NEIGHBORS_SCHEMA,
    INDEXED_METRICS,
    INDEXED_ROWS,
    Ranking,
)
from gamekin.limits import Limits
from gamekin.metrics import Metric
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.tiles import (
    Kernel,
    block_rows,
    compare_directly,
    compare_in_place,
)
from gamekin.operators.waves import (
    split_into_blocks,
    block_distance_for_recall,
    search_in_waves,
    with_empty_thresholds,
)
from gamekin.sources.workspace import Staged, checkpoint

# Number of a row's most frequent features used as its sort key.
NUM_SORT_FEATURES = 6
# Maximum multiplier on the row limit for indexed blocks. The byte limit is unchanged.
MAX_BLOCK_SCALE = 8
_FEATURE_BYTES = 16


def search(
    queries: Staged | None,
    items: Staged,
    metrics: Sequence[Metric],
    k: int,
    floor: float | None = None,
) -> list[DataFrame]:
    """Return, per metric, distinct ``(id, neighbor_id, score)`` rows that include each query's ``k`` nearest items.

    If ``queries`` is None, this is a self-join in which each item is also its own candidate. If either side fits in one
    block, there is nothing to prune and the sides are compared directly. Small query sets leave the items in place.
    """
    ranking = Ranking(tuple(metrics), k, floor, effort.make_work_counter())
    query_side = queries or items
    if any(side.rows <= block_rows(side) for side in (query_side, items)):
        sides = query_side.derive(
            with_empty_thresholds(query_side.frame)
        ), items.derive(with_empty_thresholds(items.frame, asks=False))
        has_few_queries = query_side.rows <= min(
            Limits.of(items.frame.sparkSession).pack_rows, block_rows(query_side)
        )
        compare = (
            compare_in_place
            if has_few_queries and items.rows > block_rows(items)
            else compare_directly
        )
        neighbors_df = compare(
            *sides, Kernel(ranking.between, NEIGHBORS_SCHEMA, counted_as=None)
        )
        neighbors_df = checkpoint(neighbors_df) if len(metrics) > 1 else neighbors_df
    else:
        neighbors_df = search_in_waves(
            queries,
            items,
            *_assign_blocks(queries, items, _block_scale_factor(items, metrics)),
            ranking
        )
    return [
        _filter_by_metric(neighbors_df, metric_index, metric)
        for metric_index, metric in enumerate(metrics)
    ]


def search_nearby_blocks(
    items: Staged,
    metric: Metric,
    k: int,
    floor: float,
    ground_truth_df: DataFrame,
    recall: float,
) -> DataFrame:
    """Run an approximate self-join ``search``, scanning just enough blocks for ``recall`` on a ground-truth sample."""
    (assignments_df, num_blocks), ranking = _assign_blocks(None, items), Ranking(
        (metric,), k, floor, effort.make_work_counter()
    )
    max_block_distance = block_distance_for_recall(
        assignments_df, num_blocks, ground_truth_df, recall
    )
    return _filter_by_metric(
        search_in_waves(
            None, items, assignments_df, num_blocks, ranking, max_block_distance
        ),
        0,
        metric,
    )


def _filter_by_metric(
    neighbors_df: DataFrame, number: int, metric: Metric
) -> DataFrame:
    score = F.abs("closeness") if metric.is_distance else F.col("closeness")
    return neighbors_df.filter(F.col("metric") == number).select(
        "id", "neighbor_id", (score / 1e6).alias("score")
    )


def _block_scale_factor(items: Staged, metrics: Sequence[Metric]) -> int:
    """Return the multiplier for the number of rows per block.

    An indexed tile's cost is dominated by rows rather than pairs, so blocks grow as long as each core still gets one.
    """
    has_short_vectors = items.bytes <= items.rows * MAX_MEAN_FEATURES * _FEATURE_BYTES
    if (
        not has_short_vectors
        or "labels" in items.frame.columns
        or not INDEXED_METRICS.issuperset(metrics)
    ):
        return 1
    num_cores = items.frame.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            items.rows // (num_cores * max(block_rows(items), INDEXED_ROWS)),
            MAX_BLOCK_SCALE,
        ),
    )


def _assign_blocks(
    queries: Staged | None, items: Staged, scale_factor: int = 1
) -> tuple[DataFrame, int]:
    """Return ``(id, is_item, room, block)`` rows and the block count. Blocks are capped by item rows and bytes."""
    limits = Limits.of(items.frame.sparkSession)
    min_row_bytes = max(limits.block_bytes // (limits.block_rows * scale_factor), 1)
    row_bytes = F.greatest(F.size("features") * _FEATURE_BYTES, F.lit(min_row_bytes))

    def explode_leading_features(side: Staged, is_item: bool) -> DataFrame:
        feature = F.explode_outer(F.slice("features", 1, F.col("lead"))).alias(
            "feature"
        )
        return side.frame.select(
            "id", F.lit(is_item).alias("is_item"), row_bytes.alias("room"), feature
        )

    features_df = explode_leading_features(items, True)
    frequencies_df = (
        features_df.groupBy("feature")
        .agg((-F.count("*")).alias("rarity"))
        .filter("rarity < -1")
    )
    features_df = (
        features_df
        if queries is None
        else features_df.union(explode_leading_features(queries, False))
    )
    shared_feature = F.when(F.col("rarity").isNotNull(), F.struct("rarity", "feature"))
    top_features = F.slice(
        F.sort_array(F.collect_list(shared_feature)), 1, NUM_SORT_FEATURES
    ).alias("commonest")
    keyed_df = (
        skew_aware_join(features_df, frequencies_df, "feature", "left")
        .groupBy("id", "is_item", "room")
        .agg(top_features)
    )
    # Near-duplicates tie on score, and the lowest ids win. Hashing spreads those ids across blocks to avoid a full scan.
    keyed_df = checkpoint(keyed_df.withColumn("lot", F.xxhash64("id")))
    assignments_df, num_blocks = split_into_blocks(
        keyed_df,
        ["commonest", "lot", "is_item"],
        F.col("room") * F.col("is_item").cast("int"),
    )
    return assignments_df.select("id", "is_item", "room", "block"), num_blocks
