"""Shared nearest-neighbor search logic: deduplicating inputs and merging tile results into ranked lists."""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin.concurrency import run_concurrently
from gamekin.limits import Limits
from gamekin.operators.joins import skew_aware_join, size_aware_join
from gamekin.operators.ranking import top_k
from gamekin.sources.workspace import Staged, checkpoint, stage

NEIGHBOR_SCHEMA = "id long, neighbor_id long, score double"
# Number of queries that an approximate search answers exactly to measure its recall.
CALIBRATION_QUERIES = 256

SelfMatchMode = Literal["exclude", "keep", "drop_first"]
# Takes distinct queries, candidate items and a depth, and returns NEIGHBOR_SCHEMA rows with no duplicate pairs.
SearchFn = Callable[[Staged, Staged, int], DataFrame]
# Like SearchFn, but returns several rankings, each with its score sign.
MultiSearchFn = Callable[[Staged, Staged, int], list[tuple[DataFrame, int]]]


def rank_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    search_fn: SearchFn,
    *,
    sign: int,
    itself: SelfMatchMode = "exclude",
) -> DataFrame:
    """Run a search and return ``(id, rank, neighbor_id, score)``, breaking ties by lowest ``neighbor_id``.

    Rows that differ only in ``id`` are duplicates. Each duplicate group is queried once and contributes only as
    many candidates as can appear in a neighbor list.

    Args:
        sign: 1 if higher scores are closer, -1 if lower ones are.
        itself: How to handle self-matches. ``'exclude'`` omits the item with the query's ID, ``'keep'`` ranks it
            like any other, and ``'drop_first'`` ranks it and then drops whichever item ranks first.
    """
    return rank_neighbors_per_search(
        queries, items, k, lambda *args: [(search_fn(*args), sign)], itself
    )[0]


def rank_neighbors_per_search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    multi_search_fn: MultiSearchFn,
    itself: SelfMatchMode = "exclude",
) -> list[DataFrame]:
    """Like ``rank_neighbors``, but run several searches over the same rows and deduplicate the inputs only once."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    depth = k if itself == "keep" else k + 1
    if queries is items:
        candidates = stage(select_first_duplicates(items, depth))
        distinct = candidates.derive(candidates.frame.filter("rank = 1"))
    else:
        candidates, distinct = run_concurrently(
            items.sparkSession,
            lambda: stage(select_first_duplicates(items, depth)),
            lambda: stage(select_first_duplicates(queries, 1)),
        )
    rankings = [
        top_k_neighbors(matches, depth, sign)
        for matches, sign in multi_search_fn(
            _drop_dedup_columns(distinct), _drop_dedup_columns(candidates), depth
        )
    ]
    jobs = (
        partial(_expand_to_duplicates, best, distinct, queries, k, itself)
        for best in rankings
    )
    return run_concurrently(items.sparkSession, *jobs)


def _expand_to_duplicates(
    best: DataFrame, distinct: Staged, queries: DataFrame, k: int, itself: SelfMatchMode
) -> DataFrame:
    """Join each query to its duplicate group's neighbor list. The join shuffles only lists shared by duplicates."""
    entry = F.struct("rank", "neighbor_id", "score")
    neighbor_lists = best.groupBy("id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    searched_digests = distinct.frame.select("id", "digest")
    query_digests = queries.select("id", digest(queries).alias("digest"))
    neighbor_lists = stage(neighbor_lists.join(searched_digests, "id"))
    if neighbor_lists.bytes <= Limits.of(queries.sparkSession).broadcast_bytes:
        results = query_digests.join(
            F.broadcast(neighbor_lists.frame.drop("id")), "digest"
        )
    else:
        duplicates = checkpoint(query_digests.exceptAll(searched_digests))
        shared_lists = size_aware_join(
            neighbor_lists.frame.drop("id"),
            duplicates.select("digest").distinct(),
            "digest",
            "left_semi",
        )
        results = neighbor_lists.frame.unionByName(
            skew_aware_join(duplicates, shared_lists, "digest")
        )

    entries = F.col("entries")
    if itself == "exclude":
        entries = F.filter(entries, lambda entry: entry["neighbor_id"] != F.col("id"))
    exploded_df = results.select(
        "id", F.posexplode(F.slice(entries, 2 if itself == "drop_first" else 1, k))
    )
    return exploded_df.select(
        "id",
        (F.col("pos") + 1).cast("long").alias("rank"),
        "col.neighbor_id",
        "col.score",
    )


def top_k_neighbors(matches: DataFrame, depth: int, sign: int) -> DataFrame:
    """Return the ``depth`` nearest matches for each query, with their ``rank``."""
    return top_k(
        matches,
        ["id"],
        [F.desc("score") if sign > 0 else F.asc("score"), "neighbor_id"],
        depth,
    )


def get_score_thresholds(best: DataFrame, depth: int) -> DataFrame:
    """Return the threshold that a new match must beat, as ``(id, floor, floor_id)``.

    The threshold is the last entry of each full list from ``top_k_neighbors``.
    """
    return best.filter(F.col("rank") == depth).selectExpr(
        "id", "score AS floor", "neighbor_id AS floor_id"
    )


def sample_by_hash(table: Staged, count: int, seed: str) -> DataFrame:
    """Return a deterministic pseudo-random sample: the ``count`` rows with the lowest ``id`` hashes."""
    sample_key = _hash_uniform(seed)
    # Pre-filter with a wide margin so that each task does not send its own ``count`` rows to the final sort.
    return (
        table.frame.filter(sample_key * table.rows <= 8 * count + 64)
        .orderBy(sample_key, "id")
        .limit(count)
    )


def calibration_sample(queries: Staged) -> Staged:
    """Sample the queries used to tune an approximate search."""
    return stage(sample_by_hash(queries, CALIBRATION_QUERIES, "calibration"))


def weighted_sample(queries: Staged, weight_col: str) -> Staged:
    """Like ``calibration_sample``, but sample in proportion to the positive ``weight_col``, which is then dropped.

    Each row's key is an exponential variate divided by its weight, and the smallest keys are selected (Efraimidis and
    Spirakis, "Weighted random sampling with a reservoir", 2006).
    """
    sample_key = -F.log1p(-_hash_uniform("calibration")) / F.col(weight_col)
    candidates = queries.frame.filter(
        sample_key * queries.rows <= 8 * CALIBRATION_QUERIES + 64
    )
    return stage(
        candidates.orderBy(sample_key, "id").limit(CALIBRATION_QUERIES).drop(weight_col)
    )


def recall_with_margin(recall: float) -> float:
    """Return the calibration sample's recall target, with a margin so overall recall holds despite sampling error."""
    return recall + (1 - recall) / 5


def digest(vectors: DataFrame) -> Column:
    """Return a 128-bit content hash of all columns except ``id``."""
    content_cols = [name for name in vectors.columns if name != "id"]
    return F.struct(
        F.xxhash64(*content_cols).alias("high"),
        F.xxhash64(F.lit("low"), *content_cols).alias("low"),
    )


def select_first_duplicates(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest IDs per duplicate group, adding ``digest``, ``first`` (the lowest ID) and ``rank``.

    Duplicates are detected from digests alone. If their digests can be broadcast, unique vectors are not shuffled.
    """
    hashed_df = vectors.withColumn("digest", digest(vectors))

    def rank_duplicates(df: DataFrame) -> DataFrame:
        lowest_id = F.min("id").over(Window.partitionBy("digest"))
        return top_k(df, ["digest"], ["id"], count).withColumn("first", lowest_id)

    if not any(dtype.startswith("array") for _, dtype in vectors.dtypes):
        return rank_duplicates(hashed_df)
    duplicate_digests = stage(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if duplicate_digests.bytes > Limits.of(vectors.sparkSession).broadcast_bytes:
        return rank_duplicates(hashed_df)
    duplicates_df, unique_df = (
        hashed_df.join(F.broadcast(duplicate_digests.frame), "digest", how)
        for how in ("left_semi", "left_anti")
    )
    ranked_unique_df = unique_df.withColumns(
        {"rank": F.lit(1).cast("long"), "first": F.col("id")}
    )
    return (
        ranked_unique_df.unionByName(rank_duplicates(duplicates_df))
        if duplicate_digests.rows
        else ranked_unique_df
    )


def _hash_uniform(seed: str) -> Column:
    """Hash each row's ``id`` with ``seed`` to a deterministic uniform value between 0 and 1."""
    return F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5


def _drop_dedup_columns(table: Staged) -> Staged:
    return table.derive(table.frame.drop("digest", "rank", "first"))
