"""Streaming recommendations for user-entered titles. The query is stateless because requests are independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamekin.concurrency import run_concurrently
from gamekin.plans.recommend import (
    build_recommendations,
    matched_game_ids,
    match_titles,
    title_candidates,
    unmatched_requests,
)
from gamekin.sources.buckets import BucketedTable
from gamekin.sources.workspace import checkpoint
from gamekin.streaming.sinks import (
    AVAILABLE_NOW,
    BatchLog,
    Trigger,
    start_foreach_batch,
)

_UNMATCHED_SCHEMA = "query_no long, title string"
_RECOMMENDATIONS_SCHEMA = f"{_UNMATCHED_SCHEMA}, query_id long, matched_name string, rank long, item_id long, name string, score double"


def get_recommendations_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of recommendations written by ``start_recommendations``."""
    return BatchLog(spark, f"{folder}/answers", _RECOMMENDATIONS_SCHEMA)


def get_unmatched_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of requests that ``start_recommendations`` could not match to a game."""
    return BatchLog(spark, f"{folder}/unmatched_requests", _UNMATCHED_SCHEMA)


def start_recommendations(
    requests: DataFrame,
    names: DataFrame,
    neighbor_lists: DataFrame,
    version: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Match each request against ``(appid, name)`` and recommend games from the precomputed ``neighbor_lists``.

    Both lookup tables are bucketed once per ``version``. Each micro-batch then reads only the buckets containing the
    requested neighbor lists and those neighbors' names.
    """
    spark = names.sparkSession
    recommendations_log = get_recommendations_log(spark, folder)
    unmatched_log = get_unmatched_log(spark, folder)
    candidates, names_table, neighbors_table = run_concurrently(
        spark,
        lambda: title_candidates(names),
        lambda: BucketedTable(names, "appid", f"{folder}/names", version),
        lambda: BucketedTable(neighbor_lists, "appid", f"{folder}/lists", version),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = match_titles(batch_df.select("query_no", "title"), candidates)
        neighbors = checkpoint(neighbors_table.holding(matched_game_ids(matches)))
        recommendations_log.append(
            build_recommendations(
                matches, neighbors, names_table.holding(neighbors.select("neighbor_id"))
            ),
            batch_id,
        )
        unmatched_log.append(unmatched_requests(matches), batch_id)

    return start_foreach_batch(requests, write_batch, recommendations_log, trigger)
