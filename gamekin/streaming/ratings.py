"""Streaming queries over review responses.

The ratings refresh and rating dataset queries keep one state row per game, regardless of response volume. Both store
the catalog from their first run in a bucketed table, so each micro-batch reads only the buckets containing its games.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamekin.concurrency import run_concurrently
from gamekin.operators.repeats import without_repeats
from gamekin.plans.datasets import rating_dataset
from gamekin.plans.ratings import (
    classify_responses,
    summarize_fetch_activity,
    refresh_ratings,
)
from gamekin.sources.buckets import BucketedTable
from gamekin.sources.workspace import create_local_table
from gamekin.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    start_foreach_batch,
    with_rocksdb_state_store,
)


def get_current_catalog(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the catalog table maintained by ``start_ratings_refresh``."""
    return KeyedTable(spark, f"{folder}/catalog", ["appid"])


def get_malformed_games(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each appid's latest malformed response time, maintained by ``start_ratings_refresh``."""
    return KeyedTable(spark, f"{folder}/malformed_games", ["appid"])


def get_current_ratings(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the rating dataset table maintained by ``start_rating_dataset``."""
    return KeyedTable(spark, f"{folder}/rating_dataset", ["appid"])


def get_daily_health(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of daily response counts maintained by ``start_response_health``."""
    return KeyedTable(spark, f"{folder}/daily_health", ["fetch_date"])


def start_ratings_refresh(
    responses: DataFrame,
    games: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that updates each game's vote counts from its latest valid response."""
    spark = games.sparkSession
    catalog = get_current_catalog(spark, folder)
    malformed_games = get_malformed_games(spark, folder)
    base_catalog, *_ = run_concurrently(
        spark,
        lambda: BucketedTable(games, "appid", f"{catalog.path}_games"),
        lambda: catalog.create(games),
        lambda: malformed_games.create(
            create_local_table(spark, [], "appid long, last_malformed_at timestamp_ntz")
        ),
    )

    def write_batch(activity: DataFrame, batch_id: int) -> None:
        run_concurrently(
            activity.sparkSession,
            lambda: catalog.upsert(_apply_rating_updates(base_catalog, activity)),
            lambda: malformed_games.upsert(
                activity.select("appid", "last_malformed_at").dropna()
            ),
        )

    return start_foreach_batch(
        summarize_fetch_activity(classify_responses(responses)),
        write_batch,
        catalog,
        trigger,
    )


def start_rating_dataset(
    responses: DataFrame,
    games: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the rating dataset, upserting games that meet the vote threshold and deleting those that fall below."""
    dataset = get_current_ratings(games.sparkSession, folder)
    dataset.create(rating_dataset(games))
    base_catalog = BucketedTable(games, "appid", f"{dataset.path}_games")

    def write_batch(activity: DataFrame, batch_id: int) -> None:
        updated_games = _apply_rating_updates(base_catalog, activity)
        eligible_games = rating_dataset(updated_games)
        dataset.upsert(
            eligible_games,
            deleted=updated_games.join(eligible_games, "appid", "left_anti"),
        )

    return start_foreach_batch(
        summarize_fetch_activity(classify_responses(responses)),
        write_batch,
        dataset,
        trigger,
    )


def start_response_health(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that counts responses by day and status.

    Duplicates are dropped no matter how late they arrive, so every ``response_id`` stays in the on-disk state store.
    """
    status_counts = (
        F.count_if(F.col("status") == status).alias(status)
        for status in ("ok", "no_reviews", "malformed")
    )
    daily_counts = (
        classify_responses(responses)
        .select("response_id", F.to_date("fetched_at").alias("fetch_date"), "status")
        .transform(without_repeats, "response_id")
        .groupBy("fetch_date")
        .agg(F.count("*").alias("responses"), *status_counts)
        .withColumn("malformed_share", F.col("malformed") / F.col("responses"))
    )
    health_table = get_daily_health(responses.sparkSession, folder)
    health_table.create(
        create_local_table(responses.sparkSession, [], daily_counts.schema.toDDL())
    )
    return start_foreach_batch(
        with_rocksdb_state_store(daily_counts),
        lambda batch_df, batch_id: health_table.upsert(batch_df),
        health_table,
        trigger,
    )


def _apply_rating_updates(games: BucketedTable, activity: DataFrame) -> DataFrame:
    """Return updated catalog rows for the games that have valid vote counts in the micro-batch."""
    valid_activity = activity.filter("last_ok IS NOT NULL")
    return refresh_ratings(
        games.around(valid_activity.select("appid")), valid_activity, how="inner"
    )
