"""Streaming jobs for new and changed listings. The stream's state is the latest valid update for each game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamekin.plans.listings import latest_listings, parse_listings, rejected, upsert
from gamekin.sources.buckets import BucketedTable
from gamekin.sources.workspace import create_local_table
from gamekin.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    start_foreach_batch,
)


def get_merged_catalog(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the catalog table maintained by ``start_catalog_upsert``."""
    return KeyedTable(spark, f"{folder}/merged_catalog", ["appid"])


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of updates rejected by ``start_quarantine``, with their raw text and status."""
    return KeyedTable(spark, f"{folder}/quarantine", ["update_id"])


def start_catalog_upsert(
    updates: DataFrame, games: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts each game's latest valid update into the catalog."""
    catalog = get_merged_catalog(games.sparkSession, folder)
    catalog.create(games)
    base_catalog = BucketedTable(games, "appid", f"{catalog.path}_games")

    def upsert_batch(listings: DataFrame, batch_id: int) -> None:
        catalog.upsert(
            upsert(base_catalog.holding(listings.select("appid")), listings).drop(
                "outcome"
            )
        )

    return start_foreach_batch(
        latest_listings(parse_listings(updates)), upsert_batch, catalog, trigger
    )


def start_quarantine(
    updates: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that writes invalid updates to the quarantine table."""
    invalid_updates = rejected(parse_listings(updates))
    table = get_quarantine_table(updates.sparkSession, folder)
    table.create(
        create_local_table(updates.sparkSession, [], invalid_updates.schema.toDDL())
    )
    return start_foreach_batch(
        invalid_updates,
        lambda df, batch_id: table.upsert(df.distinct()),
        table,
        trigger,
    )
