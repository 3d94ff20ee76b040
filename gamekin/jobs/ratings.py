"""Jobs that derive vote counts from stored review service responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gamekin.jobs.common import resolve_output_dir, write_report
from gamekin.plans import genres, ratings, recommend
from gamekin.sources import store
from gamekin.sources.tables import InputTables
from gamekin.sources.workspace import checkpoint


def parse_review_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the vote totals from each response and classify it as ``ok``, ``no_reviews`` or ``malformed``."""
    return ratings.classify_responses(
        InputTables(spark, tables_dir).responses
    ).distinct()


def refresh_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
) -> DataFrame:
    """Update each game's vote counts from its latest valid response. Games without one are unchanged.

    Writes ``catalog`` and ``skipped_games``, which lists the games whose latest response is malformed.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    out = resolve_output_dir(spark, out_dir)
    activity_df = checkpoint(
        ratings.summarize_fetch_activity(ratings.classify_responses(tables.responses))
    )
    write_report(
        ratings.skipped_games(tables.games, activity_df),
        f"{out}/skipped_games",
        "Games skipped as malformed",
    )
    return store.write_table(
        ratings.refresh_ratings(tables.games, activity_df), f"{out}/catalog"
    )


def refresh_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count games by refresh outcome: valid response, no reviews, skipped or never fetched.

    Writes the skipped games to ``skipped_games``.
    """
    tables = InputTables(spark, tables_dir)
    out = resolve_output_dir(spark, out_dir)
    classified_df = checkpoint(ratings.classify_responses(tables.responses))
    skipped_df = ratings.skipped_games(
        tables.games, ratings.summarize_fetch_activity(classified_df)
    )
    write_report(skipped_df, f"{out}/skipped_games", "Games skipped as malformed")
    return ratings.refresh_report(tables.games, classified_df)


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the games that were never fetched or whose latest fetch failed, so that only these are retried."""
    tables = InputTables(spark, tables_dir)
    return ratings.refetch_queue(
        tables.games, ratings.classify_responses(tables.responses)
    )


def rating_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each game's vote count history, with one row per period of unchanged counts. Writes ``rating_history``."""
    tables = InputTables(spark, tables_dir)
    history_df = ratings.rating_history(
        tables.games, ratings.classify_responses(tables.responses)
    )
    return store.write_table(
        history_df, f"{resolve_output_dir(spark, out_dir)}/rating_history"
    )


def ratings_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each past request to its game's vote counts as of the request time."""
    tables = InputTables(spark, tables_dir)
    matches_df = recommend.match_titles(
        tables.requests, recommend.title_candidates(tables.games)
    )
    requests_df = matches_df.dropna(subset="query_id").withColumnRenamed(
        "query_id", "appid"
    )
    return ratings.ratings_as_of(
        requests_df, tables.games, ratings.classify_responses(tables.responses)
    )


def approx_rating_quantiles(
    spark: SparkSession,
    tables_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute approximate quantiles of the positive vote share per tag, for comparing a game with its genre."""
    return genres.rating_quantiles(InputTables(spark, tables_dir).games, percents)
