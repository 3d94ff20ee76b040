"""Catalog maintenance jobs: input validation, listing ingestion, title cleanup and the full refresh."""

from pyspark.sql import DataFrame, SparkSession

from gamekin.jobs.common import (
    resolve_output_dir,
    refreshed_catalog,
    write_report,
    validate_listings,
)
from gamekin.plans import catalog as upkeep
from gamekin.plans import editions, genres, listings
from gamekin.plans.datasets import deduplicate_descriptions
from gamekin.plans.similarity import DEFAULT_NUM_NEIGHBORS
from gamekin.sources import store
from gamekin.sources.csv_files import read_csv, write_csv
from gamekin.sources.lists import read_phrases
from gamekin.sources.tables import InputTables
from gamekin.sources.workspace import checkpoint

EXPORT_COLUMNS = (
    "appid bigint, name string, release_date date, english bigint, developer string, steamspy_tags string, "
    "positive_ratings bigint, negative_ratings bigint, about_the_game string"
)


def catalog_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the inputs for missing values, duplicate names and broken references before downstream jobs use them.

    Fails if an input has a missing column or an incorrect type. Writes ``problems``.
    """
    tables = InputTables(spark, tables_dir)
    problems = upkeep.input_problems(
        tables.games, tables.descriptions, tables.tag_votes, tables.responses
    )
    return write_report(
        problems,
        f"{resolve_output_dir(spark, out_dir)}/problems",
        "Problems in the inputs",
    )


def refresh_catalog(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    mapping_file: str | None = None,
) -> DataFrame:
    """Update each game's vote counts and five most-voted tags, and strip the edition phrase from its title.

    Writes ``catalog``, a copy as ``catalog.csv``, and ``skipped_games`` (games whose latest response is malformed).
    Every run starts from the original catalog, so the job is idempotent. ``mapping_file`` is an optional JSON tag
    mapping, possibly hand-edited, to use instead of the automatic one.
    """
    refreshed_df, skipped_df = refreshed_catalog(
        InputTables(spark, tables_dir), mapping_file
    )
    output_dir = resolve_output_dir(spark, out_dir)
    saved_df = store.write_table(refreshed_df, f"{output_dir}/catalog")
    write_csv(saved_df, f"{output_dir}/catalog.csv")
    write_report(
        skipped_df, f"{output_dir}/skipped_games", "Games skipped as malformed"
    )
    return saved_df


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the old and new values for every change ``refresh_catalog`` would make, for review before publishing."""
    tables = InputTables(spark, tables_dir)
    refreshed_df, _ = refreshed_catalog(tables)
    return upkeep.catalog_changes(tables.games, refreshed_df)


def best_rated_by_tag(
    spark: SparkSession, tables_dir: str, *, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """List the top-rated games per tag in the refreshed catalog, among games with enough votes."""
    refreshed_df, _ = refreshed_catalog(InputTables(spark, tables_dir))
    return genres.best_rated_by_tag(refreshed_df, k)


def listing_import(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw listing records into typed columns, each with the status ``ok``, ``bad_record`` or ``bad_value``.

    Writes valid records to ``accepted_listings`` and invalid ones, with their raw text, to ``rejected_listings``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    parsed_df = validate_listings(InputTables(spark, tables_dir), output_dir)
    store.write_table(listings.accepted(parsed_df), f"{output_dir}/accepted_listings")
    return parsed_df.drop("csv_text")


def catalog_upsert(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
) -> DataFrame:
    """Upsert each game's latest valid listing into the catalog, and report whether it was inserted or updated.

    Writes ``catalog`` and ``rejected_listings``. Pass the saved catalog as ``catalog`` to upsert into it again.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    output_dir = resolve_output_dir(spark, out_dir)
    merged_df = checkpoint(
        listings.upsert(
            tables.games,
            listings.latest_listings(validate_listings(tables, output_dir)),
        )
    )
    store.write_table(merged_df.drop("outcome"), f"{output_dir}/catalog")
    return merged_df


def strip_editions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
    phrases_file: str | None = None,
) -> DataFrame:
    """Remove the first matching edition phrase, in list order, from each title.

    ``phrases_file`` is a text file with one phrase per line, to use instead of the table. Writes ``catalog``.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    phrases = (
        read_phrases(spark, phrases_file) if phrases_file else tables.edition_phrases
    )
    return store.write_table(
        editions.strip_editions(tables.games, phrases),
        f"{resolve_output_dir(spark, out_dir)}/catalog",
    )


def edition_phrase_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the phrase list: how often each phrase matches, how often it is removed, and which phrase shadows it."""
    tables = InputTables(spark, tables_dir)
    return editions.phrase_usage(tables.games, tables.edition_phrases)


def missed_edition_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find edition phrases that remain after stripping, as candidates for the phrase list."""
    tables = InputTables(spark, tables_dir)
    return editions.missed_phrases(tables.games, tables.edition_phrases)


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group games whose titles are identical after stripping, which makes title lookups ambiguous."""
    tables = InputTables(spark, tables_dir)
    return editions.title_collisions(tables.games, tables.edition_phrases)


def merge_editions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
) -> DataFrame:
    """Merge each game's editions into one entry with combined votes, so reissues do not dominate its recommendations.

    Writes ``merged_catalog``, which other jobs accept as ``catalog``, and ``edition_entries``, which maps each
    original appid to the appid of its merged entry.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    output_dir = resolve_output_dir(spark, out_dir)
    stripped_df = checkpoint(
        editions.strip_editions(tables.games, tables.edition_phrases)
    )
    entries_df = store.write_table(
        editions.edition_entries(stripped_df), f"{output_dir}/edition_entries"
    )
    return store.write_table(
        editions.merge_editions(stripped_df, entries_df), f"{output_dir}/merged_catalog"
    )


def csv_round_trip(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    columns: str = EXPORT_COLUMNS,
) -> DataFrame:
    """Export the catalog with its HTML descriptions to ``export.csv``, and read ``columns`` back by name.

    All values are preserved, except that empty strings are read back as null.
    """
    tables = InputTables(spark, tables_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/export.csv"
    write_csv(
        tables.games.join(
            deduplicate_descriptions(tables.descriptions), "appid", "left"
        ),
        path,
    )
    return read_csv(spark, path, columns)
