"""Helpers shared by multiple jobs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamekin.concurrency import run_concurrently
from gamekin.operators.repeats import without_repeats
from gamekin.plans import listings, ratings, recommend, tags
from gamekin.plans.catalog import refresh_catalog
from gamekin.plans.datasets import content_dataset
from gamekin.plans.features import Corpus
from gamekin.plans.index import SimilaritySetting, SimilarityIndex
from gamekin.sources import manifests, schemas, store
from gamekin.sources.lists import read_mapping
from gamekin.sources.tables import InputTables
from gamekin.sources.workspace import checkpoint, new_scratch_path, create_local_table

log = logging.getLogger("gamekin")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch directory."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark)


def write_report(df: DataFrame, path: str, description: str) -> DataFrame:
    """Write rows that need manual review and log the row count."""
    saved_df = store.write_table(df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d, listed in %s", description, saved_df.count(), path)
    return saved_df


def resolve_tag_mapping(
    tables: InputTables, mapping_file: str | None = None
) -> DataFrame:
    """Read the tag mapping from a JSON file if given, otherwise build it from automatic matches and manual fixes."""
    if mapping_file:
        return read_mapping(tables.spark, mapping_file)
    return tags.map_tags(tables.games, tables.tag_votes, tables.tag_fixes)


def refreshed_catalog(
    tables: InputTables,
    mapping_file: str | None = None,
    *,
    games: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply the vote, tag and title updates to the catalog, or to ``games`` if given.

    Returns the refreshed catalog and the games whose latest response was skipped.
    """
    games = tables.games if games is None else games
    fetch_activity, tag_mapping = run_concurrently(
        tables.spark,
        lambda: checkpoint(
            ratings.summarize_fetch_activity(
                ratings.classify_responses(tables.responses)
            )
        ),
        lambda: resolve_tag_mapping(tables, mapping_file),
    )
    refreshed_df = refresh_catalog(
        games, fetch_activity, tables.tag_votes, tag_mapping, tables.edition_phrases
    )
    return refreshed_df, ratings.skipped_games(games, fetch_activity)


def validate_listings(tables: InputTables, output_dir: str) -> DataFrame:
    """Parse the listing updates, write the invalid ones to ``rejected_listings`` and return all parsed rows."""
    parsed_df = checkpoint(
        listings.parse_listings(without_repeats(tables.listing_updates, "update_id"))
    )
    write_report(
        listings.rejected(parsed_df),
        f"{output_dir}/rejected_listings",
        "Listings set aside",
    )
    return parsed_df


def build_corpus(
    tables: InputTables,
    output_dir: str | None = None,
    *,
    games: DataFrame | None = None,
    overwrite: bool = False,
) -> Corpus:
    """Build the content corpus from the catalog, or from ``games`` if given.

    If ``output_dir`` is set, features are persisted there, with a ``manifest`` to avoid rereading unchanged files.
    """
    catalog = tables.games if games is None else games
    descriptions = tables.descriptions
    stop_words = tables.stop_words

    def hash_content() -> str:
        inputs = (catalog, schemas.GAMES), (descriptions, schemas.DESCRIPTIONS)
        return store.fingerprint_tables(
            *(df.to(StructType.fromDDL(ddl)) for df, ddl in inputs), settings=stop_words
        )

    def hash_files() -> str:
        paths = [
            store.resolve_read_path(tables.spark, tables.paths[name])
            for name in ("games", "game_descriptions")
        ]
        return manifests.fingerprint_files(tables.spark, paths, stop_words)

    get_cached_hash = partial(
        manifests.remembered_label,
        tables.spark,
        f"{output_dir}/manifest",
        hash_files,
        hash_content,
    )
    return Corpus(
        lambda: content_dataset(catalog, descriptions, stop_words),
        f"{output_dir}/features" if output_dir else None,
        identify=get_cached_hash if output_dir and games is None else hash_content,
        overwrite=overwrite,
        spark=tables.spark,
    )


def ensure_index(
    corpus: Corpus,
    output_dir: str,
    settings: Sequence[SimilaritySetting],
    k: int,
    *,
    overwrite: bool = False,
) -> SimilarityIndex:
    """Return the index in ``output_dir``, after writing the game names and building any missing ``settings``."""
    index = SimilarityIndex(corpus.spark, f"{output_dir}/index")
    run_concurrently(
        corpus.spark,
        lambda: index.build(corpus, settings, k, overwrite=overwrite),
        lambda: index.names(corpus),
    )
    return index


def load_requests(tables: InputTables, titles: Sequence[str]) -> DataFrame:
    """Return ``titles`` as a single request list numbered from 1, or the ``title_requests`` table if none are given."""
    if not titles:
        return tables.requests.select("query_no", "list_id", "title")
    rows = (
        (query_no, 1, title)
        for query_no, title in enumerate(
            [titles] if isinstance(titles, str) else titles, start=1
        )
    )
    return create_local_table(
        tables.spark, rows, "query_no long, list_id long, title string"
    )


def resolve_requests(
    tables: InputTables, titles: Sequence[str], games: DataFrame, output_dir: str
) -> DataFrame:
    """Match requested titles to games, and write the unmatched requests to ``unmatched_titles``."""
    matches = recommend.match_titles(
        load_requests(tables, titles), recommend.title_candidates(games)
    )
    write_report(
        recommend.unmatched_requests(matches),
        f"{output_dir}/unmatched_titles",
        "Titles without a match",
    )
    return matches
