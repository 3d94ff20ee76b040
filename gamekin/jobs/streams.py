"""Streaming jobs that process all available input, then stop and return the current output table.

``arrivals`` is a landing directory for Parquet files; rerun the job with the same ``out_dir`` to ingest new files.
Without it, the job backfills from the input table. For long-running streams, use ``gamekin.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamekin.jobs.common import ensure_index, build_corpus, resolve_output_dir
from gamekin.metrics import DOT
from gamekin.plans.index import SimilaritySetting
from gamekin.plans.similarity import DEFAULT_NUM_NEIGHBORS
from gamekin.sources import schemas
from gamekin.sources.tables import InputTables
from gamekin.streaming import listings, ratings, recommend, vocabulary
from gamekin.streaming.arrivals import read_file_stream, create_backfill_stream

BACKFILL_BATCHES = 3
FILES_PER_CORE_AND_BATCH = 4


def refresh_ratings_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Update the catalog's vote counts as review responses arrive, and record games with malformed responses."""
    tables = InputTables(spark, tables_dir)
    out = f"{resolve_output_dir(spark, out_dir)}/ratings_stream"
    responses_df = _open_input_stream(
        tables, "responses", schemas.RESPONSES, arrivals, out
    )
    _await_queries(ratings.start_ratings_refresh(responses_df, tables.games, out))
    return ratings.get_current_catalog(spark, out).read()


def rating_dataset_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Update the rating dataset as responses arrive, adding or removing games as they cross the vote threshold."""
    tables = InputTables(spark, tables_dir)
    out = f"{resolve_output_dir(spark, out_dir)}/rating_dataset_stream"
    responses_df = _open_input_stream(
        tables, "responses", schemas.RESPONSES, arrivals, out
    )
    _await_queries(ratings.start_rating_dataset(responses_df, tables.games, out))
    return ratings.get_current_ratings(spark, out).read()


def response_health_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Count successful and failed fetches per day to detect outages during a refresh."""
    tables = InputTables(spark, tables_dir)
    out = f"{resolve_output_dir(spark, out_dir)}/health_stream"
    _await_queries(
        ratings.start_response_health(
            _open_input_stream(tables, "responses", schemas.RESPONSES, arrivals, out),
            out,
        )
    )
    return ratings.get_daily_health(spark, out).read()


def catalog_upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Upsert incoming listings into the stored catalog and quarantine the invalid ones."""
    tables = InputTables(spark, tables_dir)
    out = f"{resolve_output_dir(spark, out_dir)}/listings_stream"
    updates_df = _open_input_stream(
        tables, "listing_updates", schemas.LISTING_UPDATES, arrivals, out
    )
    _await_queries(
        listings.start_catalog_upsert(updates_df, tables.games, out),
        listings.start_quarantine(updates_df, out),
    )
    return listings.get_merged_catalog(spark, out).read()


def term_statistics_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Update the description vocabulary and its IDF weights as descriptions arrive."""
    tables = InputTables(spark, tables_dir)
    out = f"{resolve_output_dir(spark, out_dir)}/vocabulary_stream"
    descriptions_df = _open_input_stream(
        tables, "descriptions", schemas.DESCRIPTIONS, arrivals, out
    )
    _await_queries(
        vocabulary.start_term_counts(
            descriptions_df, tables.games, tables.stop_words, out
        )
    )
    return vocabulary.get_current_vocabulary(spark, out)


def recommend_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Serve recommendations for incoming title requests from the stored ``index``, building it first if needed."""
    tables = InputTables(spark, tables_dir, catalog=catalog)
    root_dir = resolve_output_dir(spark, out_dir)
    corpus = build_corpus(tables, out_dir)
    setting = SimilaritySetting(DOT, with_description=False)
    out = f"{root_dir}/requests_stream"
    index = ensure_index(corpus, root_dir, [setting], k)
    version = f"top{k}-{corpus.version}"
    requests_df = _open_input_stream(
        tables, "requests", schemas.REQUESTS, arrivals, out
    )
    _await_queries(
        recommend.start_recommendations(
            requests_df, index.names(corpus), index.lists(setting, k), version, out
        )
    )
    return recommend.get_recommendations_log(spark, out).read()


def _open_input_stream(
    tables: InputTables,
    backfill_table: str,
    schema: str,
    arrivals: str | None,
    out: str,
) -> DataFrame:
    """Return a file stream over ``arrivals`` if given, otherwise a backfill stream over ``backfill_table``."""
    if arrivals:
        files_per_batch = (
            FILES_PER_CORE_AND_BATCH * tables.spark.sparkContext.defaultParallelism
        )
        return read_file_stream(tables.spark, arrivals, schema, files_per_batch)
    return create_backfill_stream(
        getattr(tables, backfill_table), f"{out}/backfill", schema, BACKFILL_BATCHES
    )


def _await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
