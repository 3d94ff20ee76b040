"""Streaming term counts over game descriptions. State holds the game IDs seen so far and two counts per term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamekin.operators.repeats import without_repeats
from gamekin.operators.word_lists import WordList, WordTable
from gamekin.plans.datasets import content_dataset
from gamekin.plans.features import (
    smoothed_idf,
    term_bags,
    term_counts,
    term_frequencies,
)
from gamekin.sources.workspace import create_local_table
from gamekin.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    start_foreach_batch,
    with_rocksdb_state_store,
)

# Sentinel term added to every game, so the total game count is stored in the same write as the term counts.
_GAME_COUNT_SENTINEL = ""
_TERM_COUNTS_SCHEMA = "term string, game_count long, occurrences long"


def start_term_counts(
    descriptions: DataFrame,
    games: DataFrame,
    stop_words: WordList,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that counts terms in the content dataset's deduplicated descriptions.

    A ``WordTable`` of stop words requires joins that streaming does not support. In that case, each micro-batch is
    aggregated separately and merged into the stored counts, which record the last batch ID to make replays idempotent.
    """
    counts_table = _get_term_counts_table(games.sparkSession, folder)

    def compute_frequencies(df: DataFrame) -> DataFrame:
        bags = term_bags(content_dataset(games, df, stop_words), "about_the_game")
        sentinel = F.struct(
            F.lit(_GAME_COUNT_SENTINEL).alias("term"),
            F.lit(0).cast("long").alias("term_count"),
        )
        return term_frequencies(
            term_counts(bags.withColumn("bag", F.concat("bag", F.array(sentinel))))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_counts = counts_table.read().toDF(
            "term", "games_before", "occurrences_before", "last_batch"
        )
        pending_counts = (
            compute_frequencies(batch_df)
            .join(stored_counts, "term", "left")
            .filter(f"coalesce(last_batch < {batch_id}, true)")
        )
        sum_exprs = (
            "game_count + coalesce(games_before, 0)",
            "occurrences + coalesce(occurrences_before, 0)",
        )
        updated_counts = pending_counts.selectExpr("term", *sum_exprs, f"{batch_id}L")
        counts_table.upsert(
            updated_counts.toDF("term", "game_count", "occurrences", "batch_id")
        )

    if isinstance(stop_words, WordTable):
        counts_table.create(
            create_local_table(
                games.sparkSession, [], f"{_TERM_COUNTS_SCHEMA}, batch_id long"
            )
        )
        return start_foreach_batch(
            with_rocksdb_state_store(without_repeats(descriptions, "steam_appid")),
            merge_batch,
            counts_table,
            trigger,
        )
    counts_table.create(create_local_table(games.sparkSession, [], _TERM_COUNTS_SCHEMA))
    totals = with_rocksdb_state_store(compute_frequencies(descriptions))
    return start_foreach_batch(
        totals,
        lambda batch_df, batch_id: counts_table.upsert(batch_df),
        counts_table,
        trigger,
    )


def get_current_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(term, game_count, occurrences, idf)``. IDF is computed on read, as each new game changes every value."""
    counts = _get_term_counts_table(spark, folder).read().drop("batch_id")
    sentinel_row = counts.filter(F.col("term") == _GAME_COUNT_SENTINEL).first()
    return counts.filter(F.col("term") != _GAME_COUNT_SENTINEL).withColumn(
        "idf", smoothed_idf(sentinel_row.game_count if sentinel_row else 0)
    )


def _get_term_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/term_counts", ["term"])
