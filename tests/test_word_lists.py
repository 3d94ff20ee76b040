"""Tests that stop word removal behaves the same for lists of any size. The large lists are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from gamekin.jobs import datasets, steps, streams
from gamekin.operators.word_lists import WordTable, remove_listed_words, build_word_list
from gamekin.sources.workspace import create_local_table
from gamekin.streaming.sinks import KeyedTable
from tests.catalogs import TABLE_COLUMNS, make_example_tables, write_rows, write_tables
from tests.support import assert_close, connect_duckdb, override_limits, rows_of


@pytest.mark.parametrize("masks", [1, 1 << 21])
def test_word_table_preserves_token_order_and_duplicates_even_with_saturated_filter(
    spark, any_scale, monkeypatch, masks
):
    rng = random.Random(4)
    stop_words = [f"w{i}" for i in range(0, 3000, 3)]
    token_arrays = [
        [f"w{rng.randrange(40 * size)}" for _ in range(size)]
        for size in [*range(1, 60), 20_000]
    ]
    token_arrays += [None, [], ["w0", "w0"], *[["w1", "w3", "w1"]] * 90]
    monkeypatch.setattr("gamekin.operators.word_lists.MAX_MASKS", masks)
    with override_limits(spark, list_rows=10):
        word_list = build_word_list(
            create_local_table(spark, zip([*stop_words, "w0", None]), "word string")
        )
    tokens_df = create_local_table(
        spark, enumerate(token_arrays), "word long, tokens array<string>"
    )
    actual = remove_listed_words(
        tokens_df, "tokens", F.col("tokens"), word_list
    ).collect()
    stop_word_set = set(stop_words)
    assert isinstance(word_list, WordTable)
    assert sorted(actual) == [
        (i, tokens and [t for t in tokens if t not in stop_word_set])
        for i, tokens in enumerate(token_arrays)
    ]


def test_remove_stopwords_handles_100k_stop_words(spark, tmp_path):
    stop_words = [(f"w{i}",) for i in range(100_000)]
    descriptions = [
        (1, "<p>W7 ships w99999 w100000 ships</p>"),
        (2, None),
        (3, "w1 w2"),
    ]
    input_dir = write_tables(
        tmp_path, stop_words=stop_words, game_descriptions=descriptions
    )
    assert rows_of(steps.remove_stopwords(spark, input_dir)) == [
        (1, "ships w100000 ships"),
        (2, ""),
        (3, ""),
    ]


def test_stream_with_large_word_list_counts_descriptions_exactly_once_after_crash(
    spark, worked, tmp_path, monkeypatch
):
    descriptions = make_example_tables()["game_descriptions"]
    original_upsert = KeyedTable.upsert

    def ingest_and_get_vocabulary(count: int):
        write_rows(
            tmp_path / "arrivals" / f"{count}.parquet",
            TABLE_COLUMNS["game_descriptions"],
            descriptions[:count],
        )
        with override_limits(spark, list_rows=1):
            return streams.term_statistics_stream(
                spark, worked, f"{tmp_path}/out", arrivals=f"{tmp_path}/arrivals"
            )

    def write_and_crash(*args):
        original_upsert(*args)
        monkeypatch.undo()
        raise RuntimeError("crashed")

    monkeypatch.setattr(KeyedTable, "upsert", write_and_crash)
    with pytest.raises(StreamingQueryException, match="crashed"):
        ingest_and_get_vocabulary(1)
    expected_df = (
        datasets.term_statistics(spark, worked).filter("block = 'text'").drop("block")
    )
    assert_close(
        rows_of(ingest_and_get_vocabulary(len(descriptions))), rows_of(expected_df)
    )
