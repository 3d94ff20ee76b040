"""Tests that streaming jobs handle late data, duplicates, restarts and crashes. All input rows are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from gamekin.jobs import datasets, streams
from gamekin.sources import store
from gamekin.sources.workspace import create_local_table
from gamekin.streaming import listings, ratings
from gamekin.streaming.sinks import KeyedTable
from tests.catalogs import (
    TABLE_COLUMNS,
    make_response_body,
    day_timestamp,
    make_example_tables,
    write_rows,
)
from tests.support import assert_close, rows_of

COUNT_COLUMNS = ("appid", "positive_ratings", "negative_ratings")


@pytest.fixture
def deliver(spark, worked, tmp_path):
    """Return a helper that adds a source file, then restarts the job and processes all available data."""

    def write_and_run(job, table_name: str, rows: list[tuple]):
        source_dir = tmp_path / "arrivals"
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            TABLE_COLUMNS[table_name],
            rows,
        )
        return job(spark, worked, f"{tmp_path}/out", arrivals=str(source_dir))

    return write_and_run


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that makes a sink method fail once, after its write but before Spark commits the batch."""

    def inject_failure(sink_class: type, method_name: str) -> None:
        original_write = getattr(sink_class, method_name)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            monkeypatch.undo()
            raise RuntimeError("crashed")

        monkeypatch.setattr(sink_class, method_name, write_and_crash)

    return inject_failure


def test_late_or_malformed_response_does_not_overwrite_latest_ratings(
    spark, deliver, tmp_path
):
    deliver(
        streams.refresh_ratings_stream,
        "review_responses",
        [
            (5, 1, day_timestamp(9), make_response_body(50, 5)),
            (6, 2, day_timestamp(1), "<html>"),
        ],
    )
    second_batch = [
        (7, 1, day_timestamp(2), make_response_body(1, 1)),
        (8, 1, day_timestamp(10), None),
        (9, 2, day_timestamp(3), make_response_body(7, 0)),
        (10, 99, day_timestamp(1), make_response_body(1, 1)),
    ]
    catalog_df = deliver(
        streams.refresh_ratings_stream, "review_responses", second_batch
    )
    assert rows_of(catalog_df, *COUNT_COLUMNS)[:3] == [
        (1, 50, 5),
        (2, 7, 0),
        (3, 800, 200),
    ]
    assert catalog_df.count() == 7
    malformed_df = ratings.get_malformed_games(
        spark, f"{tmp_path}/out/ratings_stream"
    ).read()
    assert rows_of(malformed_df) == [(1, day_timestamp(10)), (2, day_timestamp(1))]


def test_rating_dataset_stream_adds_and_removes_games(deliver):
    def ingest_and_get_appids(*responses: tuple) -> list[int]:
        dataset_df = deliver(
            streams.rating_dataset_stream, "review_responses", responses
        )
        return [appid for (appid,) in rows_of(dataset_df, "appid")]

    assert ingest_and_get_appids(
        (1, 5, day_timestamp(1), make_response_body(999, 1)),
        (2, 1, day_timestamp(5), make_response_body(3, 3)),
    ) == [2, 3, 4, 5, 7]
    assert ingest_and_get_appids(
        (3, 5, day_timestamp(2), make_response_body(999, 0)),
        (4, 1, day_timestamp(4), make_response_body(5000, 0)),
    ) == [2, 3, 4, 7]
    assert ingest_and_get_appids(
        (5, 1, day_timestamp(6), make_response_body(5000, 0))
    ) == [1, 2, 3, 4, 7]


def test_responses_are_counted_exactly_once_across_batches_and_crash(
    deliver, crash_after
):
    first_batch = [
        (1, 1, day_timestamp(0.99), make_response_body(1, 1)),
        (2, 1, day_timestamp(150), "{"),
    ]
    deliver(streams.response_health_stream, "review_responses", first_batch)
    crash_after(KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="crashed"):
        deliver(
            streams.response_health_stream,
            "review_responses",
            [(3, 9, day_timestamp(0), "")],
        )
    health_df = deliver(streams.response_health_stream, "review_responses", first_batch)
    assert rows_of(health_df) == [
        (day_timestamp(0).date(), 2, 1, 0, 1, 0.5),
        (day_timestamp(150).date(), 1, 0, 0, 1, 1.0),
    ]


def test_listings_are_upserted_or_quarantined(spark, deliver, tmp_path):
    first_batch = [
        (1, 1, day_timestamp(5), "New Name,1,,,1,1"),
        (2, 8, day_timestamp(1), "broken"),
    ]
    deliver(streams.catalog_upsert_stream, "listing_updates", first_batch)
    second_batch = [
        *first_batch,
        (3, 1, day_timestamp(4), "Late Name,1,,,1,1"),
        (4, 9, day_timestamp(1), "Added,1,,,,"),
    ]
    catalog_df = deliver(
        streams.catalog_upsert_stream, "listing_updates", second_batch
    ).filter("appid IN (1, 8, 9)")
    upserted_rows = rows_of(catalog_df, "appid", "name", "developer", "publisher")
    assert upserted_rows == [
        (1, "New Name", None, "Publisher"),
        (9, "Added", None, None),
    ]
    quarantined_df = listings.get_quarantine_table(
        spark, f"{tmp_path}/out/listings_stream"
    ).read()
    assert rows_of(quarantined_df) == [(2, 8, day_timestamp(1), "bad_record", "broken")]


def test_streaming_vocabulary_matches_batch_job(spark, worked, deliver):
    descriptions = make_example_tables()["game_descriptions"]
    deliver(streams.term_statistics_stream, "game_descriptions", descriptions[:2])
    vocabulary_df = deliver(
        streams.term_statistics_stream, "game_descriptions", descriptions
    )
    expected_df = (
        datasets.term_statistics(spark, worked).filter("block = 'text'").drop("block")
    )
    assert_close(rows_of(vocabulary_df), rows_of(expected_df))


def test_backfill_runs_in_multiple_batches_and_is_not_repeated(
    spark, awkward, tmp_path
):
    first_run, second_run = (
        rows_of(streams.response_health_stream(spark, awkward, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(list(tmp_path.glob("*/*/commits/[0-9]*"))) == streams.BACKFILL_BATCHES


def test_compaction_preserves_latest_rows_and_deletes(spark, tmp_path, monkeypatch):
    def make_df(*pairs: tuple):
        return create_local_table(spark, pairs, "key long, value string")

    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(make_df((1, "a"), (2, "a"), (3, "a")))
    table.upsert(make_df((1, "b")), deleted=make_df((2, None)))
    table.upsert(make_df((1, None), (4, "c")))
    table.upsert(make_df((3, "d")))
    table.create(make_df((9, "ignored")))
    assert rows_of(table.read()) == [(1, None), (3, "d"), (4, "c")]
    assert [
        version.label for version in store.list_complete_versions(spark, str(tmp_path))
    ][:2] == ["changes", "full"]
