"""Test file pruning in lookups by corrupting the files that should not be read."""

import os
from pathlib import Path

import pytest

from gamekin.jobs import streams
from gamekin.sources.buckets import BucketedTable
from gamekin.sources.workspace import create_local_table
from tests.catalogs import (
    TABLE_COLUMNS,
    make_response_body,
    day_timestamp,
    make_game,
    write_rows,
    write_tables,
)
from tests.support import connect_duckdb, override_limits, rows_of


def corrupt_data_pages(path: Path) -> None:
    """Overwrite the data pages of a Parquet file, preserving its footer, size and modification time."""
    content = path.read_bytes()
    original_stat = path.stat()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - 4 - footer_size)
        + content[-footer_size:]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("count", [0, 5, 1500])
def test_lookup_reads_only_buckets_for_requested_keys(spark, tmp_path, count):
    with override_limits(spark, bucket_rows=2000):
        table = BucketedTable(
            spark.range(20_000).selectExpr("-id AS value", "id * 2 AS appid"),
            "appid",
            str(tmp_path),
        )
    files = sorted(tmp_path.glob("*/rows/*/*.parquet"))
    assert len(files) == 10
    for path in files[2:-1]:
        corrupt_data_pages(path)
    keys = [*range(2 * count), 39_998, 39_998, 10**12, -7, None] if count else []
    result_df = table.holding(create_local_table(spark, zip(keys), "asked long"))
    assert rows_of(result_df) == sorted(
        (-key // 2, key) for key in set(keys) & set(range(0, 40_000, 2))
    )


def test_buckets_are_reused_until_their_label_changes(spark, tmp_path):
    def build_and_count_rows(num_rows: int, label: str) -> int:
        return (
            BucketedTable(spark.range(num_rows), "id", str(tmp_path), label)
            .holding(spark.range(99))
            .count()
        )

    with override_limits(spark, bucket_rows=4):
        assert [
            build_and_count_rows(9, "a-1"),
            build_and_count_rows(2, "a-1"),
            build_and_count_rows(2, "a-2"),
            build_and_count_rows(0, ""),
        ] == [9, 9, 2, 0]


def test_response_batch_reads_only_matching_catalog_buckets(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", games=[make_game(appid, "Game") for appid in range(12_000)]
    )

    def process_batch(appids: range):
        rows = [
            (appid, appid, day_timestamp(1), make_response_body(appid + 1, 0))
            for appid in appids
        ]
        write_rows(
            tmp_path / "arrivals" / f"{appids.start}.parquet",
            TABLE_COLUMNS["review_responses"],
            rows,
        )
        return streams.refresh_ratings_stream(
            spark, tables_dir, f"{tmp_path}/out", arrivals=f"{tmp_path}/arrivals"
        )

    with override_limits(spark, bucket_rows=2000):
        process_batch(range(1))
        corrupt_data_pages(Path(tables_dir, "games.parquet"))
        for path in sorted(tmp_path.glob("out/*/catalog_games/*/rows/*/*.parquet"))[1:]:
            corrupt_data_pages(path)
        refreshed_df = process_batch(range(1, 1200))
    assert rows_of(refreshed_df, "appid", "positive_ratings") == [
        (n, n + 1 if n < 1200 else 0) for n in range(12_000)
    ]
