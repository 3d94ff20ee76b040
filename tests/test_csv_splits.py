"""Tests for reading a large CSV file in parallel splits. Data is synthetic; some files are deliberately malformed."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamekin.jobs import datasets
from gamekin.jobs.downloads import download_import
from gamekin.sources import csv_splits, store
from gamekin.sources.csv_files import read_csv
from gamekin.sources.csv_splits import MalformedCsvError, SplittableCsv
from gamekin.sources.schemas import SchemaError
from gamekin.sources.tables import InputTables
from tests.catalogs import TABLE_COLUMNS, RAW_TAGS, make_example_tables
from tests.support import rows_of, settings
from tests.test_sources import TEXTS_SCHEMA, make_csv_edge_cases


def to_csv_bytes(header, rows, line_end: str = "\r\n") -> bytes:
    def format_row(row) -> str:
        csv.writer(buffer := io.StringIO()).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_row, [header, *rows])).encode()


def override_split_size(spark, split_bytes: int):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        },
    )


@pytest.mark.parametrize(("line_end", "guessed_bytes"), [("\n", 1 << 18), ("\r\n", 20)])
def test_records_are_not_dropped_truncated_or_duplicated(
    spark, tmp_path, monkeypatch, line_end, guessed_bytes
):
    values = [row[1] for row in make_csv_edge_cases()] + [
        '7,looks,like a record\n8,"and",another\n\n' * n for n in (1, 9, 900)
    ]
    random.Random(1).shuffle(values)
    rows = [(value, number, value) for number, value in enumerate(values, start=1)]
    csv_bytes = "\N{BYTE ORDER MARK}".encode() + to_csv_bytes(
        ["first", "id", "last"], rows, line_end
    )
    (tmp_path / "in.csv").write_bytes(csv_bytes.removesuffix(line_end.encode()))
    monkeypatch.setattr(csv_splits, "MAX_GUESSED_BYTES", guessed_bytes)
    with override_split_size(spark, 7001):
        df = SplittableCsv(spark, f"{tmp_path}/in.csv").records(
            StructType.fromDDL(TEXTS_SCHEMA), numbered="number"
        )
    assert rows_of(df) == [
        (number, value or None, value or None, number) for value, number, _ in rows
    ]
    assert df.select(F.spark_partition_id()).distinct().count() > 8


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,"a\nb"\n1,"x""\n""y"\n\n2,""\r\n3,"\n"\n')
    with override_split_size(spark, 1):
        df = read_csv(
            spark, f"{tmp_path}/in.csv", "id long", others="string", keep_empty=True
        )
    assert df.columns == ["id", "a\nb"]
    assert rows_of(df) == [(1, 'x"\n"y'), (2, ""), (3, "\n")]


def test_files_in_directory_require_matching_headers(spark, tmp_path):
    for name, text in {"a": "id\n1\n2\n", "b": "id\r\n3", "c": "id\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    assert rows_of(read_csv(spark, str(tmp_path), "id long")) == [(1,), (2,), (3,)]
    (tmp_path / "d.csv").write_text("key\n4\n")
    with pytest.raises(SchemaError, match="different headers"):
        read_csv(spark, str(tmp_path), "id long")


@pytest.mark.parametrize("records", ['1,5" disk\n2,3" disk\n', "1,a,b\n", "1\n"])
def test_rejects_unescaped_quotes_and_wrong_field_counts(spark, tmp_path, records):
    (tmp_path / "in.csv").write_text(f"id,name\n{records}")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/in.csv", "id long, name string").collect()


@pytest.fixture
def download(tmp_path):
    headers = TABLE_COLUMNS | {"tag_votes": ("appid", *RAW_TAGS)}
    for name in ("games", "game_descriptions", "tag_votes"):
        (tmp_path / f"{name}.csv").write_bytes(
            to_csv_bytes(headers[name], make_example_tables()[name])
        )
    return tmp_path


def test_imported_tables_feed_downstream_jobs_and_are_overwritten_on_rerun(
    spark, worked, download
):
    out_dir = f"{download}/out"
    cells_df = download_import(spark, download, out_dir).filter(
        "source = 'tag_votes' AND record_no = 1"
    )
    assert rows_of(cells_df, "column_name", "value") == [
        ("appid", "1"),
        ("racing", "9"),
        ("space", "4"),
    ]
    assert rows_of(InputTables(spark, out_dir).games)[0][:4] == (
        1,
        "Star Racer",
        date(2020, 1, 1),
        1,
    )
    assert rows_of(InputTables(spark, out_dir).tag_votes) == rows_of(
        InputTables(spark, worked).tag_votes
    )
    assert rows_of(datasets.content_dataset(spark, out_dir)) == rows_of(
        datasets.content_dataset(spark, worked)
    )

    (download / "tag_votes.csv").write_text("space,appid\n3,8\n")
    download_import(spark, download, out_dir)
    assert rows_of(InputTables(spark, out_dir).tag_votes) == [(3, 8)]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (
            'steam_appid,about_the_game\n1,"cut\noff',
            MalformedCsvError,
            "ends inside a quoted field",
        ),
        ("steam_appid,text\n1,a\n", SchemaError, "no column about_the_game"),
        ("", SchemaError, "no column steam_appid"),
    ],
)
def test_malformed_download_raises_and_writes_no_output(
    spark, download, text, error, message
):
    (download / "game_descriptions.csv").write_text(text)
    with pytest.raises(error, match=message):
        download_import(spark, download, f"{download}/out")
    assert not store.exists(spark, f"{download}/out")
