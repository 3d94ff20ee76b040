"""Tests for reading and writing files."""

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gamekin.sources import lists, store
from gamekin.sources.csv_files import read_csv, write_csv
from gamekin.sources.schemas import PHRASES, TAG_MAPPING, SchemaError
from gamekin.sources.tables import MissingTableError, InputTables
from gamekin.sources.workspace import new_scratch_path, create_local_table, stage
from tests.catalogs import day_timestamp, write_rows
from tests.support import sort_rows, override_limits, rows_of

TEXTS_SCHEMA = "id long, first string, last string"


def make_csv_edge_cases() -> list[tuple]:
    """Build synthetic rows with values that CSV writers and readers often corrupt."""
    rng = random.Random(5)
    fragments = [
        "a",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\r\n",
        "\t",
        " ",
        "#",
        "é🎲",
        "\N{BYTE ORDER MARK}",
        "\x00",
    ]
    values = [None, "", "NA", "null", "0451", '""', "x" * 100_000, *fragments]
    values += [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(1500)
    ]
    return [(id_, value, value) for id_, value in enumerate(values)]


def make_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias("id")
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = make_csv_edge_cases()
    write_csv(create_local_table(spark, rows, TEXTS_SCHEMA), f"{tmp_path}/texts")
    assert rows_of(
        read_csv(spark, f"{tmp_path}/texts", TEXTS_SCHEMA, keep_empty=True)
    ) == sort_rows(rows)
    empty_as_null_rows = [(id_, first or None) for id_, first, _ in rows]
    assert rows_of(
        read_csv(spark, f"{tmp_path}/texts", "id long, last string")
    ) == sort_rows(empty_as_null_rows)


def test_csv_is_readable_by_other_tools(spark, tmp_path):
    rows = make_csv_edge_cases()
    write_csv(
        create_local_table(spark, rows, TEXTS_SCHEMA).coalesce(1), f"{tmp_path}/texts"
    )
    with next(tmp_path.glob("texts/*/*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        actual = list(csv.reader(file))
    assert actual == [
        ["id", "first", "last"],
        *([str(id_), first or "", last or ""] for id_, first, last in rows),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_by_header_name(spark, tmp_path, line_end):
    (tmp_path / "in.csv").write_bytes(
        line_end.join(["name,skip,id", '"a\r\nb\nc",x,1', ",y,2", ""]).encode()
    )
    assert rows_of(read_csv(spark, f"{tmp_path}/in.csv", "id long, name string")) == [
        (1, "a\r\nb\nc"),
        (2, None),
    ]


def test_read_csv_rejects_missing_column_or_malformed_value(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\nseven\n")
    with pytest.raises(SchemaError, match="no column name"):
        read_csv(spark, f"{tmp_path}/in.csv", "id long, name string")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/in.csv", "id long").collect()


def test_write_csv_allows_column_names_differing_only_in_case(spark, tmp_path):
    write_csv(
        spark.range(1)
        .select("id", "id", "id")
        .toDF("Co-op", "CO-OP", "2.5D ")
        .coalesce(1),
        f"{tmp_path}/wide",
    )
    assert (
        next(tmp_path.glob("wide/*/*.csv")).read_text().splitlines()[0]
        == "Co-op,CO-OP,2.5D "
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_write_table_can_overwrite_its_own_input(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    store.write_table(
        store.write_table(spark.range(2), path).selectExpr("id + 5 AS id"), path
    )
    assert rows_of(store.read_table(spark, path)) == [(5,), (6,)]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    store.write_table(spark.range(1), path)
    with pytest.raises(Exception, match="stopped"):
        store.write_table(make_failing_df(spark), path)
    assert rows_of(store.read_table(spark, path)) == [(0,)]
    assert (
        rows_of(store.write_table(spark.range(7, 8), path))
        == rows_of(store.read_table(spark, path))
        == [(7,)]
    )


def test_materialize_reuses_only_complete_table_with_same_label(spark, tmp_path):
    def materialize_and_count(num_rows: int, **options) -> int:
        return store.materialize(
            spark, str(tmp_path), lambda: spark.range(num_rows), **options
        ).count()

    with pytest.raises(store.NotBuiltError):
        store.materialize(spark, str(tmp_path))
    assert materialize_and_count(1) == 1
    (tmp_path / "v000001" / "_SUCCESS").unlink()
    assert [
        materialize_and_count(2),
        materialize_and_count(3),
        materialize_and_count(4, overwrite=True),
        materialize_and_count(5, label="new"),
        materialize_and_count(6, label="new"),
    ] == [2, 2, 4, 5, 5]


def test_mapping_round_trips_as_single_json_object_with_nulls(spark, tmp_path):
    entries = {"2.5d": "2.5D ", "none": None, 'q"\\': "Über"}
    lists.write_mapping(
        create_local_table(spark, entries.items(), TAG_MAPPING), str(tmp_path)
    )
    assert [json.loads(part.read_text()) for part in tmp_path.glob("*/part-*")] == [
        entries
    ]
    assert dict(lists.read_mapping(spark, str(tmp_path)).collect()) == entries


def test_read_mapping_rejects_non_string_values(spark, tmp_path):
    (tmp_path / "mapping.json").write_text('{"a": 1}')
    with pytest.raises(SchemaError):
        lists.read_mapping(spark, f"{tmp_path}/mapping.json")


def test_phrases_preserve_line_order_and_whitespace(spark, tmp_path):
    (tmp_path / "phrases.txt").write_bytes(b"B Pack\r\n\n A Pack \nlast")
    phrases_df = lists.read_phrases(spark, f"{tmp_path}/phrases.txt")
    assert rows_of(phrases_df) == [(1, "B Pack"), (3, " A Pack "), (4, "last")]
    lists.write_phrases(phrases_df.orderBy("phrase"), f"{tmp_path}/again")
    assert rows_of(lists.read_phrases(spark, f"{tmp_path}/again")) == [
        (1, "B Pack"),
        (2, " A Pack "),
        (3, "last"),
    ]
    with pytest.raises(ValueError, match="line break"):
        lists.write_phrases(
            create_local_table(spark, [(1, "a\nb")], PHRASES), f"{tmp_path}/again"
        )


def test_word_list_over_row_limit_is_kept_as_complete_table(spark, worked):
    with override_limits(spark, list_rows=3):
        assert rows_of(InputTables(spark, worked).stop_words.words.frame) == [
            ("and",),
            ("of",),
            ("on",),
            ("the",),
        ]


def test_input_tables_validate_columns_and_types(spark, tmp_path):
    write_rows(
        tmp_path / "game_descriptions.parquet", {"steam_appid": pa.int64()}, [(1,)]
    )
    write_rows(
        tmp_path / "tag_votes.parquet",
        {"appid": pa.int64(), "racing": pa.string()},
        [(1, "many")],
    )
    write_rows(
        tmp_path / "edition_phrases.parquet",
        {"phrase": pa.string(), "priority": pa.int32()},
        [("a", 1)],
    )
    tables = InputTables(spark, tmp_path)
    with pytest.raises(SchemaError, match="no column about_the_game"):
        assert tables.descriptions
    with pytest.raises(SchemaError, match="racing is string"):
        assert tables.tag_votes
    assert tables.edition_phrases.dtypes == [
        ("phrase", "string"),
        ("priority", "bigint"),
    ]
    assert rows_of(tables.edition_phrases) == [("a", 1)]


def test_table_is_read_from_first_matching_directory_regardless_of_format(
    spark, worked, tmp_path
):
    (tmp_path / "title_requests.csv").write_text(
        "title,query_no,list_id,requested_at\nGo,5,1,2024-01-03 00:00:00\n"
    )
    tables = InputTables(spark, tmp_path, worked)
    assert rows_of(tables.requests) == [("Go", 5, 1, day_timestamp(2))]
    assert tables.games.count() == 7
    with pytest.raises(MissingTableError, match="no table games"):
        assert InputTables(spark, tmp_path).games


def test_stop_words_default_to_english_when_table_is_missing(spark, sample, tmp_path):
    assert (
        InputTables(spark, tmp_path).stop_words == InputTables(spark, sample).stop_words
    )


def test_stage_size_estimate_includes_nested_values(spark):
    nested_exprs = (
        "array(struct(repeat('x', 1000) AS text))",
        "sequence(1, 100)",
        "map(id, repeat('y', 3000))",
    )
    staged = stage(spark.range(10).selectExpr(*nested_exprs))
    assert staged.rows == 10
    assert 48_000 < staged.bytes < 51_000


def test_scratch_paths_are_unique_and_in_shared_directory(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert Path(first_path).parent.name in spark.sparkContext.getCheckpointDir()


def test_local_scratch_directory_is_rejected_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=fake_context,
        conf={"spark.sql.warehouse.dir": "file:/home/spark-warehouse"},
    )
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        new_scratch_path(fake_spark)
