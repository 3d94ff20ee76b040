"""Ingestion of the store's published data, which consists of three large CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.concurrency import map_concurrently
from gamekin.functions.names import quoted, string_array
from gamekin.jobs.common import resolve_output_dir
from gamekin.operators.stacking import union_with_label
from gamekin.sources import schemas, store
from gamekin.sources.csv_files import schema_from_header
from gamekin.sources.csv_splits import SplittableCsv
from gamekin.sources.workspace import checkpoint_to_parquet

# Per file: (required columns, optional columns, default type for any other column).
DOWNLOAD_SPECS = {
    "games": (schemas.GAMES, "release_date date", "string"),
    "game_descriptions": (schemas.DESCRIPTIONS, "", "string"),
    "tag_votes": (schemas.TAG_VOTES, "", "bigint"),
}
_RECORD_NO_COL = "_record_no"


def download_import(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Turn ``games.csv``, ``game_descriptions.csv`` and ``tag_votes.csv`` into typed tables for the other jobs.

    Many tasks share each file, although its records span lines. Stores ``NAME.parquet`` for each, once all three have
    been read without an error. Lists every imported cell that is neither null nor a tag without votes.
    """
    input_dir = str(tables_dir).rstrip("/")
    output_dir = resolve_output_dir(spark, out_dir)

    def load_csv(name: str) -> DataFrame:
        required, optional, default_type = DOWNLOAD_SPECS[name]
        csv_file = SplittableCsv(spark, f"{input_dir}/{name}.csv")
        schema = schema_from_header(
            csv_file.location, csv_file.header, required, default_type, optional
        )
        return checkpoint_to_parquet(csv_file.records(schema, numbered=_RECORD_NO_COL))

    tables = map_concurrently(spark, DOWNLOAD_SPECS, load_csv)
    map_concurrently(
        spark,
        tables,
        lambda name: store.write_table(
            tables[name].drop(_RECORD_NO_COL), f"{output_dir}/{name}.parquet"
        ),
    )
    return union_with_label(
        "source",
        {
            name: _unpivot_cells(table, name == "tag_votes")
            for name, table in tables.items()
        },
    )


def _unpivot_cells(table: DataFrame, is_vote_table: bool) -> DataFrame:
    """Unpivot a table to ``(record_no, column_name, value)`` rows, dropping nulls and zero vote counts."""
    columns = [name for name in table.columns if name != _RECORD_NO_COL]
    values_sql = ", ".join(
        quoted(name) if is_vote_table else f"string({quoted(name)})" for name in columns
    )
    cells = table.selectExpr(
        f"{_RECORD_NO_COL} AS record_no",
        f"posexplode(array({values_sql})) AS (place, value)",
    ).dropna()
    if is_vote_table:
        cells = cells.filter(
            (F.col("value") != 0) | (F.col("place") == columns.index("appid"))
        )
    column_name = string_array(columns)[F.col("place")].alias("column_name")
    return cells.select("record_no", column_name, F.col("value").cast("string"))
