"""Read and write RFC 4180 CSV with a header: embedded quotes are doubled and backslashes are literal.

Fields may span lines, so Spark's reader cannot split a file. That is fine for our own exports, which consist of many
files of bounded size. External files may be arbitrarily large, and are read with ``gamekin.sources.csv_splits``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from gamekin.session import with_session_config
from gamekin.sources import store
from gamekin.sources.csv_splits import SplittableCsv
from gamekin.sources.schemas import require_columns

RECORDS_PER_FILE = 250_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default charToEscapeQuoteEscaping, the parser would drop NUL characters.
_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
}
# With nullValue set to this Unicode noncharacter, only unquoted empty fields are read as null.
_NULL_SENTINEL = "\uffff"


def write_csv(df: DataFrame, path: str, label: str = "") -> None:
    """Write a new version of a CSV table. Nulls are written as empty fields and empty strings as two quotes."""
    spark = df.sparkSession
    # Display tags may differ only in case, which Spark otherwise rejects as duplicate columns.
    if len({name.lower() for name in df.columns}) < len(df.columns):
        df = with_session_config(df, {"spark.sql.caseSensitive": "true"})
    writer = df.write.format("csv").options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    )
    store.publish_version(spark, writer, path, label)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    others: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by header name. A missing column or a value of the wrong type is an error.

    Args:
        path: A file, a directory of files, or an output of ``write_csv``.
        others: The data type of all undeclared columns. If omitted, they are dropped.
        keep_empty: Read a quoted empty field as ``''``. Otherwise every empty field is null.
    """
    location = store.resolve_read_path(spark, path)
    declared_schema = StructType.fromDDL(schema)
    if location == str(path):
        csv_source = SplittableCsv(spark, location)
        read_schema = (
            schema_from_header(location, csv_source.header, schema, others)
            if others
            else declared_schema
        )
        return csv_source.records(read_schema, keep_empty=keep_empty)

    # Set lineSep explicitly, because the parser also normalizes auto-detected line endings inside quoted values.
    reader = spark.read.options(**CSV_OPTIONS, **_READ_OPTIONS, lineSep="\n")
    # Spark applies a CSV schema by position, so its field order must match the header.
    file_schema = schema_from_header(
        str(path), reader.csv(location).columns, schema, others or "string"
    )
    if keep_empty:
        reader = reader.option("nullValue", _NULL_SENTINEL)
    df = reader.schema(file_schema).csv(location)
    return df if others else df.to(declared_schema)


def schema_from_header(
    source: str, header: list[str], required: str, others: str, optional: str = ""
) -> StructType:
    """Build a schema in header order, taking types from ``required`` or ``optional`` and defaulting to ``others``."""
    require_columns(source, header, StructType.fromDDL(required).names)
    declared = StructType.fromDDL(", ".join(filter(None, [required, optional])))
    other_type = DataType.fromDDL(others)
    return StructType(
        [
            declared[name] if name in declared.names else StructField(name, other_type)
            for name in header
        ]
    )


def read_wide_csv(
    spark: SparkSession, path: str, data_type: str
) -> tuple[list[str], DataFrame]:
    """Read a CSV whose column names are data. Return the header and ``data_type`` columns named ``c0``, ``c1``, ..."""
    location = store.resolve_read_path(spark, path)
    options = {
        **CSV_OPTIONS,
        **_READ_OPTIONS,
        "lineSep": _detect_line_ending(spark, location),
        "enforceSchema": True,
    }
    header = list(spark.read.options(**options).csv(location, header=False).first())
    schema = ", ".join(f"c{index} {data_type}" for index in range(len(header)))
    return header, spark.read.options(**options).csv(location, schema)


def _detect_line_ending(spark: SparkSession, location: str) -> str:
    header = spark.read.text(location, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
