"""Versioned outputs that a rerun can safely replace.

An output is a directory of numbered versions (``v000001``, ``v000002``, ...), and the current version is the latest
one with Spark's ``_SUCCESS`` marker. Writes only ever add a version. An interrupted run therefore leaves the previous
version readable, partially written files are never used, and a job may replace the table that it is reading.
Nothing is renamed or deleted, so this also holds on object stores. Concurrent writes to one output are not supported.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gamekin.functions.names import quoted

_VERSION_DIR_PATTERN = re.compile(r"v(\d{6,})(?:-(.+))?")


class NotBuiltError(FileNotFoundError):
    """Raised when an output is requested before any run has committed it."""


class Version(NamedTuple):
    """One version of an output. The label identifies what it was built from."""

    number: int
    label: str
    path: str


def list_complete_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Return the committed versions of an output, newest first."""
    newest_first = sorted(_list_versions(spark, path), reverse=True)
    return (
        version for version in newest_first if exists(spark, f"{version.path}/_SUCCESS")
    )


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(list_complete_versions(spark, path), None)


def version_number_column() -> Column:
    """Return a column with the version number that each row was read from."""
    return F.regexp_extract("_metadata.file_path", r"/v(\d+)[^/]*/[^/]+$", 1).cast(
        "long"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory that this run has just created for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark resolves it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` is a versioned output, otherwise ``path`` itself."""
    return (
        require_current_version(spark, path).path
        if _list_versions(spark, path)
        else str(path)
    )


def publish_version(
    spark: SparkSession, writer: DataFrameWriter, path: str, label: str = ""
) -> str:
    """Write the next version of an output with a configured writer and return that version's directory."""
    version_dir = _next_version_path(spark, path, label)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).mode(
        "errorifexists"
    ).save(version_dir)
    return version_dir


@contextmanager
def publishing(spark: SparkSession, path: str, label: str = "") -> Iterator[str]:
    """Yield the directory of an output's next version, and commit it atomically when the block succeeds."""
    version_dir = _next_version_path(spark, path, label)
    yield version_dir
    fs, marker_path = _get_filesystem_and_path(spark, f"{version_dir}/_SUCCESS")
    fs.create(marker_path).close()


def fingerprint_tables(*tables: DataFrame, settings: object = "") -> str:
    """Return a fingerprint of the tables' rows and columns, independent of row order and storage location."""

    def hash_rows(table_index: int, df: DataFrame) -> DataFrame:
        hash_args = ", ".join(
            f"{name}, isnull({name})" for name in map(quoted, df.columns)
        )
        return df.selectExpr(
            f"CAST(xxhash64({table_index}, {hash_args}) AS decimal(28)) AS hash"
        )

    (checksum,) = (
        reduce(DataFrame.union, starmap(hash_rows, enumerate(tables)))
        .agg(F.sum("hash"))
        .first()
    )
    return hashlib.sha256(
        repr((str(checksum), [df.columns for df in tables], settings)).encode()
    ).hexdigest()[:16]


def write_table(df: DataFrame, path: str, label: str = "") -> DataFrame:
    """Write a new version of a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_version(spark, df.write.format("parquet"), path, label)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a Parquet table."""
    return spark.read.parquet(require_current_version(spark, path).path)


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame] | None = None,
    *,
    label: str = "",
    overwrite: bool = False,
) -> DataFrame:
    """Reuse the current version if it matches ``label``; otherwise call ``build`` and write its result."""
    current_version = None if overwrite else get_current_version(spark, path)
    if current_version and current_version.label == label:
        return spark.read.parquet(current_version.path)
    if build is None:
        raise NotBuiltError(
            f"{path} holds no reusable table, and no input was given to build one from"
        )
    return write_table(build(), path, label)


def require_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, or raise ``NotBuiltError`` if there is none."""
    version = get_current_version(spark, path)
    if version is None:
        raise NotBuiltError(f"No run has completed {path}")
    return version


def _next_version_path(spark: SparkSession, path: str, label: str) -> str:
    next_number = (
        max((version.number for version in _list_versions(spark, path)), default=0) + 1
    )
    return f"{path}/v{next_number:06d}" + (f"-{label}" if label else "")


def _list_versions(spark: SparkSession, path: str) -> list[Version]:
    fs, pattern = _get_filesystem_and_path(spark, f"{path}/v[0-9]*")
    names = (status.getPath().getName() for status in fs.globStatus(pattern) or ())
    matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
    return [
        Version(int(match[1]), match[2] or "", f"{path}/{match[0]}")
        for match in matches
    ]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
