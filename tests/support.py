"""Test helpers for comparing results and temporarily overriding Spark configuration."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gamekin.jobs.sql import build_statement
from gamekin.limits import CONF_PREFIX

INPUT_TABLES = (
    "games",
    "game_descriptions",
    "tag_votes",
    "review_responses",
    "title_requests",
    "listing_updates",
    "tag_fixes",
    "edition_phrases",
    "stop_words",
    "embeddings",
)
LARGE_SCALE_LIMITS = {
    "broadcast_bytes": 0,
    "join_task_rows": 40,
    "block_rows": 24,
    "pack_rows": 6,
    "crowded_rows": 4,
    "comparisons_per_signature": 0,
    "routed_percent": 10**9,
    "paired_rows": 2,
    "bucket_rows": 3,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_limits(spark: SparkSession, **values: int) -> AbstractContextManager[None]:
    """Override the library's size limits, restoring the previous values on exit."""
    return settings(
        spark, {CONF_PREFIX + name: value for name, value in values.items()}
    )


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of shuffle write ``bytes`` and ``rows`` for all stages in the block, populated on exit."""
    sc = spark.sparkContext
    shuffle_metrics = Counter()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield shuffle_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics.update(
                bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
            )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def expected_rows(connection: duckdb.DuckDBPyConnection, job_name: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB and return the result as an Arrow table."""
    return connection.sql(build_statement(job_name)).to_arrow_table()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as deterministically sorted tuples, with nulls first and floats compared last."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or only the given columns, ordered by ``sort_rows``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_close(
    actual: list[tuple], expected: Iterable[Iterable], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with an absolute tolerance."""

    def values_match(left: object, right: object) -> bool:
        use_tolerance = isinstance(left, float) and isinstance(right, float | int)
        return (
            math.isclose(left, right, rel_tol=0, abs_tol=tolerance)
            if use_tolerance
            else left == right
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows."""

    def get_fields(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type) for field in table.schema]

    def get_rows(table: pa.Table) -> list[tuple]:
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))

    assert get_fields(actual) == get_fields(
        expected
    ), f"got {get_fields(actual)}, expected {get_fields(expected)}"
    assert_close(get_rows(actual), get_rows(expected))
