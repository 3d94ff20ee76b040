"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import uuid
from collections.abc import Iterable, Sequence
from threading import Lock
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gamekin.functions.names import quoted
from gamekin.sources import store

_PLANNING_LOCK = Lock()


class Staged(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def derive(self, frame: DataFrame) -> "Staged":
        """Reuse these size statistics for a derived DataFrame of similar or smaller size."""
        return self._replace(frame=frame)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting, a cluster uses a folder in its warehouse, unless that lies on one machine. A session that runs
    in a single process uses its own folder under ``spark.local.dir``, which Spark clears when the session ends.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        local_mode = re.fullmatch(r"local(\[.*\])?", sc.master)
        parent = (
            SparkFiles.getRootDirectory()
            if local_mode
            else spark.conf.get("spark.sql.warehouse.dir")
        )
        if not local_mode and urlparse(parent).scheme in ("", "file"):
            raise ValueError(
                f"Set spark.checkpoint.dir to a folder that all executors share; {parent} is a local one"
            )
        checkpoint_dir = f"{parent.rstrip('/')}/gamekin-scratch"
    if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/gamekin-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    # Spark evaluates expressions on local relations during plan optimization, and lambda expressions give wrong
    # results if two threads do that at once. Plans are therefore optimized under a lock, then executed concurrently.
    with _PLANNING_LOCK:
        get_checkpoint_dir(frame.sparkSession)
        frame._jdf.queryExecution().optimizedPlan()
    return frame.checkpoint()


def stage(frame: DataFrame) -> Staged:
    """Checkpoint a DataFrame and collect its row count and estimated size in the same pass."""
    row_size_sql = " + ".join(
        _size_estimate_sql(quoted(field.name), field.dataType) for field in frame.schema
    )
    observed_df = frame.observe(
        "size", F.expr("count(1)"), F.expr(f"coalesce(sum({row_size_sql}), 0L)")
    )
    checkpointed_df = checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy cluster may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    return Staged(checkpointed_df, metrics.getLong(0), metrics.getLong(1))


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to a scratch directory that is deleted when the application exits.

    A regular checkpoint inherits its plan's size estimate, which iterative self-joins square on every iteration until
    planning stalls. Parquet files give the optimizer their actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    store.delete_on_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, with its rows embedded in the query plan."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_estimate_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return (
            _size_estimate_sql(f"map_keys({expr})", keys_type)
            + " + "
            + _size_estimate_sql(f"map_values({expr})", values_type)
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _size_estimate_sql("element", data_type.elementType)
        if "element" in element_size_sql:
            return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_size_sql}), 8L)"
        return f"24L + greatest(size({expr}), 0) * ({element_size_sql})"
    return "8L"
