"""Streaming sources for incoming Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamekin.sources import store

# Minimum rows per file when splitting a backfill batch, since tiny files cost more to open than to read.
MIN_FILE_ROWS = 1000


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def create_backfill_stream(
    df: DataFrame, folder: str, schema: str, num_batches: int
) -> DataFrame:
    """Replay a table in about ``num_batches`` micro-batches to bootstrap a new stream's state from historical data.

    The table is copied to ``folder`` once, in evenly sized files, so a resumed run reads the same files.
    """
    spark = df.sparkSession
    if not store.get_current_version(spark, folder):
        rows_per_batch = max(math.ceil(df.count() / num_batches), 1)
        files_per_batch = max(
            min(rows_per_batch // MIN_FILE_ROWS, spark.sparkContext.defaultParallelism),
            1,
        )
        writer = df.select(*StructType.fromDDL(schema).names).write.format("parquet")
        store.publish_version(
            spark,
            writer.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
            ),
            folder,
        )
    location = store.resolve_read_path(spark, folder)
    file_count = len(spark.read.schema(schema).parquet(location).inputFiles())
    return read_file_stream(
        spark, location, schema, max(math.ceil(file_count / num_batches), 1)
    )
