"""Static tables range-partitioned by key, so that lookups read only the partitions they need."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.functions.names import quoted
from gamekin.limits import Limits
from gamekin.operators.joins import filter_by_keys
from gamekin.sources import store

# Each bucket's lower bound is held on the driver, so the count is capped. Past the cap, buckets get larger instead.
MAX_BUCKETS = 1 << 16
_BUCKET_COLUMN = "key_bucket"


class BucketedTable:
    """A copy of a table range-partitioned on an integer ``key``, with one directory per bucket.

    The copy is written to ``path`` once and reused by later runs as long as they pass the same ``label``.
    """

    def __init__(self, table: DataFrame, key: str, path: str, label: str = ""):
        spark, self.key = table.sparkSession, key
        version = store.get_current_version(spark, path)
        if version is None or version.label.partition("-")[2] != label:
            self._write(table, path, label)
            version = store.require_current_version(spark, path)
        if int(version.label.partition("-")[0]) == 1:
            self.rows = spark.read.schema(table.schema).parquet(version.path)
            self.starts = None
        else:
            self.rows = spark.read.schema(
                f"{table.schema.toDDL()}, {_BUCKET_COLUMN} int"
            ).parquet(f"{version.path}/rows")
            self.starts = np.array(
                sorted(spark.read.parquet(f"{version.path}/starts").collect())
            ).reshape(-1, 2)

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows of the buckets that cover ``lookup_keys``, a single-column DataFrame of any size."""
        if self.starts is None:
            return self.rows
        lower_bounds, bucket_ids = self.starts.T

        def find_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices = np.unique(np.searchsorted(lower_bounds, batch[0], "right"))
                yield pa.record_batch({"bucket": bucket_ids[indices[indices > 0] - 1]})

        matched_buckets = (
            lookup_keys.dropna()
            .mapInArrow(find_buckets, "bucket long")
            .distinct()
            .collect()
        )
        return self.rows.filter(
            f"{_BUCKET_COLUMN} IN ({', '.join(str(row.bucket) for row in matched_buckets) or 'NULL'})"
        ).drop(_BUCKET_COLUMN)

    def holding(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``, reading only the buckets that cover those keys."""
        if self.starts is not None:
            return filter_by_keys(self.around(lookup_keys), self.key, lookup_keys)
        matched_rows = self.rows.join(
            lookup_keys.toDF(self.key).distinct(), self.key, "left_semi"
        )
        return matched_rows.select(*map(quoted, self.rows.columns))

    def _write(self, table: DataFrame, path: str, label: str) -> None:
        spark = table.sparkSession
        num_buckets = min(
            math.ceil(table.count() / Limits.of(spark).bucket_rows), MAX_BUCKETS
        )
        if num_buckets <= 1:
            store.write_table(table, path, f"1-{label}")
            return
        with store.publishing(spark, path, f"{num_buckets}-{label}") as output_dir:
            partitioned = table.repartitionByRange(num_buckets, self.key).withColumn(
                _BUCKET_COLUMN, F.spark_partition_id()
            )
            partitioned.sortWithinPartitions(
                _BUCKET_COLUMN, self.key
            ).write.partitionBy(_BUCKET_COLUMN).parquet(f"{output_dir}/rows")
            lower_bounds = (
                spark.read.parquet(f"{output_dir}/rows")
                .groupBy(_BUCKET_COLUMN)
                .agg(F.min(self.key).alias("lowest"))
            )
            lower_bounds.select("lowest", _BUCKET_COLUMN).dropna().write.parquet(
                f"{output_dir}/starts"
            )
