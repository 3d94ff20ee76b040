"""Streaming sinks. Both are idempotent because Spark may replay a micro-batch after a failure."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamekin.operators.ranking import top_k
from gamekin.operators.stacking import union_all
from gamekin.session import with_session_config
from gamekin.sources import store
from gamekin.sources.workspace import checkpoint

Trigger = Mapping[str, bool | str]
# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running instead.
AVAILABLE_NOW: Trigger = {"availableNow": True}
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_rocksdb_state_store(stream: DataFrame) -> DataFrame:
    """Use RocksDB for state that may not fit in memory. A restarted query keeps its original state store provider."""
    return with_session_config(
        stream, {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    sink: "KeyedTable | BatchLog",
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` per micro-batch, with its checkpoint next to ``sink``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{sink.path}_progress"
    )
    # Checkpointing evaluates the whole batch exactly once, however often ``write_batch`` reads it, which commits the state.
    return (
        writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(checkpoint(batch_df), batch_id)
        )
        .trigger(**trigger)
        .start()
    )


class KeyedTable:
    """A merge-on-read table with one row per key. Batches write only changes, and reads take the latest row per key.

    After ``MAX_CHANGE_SETS`` batches, the changes are compacted into a new snapshot to keep reads cheap.
    """

    MAX_CHANGE_SETS = 16
    _FULL, _CHANGES = "full", "changes"

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = key

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        if not store.get_current_version(self.spark, self.path):
            store.write_table(
                df.withColumn("_deleted", F.lit(False)), self.path, self._FULL
            )

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Atomically upsert the rows in ``df`` and delete the keys in ``deleted``."""
        changes = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            changes = union_all(
                [changes, deleted.select(*self.key, F.lit(True).alias("_deleted"))]
            )
        store.write_table(changes, self.path, self._CHANGES)
        if len(self._live_versions()) > self.MAX_CHANGE_SETS:
            store.write_table(
                self.read().withColumn("_deleted", F.lit(False)), self.path, self._FULL
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        df = self.spark.read.parquet(
            *(version.path for version in self._live_versions())
        )
        latest_df = top_k(
            df.withColumn("_version", store.version_number_column()),
            self.key,
            [F.desc("_version")],
            1,
            "_age",
        )
        return latest_df.filter("NOT _deleted").drop("_deleted", "_version", "_age")

    def _live_versions(self) -> list[store.Version]:
        versions = []
        for version in store.list_complete_versions(self.spark, self.path):
            versions.append(version)
            if version.label == self._FULL:
                return versions
        raise store.NotBuiltError(f"No run has created {self.path}")


class BatchLog:
    """An append-only table. If a batch is written more than once, only its latest write is read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        store.write_table(df, self.path, f"batch{batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        paths_by_batch: dict[str, str] = {}
        for version in store.list_complete_versions(self.spark, self.path):
            paths_by_batch.setdefault(version.label, version.path)
        return self.spark.read.schema(self.schema).parquet(*paths_by_batch.values())
