"""Deduplication of rows that were delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def without_repeats(frame: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical. Streaming state retains every key."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    # Spark deduplicates map-side only in batch queries. A stream would shuffle all duplicates of a key to one task.
    return (
        frame.mapInArrow(deduplicate_batches, frame.schema)
        if frame.isStreaming
        else frame
    ).dropDuplicates([key])
