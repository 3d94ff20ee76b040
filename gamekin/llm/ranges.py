"""Deterministic range partitioning.

``repartitionByRange`` picks its boundaries from a random sample, so they differ between runs. This module samples
rows by the hash of their key, so the same rows produce the same ranges on any cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.llm.expressions import collection_literal

SAMPLES_PER_RANGE = 32


def compute_range_boundaries(
    df: DataFrame, key: str, weight: Column, total_weight: int, num_ranges: int
) -> list:
    """Return fewer than ``num_ranges`` ascending keys that split the rows into ranges of roughly equal weight."""
    stride = max(total_weight // (num_ranges * SAMPLES_PER_RANGE), 1)
    sampled_df = df.filter(
        F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(stride)) < weight)
    )
    sampled_keys = sorted(row[0] for row in sampled_df.select(key).distinct().collect())
    return sorted(
        {
            sampled_keys[len(sampled_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sampled_keys
        }
    )


def range_partition_id(df: DataFrame, key: str, boundaries: list) -> Column:
    """Return the number of ascending ``boundaries`` below each row's key, by binary search. Null keys map to 0."""
    boundary_array = collection_literal(
        boundaries, f"array<{df.schema[key].dataType.simpleString()}>"
    )
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < F.col(key), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
