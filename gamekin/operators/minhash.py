"""MinHash locality-sensitive hashing (LSH) for bucketing similar token sets.

Input sets are ``(id, tokens)`` rows, where each token is a 64-bit hash. The probability that two sets have the same
minimum token under a random permutation equals their Jaccard similarity.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import flatten_lists
from gamekin.limits import Limits
from gamekin.operators.ordering import with_row_number
from gamekin.sources.workspace import checkpoint, stage

HASHES_PER_KEY = 4
# Number of bits that each MinHash value contributes to a tree's sort key.
PATH_BITS = (32, 12, 10, 10)
MIN_TREES = 16


def band_keys(
    token_sets: DataFrame, threshold: float, false_negative_rate: float
) -> DataFrame:
    """Return LSH band keys as ``(id, key)``.

    Two sets with Jaccard similarity ``threshold`` share no key with probability at most ``false_negative_rate``.
    """
    collision_prob = min(threshold**HASHES_PER_KEY, 1 - false_negative_rate)
    num_bands = math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    return _min_hash_keys(
        token_sets.filter(F.size("tokens") > 0), range(num_bands), sum
    ).drop("trial")


def build_lsh_forest(token_sets: DataFrame, num_sets: int, trees: range) -> DataFrame:
    """Return ``(id, tree, bucket)``. Each tree sorts the sets by a few MinHash values into equal-sized buckets.

    This is the LSH forest of Bawa, Condie and Ganesan (2005). Bucketing by position instead of by hash value gives a
    fixed bucket size regardless of token frequency: the square root of the number of sets, capped at ``pack_rows``.
    """
    rows_per_tree = max(num_sets, 1)
    num_buckets = max(
        math.isqrt(rows_per_tree),
        math.ceil(rows_per_tree / Limits.of(token_sets.sparkSession).pack_rows),
    )
    paths = checkpoint(
        _min_hash_keys(token_sets, trees, _pack_tree_path).withColumnRenamed(
            "trial", "tree"
        )
    )
    bucket = F.floor(F.col("position") % rows_per_tree / (rows_per_tree / num_buckets))
    ordered = with_row_number(paths, ["tree", "key", "id"], "position")
    return ordered.select("id", "tree", F.xxhash64("tree", bucket).alias("bucket"))


def build_lsh_forest_for_recall(
    token_sets: DataFrame, num_sets: int, pairs: DataFrame, recall: float
) -> DataFrame:
    """Build an LSH forest that reaches ``recall`` on the sample ``pairs`` ``(id, neighbor_id)``.

    Returns the fewest trees needed to reach the target, with a minimum of ``MIN_TREES``.
    """
    sample = stage(pairs.select("id", "neighbor_id"))
    required_pairs = math.ceil(recall * sample.rows)
    num_trees = MIN_TREES
    forest = checkpoint(build_lsh_forest(token_sets, num_sets, range(num_trees)))
    while (
        len(collision_trees := _first_collision_trees(forest, sample.frame))
        < required_pairs
    ):
        forest = forest.unionByName(
            checkpoint(
                build_lsh_forest(token_sets, num_sets, range(num_trees, 2 * num_trees))
            )
        )
        num_trees = 2 * num_trees
    return forest.filter(
        F.col("tree") <= max([MIN_TREES - 1, *collision_trees[:required_pairs]])
    )


def _first_collision_trees(forest: DataFrame, sample: DataFrame) -> list[int]:
    """Return the first tree in which each sample pair collides, sorted ascending. Omits pairs that never collide."""
    # Both broadcasts hold at most one row per sample pair and tree.
    sample_buckets = F.broadcast(forest.join(F.broadcast(sample), "id"))
    collisions = forest.withColumnRenamed("id", "neighbor_id").join(
        sample_buckets, ["neighbor_id", "tree", "bucket"]
    )
    first_collisions = collisions.groupBy("id", "neighbor_id").agg(
        F.min("tree").alias("tree")
    )
    return sorted(row.tree for row in first_collisions.select("tree").collect())


def _min_hash_keys(
    token_sets: DataFrame,
    trials: range,
    combine: Callable[[list[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Return ``(id, trial, key)``, where each key combines MinHash values that are independent across trials."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = flatten_lists(batch["tokens"])
            tokens, offsets = tokens.view(np.uint64), np.cumsum(lengths) - lengths
            for trial in trials:
                # Tokens are already hashed, so multiplying by an odd number is enough to get a new permutation.
                factors = (
                    np.random.default_rng(trial).integers(
                        1 << 64, size=HASHES_PER_KEY, dtype=np.uint64
                    )
                    | 1
                )
                keys = combine(
                    [
                        np.minimum.reduceat(tokens * factor, offsets)
                        for factor in factors
                    ]
                ).view(np.int64)
                yield pa.record_batch(
                    {"id": batch["id"], "trial": np.full(len(keys), trial), "key": keys}
                )

    tokens = (
        F.when(F.size("tokens") > 0, F.col("tokens"))
        .otherwise(F.array(F.lit(0)))
        .alias("tokens")
    )
    schema = (
        f"id {token_sets.schema['id'].dataType.simpleString()}, trial long, key long"
    )
    return token_sets.select("id", tokens).mapInArrow(compute_keys, schema)


def _pack_tree_path(hashes: list[np.ndarray]) -> np.ndarray:
    """Pack the low bits of each hash into one sort key, with the first hash in the most significant position."""
    path = np.zeros_like(hashes[0])
    for min_hash, bits in zip(hashes, PATH_BITS, strict=True):
        path = (path << bits) | (min_hash & ((1 << bits) - 1))
    return path
