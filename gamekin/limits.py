"""Size limits that control how work is partitioned. None of them changes the result of an exact operator."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.gamekin."


@dataclass(frozen=True)
class Limits:
    """Tuning limits. Each field can be set in the session config, for example ``spark.gamekin.block_rows=4096``.

    Attributes:
        broadcast_bytes: Maximum measured size of a table that may be broadcast.
        join_task_rows: A join key that would produce more rows than this is salted.
        block_rows: Average number of rows on one side of a tile.
        block_bytes: Average number of bytes on one side of a tile.
        pack_rows: Buckets smaller than this are packed into a tile with other small buckets.
        crowded_rows: A feature that occurs in more vectors than this is subpartitioned by the next shared feature.
        comparisons_per_signature: Number of in-tile comparisons that cost as much as shuffling one signature.
            Inputs too small to justify the cost of signatures are compared directly.
        routed_percent: A row whose keys match more than this percentage of the other side is instead compared
            with that entire side once.
        paired_rows: Maximum size of a group whose members may be paired directly.
        list_rows: Maximum length of a list inlined in a query plan. Longer lists are joined instead.
        bucket_rows: Number of rows per bucket of a table used for streaming key lookups.
    """

    broadcast_bytes: int = 32 << 20
    join_task_rows: int = 2_000_000
    block_rows: int = 8192
    block_bytes: int = 32 << 20
    pack_rows: int = 1024
    crowded_rows: int = 16_384
    comparisons_per_signature: int = 6000
    routed_percent: int = 100
    paired_rows: int = 64
    list_rows: int = 50_000
    bucket_rows: int = 250_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            **{
                f.name: int(spark.conf.get(CONF_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions a stage needs to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
