"""Tiled pairwise comparison that co-locates rows without shuffling row pairs.

A *tile* pairs a bounded block of left rows with a bounded block of right rows. A kernel compares the two blocks within
one task and returns only the qualifying pairs. Rows are routed to tiles by key. Hot keys are split across as many
tiles as needed and small keys are packed together, so tasks stay balanced under any skew. Both sides identify their
rows by an ``id`` column.

When every block is compared with many others, shuffling a replica to each tile would be quadratic in the input size.
Such blocks are instead stored once, each serialized as a single row, and a cross join rereads them for every tile.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamekin import effort
from gamekin.kernels.arrays import from_bytes, serialize_table
from gamekin.limits import Limits
from gamekin.operators.joins import skew_aware_join
from gamekin.sources.workspace import Staged, checkpoint, stage

# Minimum number of comparisons that justifies the overhead of a separate task.
MIN_TASK_COMPARISONS = 500_000
MIN_TASK_ROWS = 4096
MAX_TASK_OUTPUT_BYTES = 128 << 20
MAX_PARTITIONS = 200_000
# If both sides have more blocks than this, the blocks are stored once instead of being replicated to their tiles.
MAX_REPLICATION = 3


class Kernel(NamedTuple):
    """A comparison function for the two non-empty blocks of a tile, and its output schema.

    ``counted_as`` is the ``gamekin.effort`` counter for the tile's pairs, or ``None`` if the kernel counts them itself.
    """

    compare: Callable[[pa.Table, pa.Table], pa.Table]
    schema: StructType | str
    counted_as: str | None = "met"


def block_rows(side: Staged) -> int:
    """Return the number of rows per block for this table, given the row and byte limits."""
    limits = Limits.of(side.frame.sparkSession)
    return max(
        1, min(limits.block_rows, limits.block_bytes * side.rows // max(side.bytes, 1))
    )


def should_route_by_signature(
    left: Staged, right: Staged, num_signatures: float
) -> bool:
    """Return whether shuffling this many signatures is cheaper than comparing all pairs directly."""
    return (
        left.rows * right.rows
        > Limits.of(left.frame.sparkSession).comparisons_per_signature * num_signatures
    )


def compare_directly(
    left: Staged, right: Staged, kernel: Kernel, *, mirrored: bool = False
) -> DataFrame:
    """Compare every pair of rows exactly once, for inputs that would not benefit from routing by key.

    With ``mirrored``, both sides are the same table and only the upper triangle of the tile grid is compared.
    """
    parallelism = left.frame.sparkSession.sparkContext.defaultParallelism
    target_tasks = max(
        1, min(parallelism, left.rows * right.rows // MIN_TASK_COMPARISONS)
    )
    right_blocks = max(1, math.ceil(right.rows / block_rows(right)))
    left_blocks = max(
        math.ceil(left.rows / block_rows(left)), math.ceil(target_tasks / right_blocks)
    )
    if mirrored:
        left_blocks = right_blocks = max(right_blocks, round(math.sqrt(target_tasks)))
    if min(left_blocks, right_blocks) > MAX_REPLICATION:
        return _compare_stored_blocks(
            left, right, left_blocks, right_blocks, kernel, mirrored
        )
    num_tiles = left_blocks * right_blocks

    def get_tile_id(row: Column, column: Column) -> Column:
        return F.when(
            F.lit(not mirrored) | (row <= column), row * right_blocks + column
        )

    def assign_tiles(
        side: Staged,
        num_blocks: int,
        num_other_blocks: int,
        tile_id_fn: Callable[..., Column],
    ) -> DataFrame:
        # Repartition first, or a single task would produce all replicas of a small, heavily replicated side.
        num_partitions = min(
            side.bytes * num_other_blocks // MAX_TASK_OUTPUT_BYTES, MAX_PARTITIONS
        )
        df = (
            side.frame.repartition(num_partitions, "id")
            if num_partitions > num_blocks
            else side.frame
        )
        return _replicate_to_tiles(
            df, F.lit(num_blocks), F.lit(num_other_blocks), tile_id_fn
        ).dropna(subset="tile")

    left_tiled = assign_tiles(left, left_blocks, right_blocks, get_tile_id)
    right_tiled = assign_tiles(
        right,
        right_blocks,
        left_blocks,
        lambda block, other_block: get_tile_id(other_block, block),
    )
    return compare_numbered_tiles(left_tiled, right_tiled, num_tiles, num_tiles, kernel)


def compare_in_place(few: Staged, right: Staged, kernel: Kernel) -> DataFrame:
    """Broadcast ``few`` (at most one block) and compare each pair once, without shuffling the larger ``right``."""
    broadcast_block = right.frame.sparkSession.sparkContext.broadcast(
        serialize_table(few.frame.toArrow())
    )
    compare = _with_pair_counting(kernel)
    block_size = block_rows(right)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_block = from_bytes(broadcast_block.value)
        for batch in batches if left_block.num_rows else ():
            for start in range(0, batch.num_rows, block_size):
                yield from compare(
                    left_block, pa.table(batch.slice(start, block_size))
                ).to_batches()

    return right.frame.mapInArrow(compare_batches, kernel.schema)


def compare_numbered_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    num_used_tiles: int,
    kernel: Kernel,
) -> DataFrame:
    """Compare rows that already have a ``tile`` ID below ``num_tiles``. ``num_used_tiles`` estimates the IDs in use."""
    return _apply_kernel(
        _partition_round_robin(left, num_tiles, num_used_tiles),
        _partition_round_robin(right, num_tiles, num_used_tiles),
        kernel,
    )


def pack_blocks(side: Staged, num_blocks: int) -> DataFrame:
    """Serialize each block into a single ``(block, rows)`` row. ``block`` IDs must be below ``num_blocks``."""

    def serialize_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": table["block"][:1],
                "rows": [serialize_table(table.drop_columns("block"))],
            }
        )

    return group_by_block(side.frame, side, num_blocks).applyInArrow(
        serialize_block, "block int, rows binary"
    )


def group_by_block(df: DataFrame, side: Staged, num_blocks: int) -> GroupedData:
    """Group rows by ``block``, sizing partitions from ``side`` so that a cross join can hold one in memory."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = max(
        math.ceil(side.bytes / Limits.of(df.sparkSession).block_bytes),
        side.rows // (4 * MIN_TASK_ROWS),
    )
    num_partitions = min(
        num_blocks,
        max(
            min_partitions,
            min(side.rows // MIN_TASK_ROWS, parallelism),
            math.ceil(math.sqrt(parallelism)),
        ),
    )
    return (
        df.withColumn("block", F.col("block").cast("int"))
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )


def cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join checkpointed blocks without a shuffle, aliasing the right columns as ``other`` and ``other_rows``."""
    return left.crossJoin(
        right.selectExpr("block AS other", "rows AS other_rows").hint(
            "shuffle_replicate_nl"
        )
    )


def map_blocks(
    blocks: DataFrame, func: Callable[..., pa.Table], schema: StructType | str
) -> DataFrame:
    """Call ``func`` with each row's column values as positional arguments and concatenate the resulting tables."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield from func(*(value.as_py() for value in row)).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def compare_in_groups(
    left: Staged, assignments: Staged, right: Staged, kernel: Kernel
) -> DataFrame:
    """Compare left rows with the right rows of each ``group`` they are assigned to, at most once per pair.

    Right groups are bounded in size but may be assigned any number of left rows. Groups with none are not shuffled.

    Args:
        assignments: Distinct ``(id, group)`` rows. Extra columns are passed to the kernel with the left row.
    """
    salt_counts = stage(
        assignments.frame.groupBy("group").agg(
            F.ceil(F.count("*") / block_rows(left)).alias("_parts")
        )
    )
    parallelism = left.frame.sparkSession.sparkContext.defaultParallelism
    num_blocks = sum(
        side.rows // max(block_rows(table), MIN_TASK_ROWS)
        for side, table in ((assignments, left), (right, right))
    )
    num_partitions = min(max(parallelism, num_blocks), MAX_PARTITIONS)

    tile_id = F.xxhash64("group", F.pmod(F.xxhash64("id"), "_parts"))
    tile_assignments = (
        skew_aware_join(assignments.frame, salt_counts, "group")
        .withColumn("tile", tile_id)
        .drop("group", "_parts")
    )
    left_tiled = left.frame.repartition(num_partitions, "id").join(
        tile_assignments.repartition(num_partitions, "id").hint("merge"), "id"
    )
    replicas = skew_aware_join(right.frame, salt_counts, "group").selectExpr(
        "*", "explode(sequence(0L, _parts - 1)) AS _part"
    )
    right_tiled = replicas.withColumn("tile", F.xxhash64("group", "_part")).drop(
        "group", "_parts", "_part"
    )
    return _apply_kernel(
        left_tiled.repartition(num_partitions, "tile"),
        right_tiled.repartition(num_partitions, "tile"),
        kernel,
    )


def compare_by_key(
    left: Staged,
    right: Staged,
    probes: DataFrame,
    postings: DataFrame,
    kernel: Kernel,
    *,
    others_only: bool = False,
    windows: bool = False,
) -> DataFrame:
    """Compare each left row with at least the right rows indexed under a key and level that it probes.

    A pair may be compared in several tiles, and packing may compare rows with no common key. If a left row, such as a
    long text, would have more candidates than the right side has rows, it is compared with each right row once instead.
    Routing therefore costs at most about as many comparisons per row as brute force.

    Probes and postings are read more than once, so checkpoint them if they are expensive to compute.

    Args:
        probes: ``(id, key, low, high)``: a left row looks up levels ``low`` to ``high`` of a key.
        postings: ``(id, key, level)``: a right row is indexed under a key, at one of a few integer levels.
        others_only: Self-matches are not needed, so keys used by only one row are skipped.
        windows: Probes cover narrow level ranges at any position, rather than the lowest levels.
    """
    limits = Limits.of(probes.sparkSession)
    level_buckets = stage(
        _build_level_buckets(probes, postings, limits, others_only, windows)
    )
    bucket_probes = skew_aware_join(probes, level_buckets, "key").filter(
        "low <= last AND high >= first"
    )
    # Probing a small bucket compares against the right side of the entire tile it is packed into.
    num_candidates = F.sum(F.greatest("right_rows", F.lit(limits.pack_rows // 2)))
    candidate_counts = (
        bucket_probes.select("id", "key", "first", "right_rows")
        .distinct()
        .groupBy("id")
        .agg(num_candidates)
    )
    over_limit = candidate_counts.toDF("id", "rows").filter(
        F.col("rows") > right.rows * limits.routed_percent // 100
    )
    high_fanout = stage(left.frame.join(over_limit.hint("merge"), "id", "left_semi"))
    if not high_fanout.rows:
        return _compare_level_buckets(
            left, right, probes, postings, level_buckets.frame, kernel
        )
    if high_fanout.rows == left.rows:
        return compare_directly(high_fanout, right, kernel)

    routed_probes = checkpoint(
        probes.join(high_fanout.frame.select("id").hint("merge"), "id", "left_anti")
    )
    routed_buckets = checkpoint(
        _build_level_buckets(routed_probes, postings, limits, others_only, windows)
    )
    routed_matches = _compare_level_buckets(
        left, right, routed_probes, postings, routed_buckets, kernel
    )
    return routed_matches.unionByName(compare_directly(high_fanout, right, kernel))


def with_constant_level(keys: DataFrame) -> DataFrame:
    """Convert ``(id, key)`` rows to level-0 probes or postings, for searches that do not use levels."""
    return keys.select(
        "id", "key", *(F.lit(0).alias(name) for name in ("level", "low", "high"))
    )


def _compare_stored_blocks(
    left: Staged,
    right: Staged,
    left_blocks: int,
    right_blocks: int,
    kernel: Kernel,
    mirrored: bool,
) -> DataFrame:
    def checkpoint_blocks(side: Staged, num_blocks: int) -> DataFrame:
        assigned_df = side.frame.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        )
        return checkpoint(pack_blocks(side.derive(assigned_df), num_blocks))

    left_packed = checkpoint_blocks(left, left_blocks)
    compare = _with_pair_counting(kernel)
    block_pairs = cross_join_blocks(
        left_packed,
        (
            left_packed
            if left is right and left_blocks == right_blocks
            else checkpoint_blocks(right, right_blocks)
        ),
    )
    tiles = (block_pairs.filter("block <= other") if mirrored else block_pairs).select(
        "rows", "other_rows"
    )
    return map_blocks(
        tiles, lambda *sides: compare(*map(from_bytes, sides)), kernel.schema
    )


def _build_level_buckets(
    probes: DataFrame,
    postings: DataFrame,
    limits: Limits,
    others_only: bool,
    windows: bool,
) -> DataFrame:
    """Merge each key's adjacent levels into buckets, and count the left and right rows of every probed bucket."""
    row_count = F.count("*").alias("rows")
    min_id_hash = F.min(F.xxhash64("id"))
    level_counts = postings.groupBy("key", "level").agg(
        row_count, min_id_hash.alias("holder")
    )
    # Bucket sizes grow fourfold, so a probe that needs only the first few rows of a key skips the rest.
    first_bucket_rows = limits.pack_rows / 8
    cumulative_rows = F.sum("rows").over(Window.partitionBy("key").orderBy("level"))
    bucket_index = (
        2 * cumulative_rows / limits.pack_rows
        if windows
        else F.log(4.0, 1 + 3 * cumulative_rows / first_bucket_rows)
    )
    level_buckets = (
        level_counts.withColumn("shelf", F.floor(bucket_index))
        .groupBy("key", "shelf")
        .agg(
            F.min("level").alias("first"),
            F.max("level").alias("last"),
            F.sum("rows").alias("right_rows"),
            F.min("holder").alias("holder"),
        )
    )
    probe_counts = probes.groupBy("key", "low", "high").agg(
        row_count, min_id_hash.alias("asker")
    )
    probed_buckets = (
        level_buckets.join(probe_counts.hint("merge"), "key")
        .filter("low <= last AND high >= first")
        .groupBy("key", "first", "last", "right_rows", "holder")
        .agg(F.sum("rows").alias("left_rows"), F.min("asker").alias("asker"))
    )
    return (
        probed_buckets.filter("left_rows > 1 OR right_rows > 1 OR asker != holder")
        if others_only
        else probed_buckets
    )


def _compare_level_buckets(
    left: Staged,
    right: Staged,
    probes: DataFrame,
    postings: DataFrame,
    level_buckets: DataFrame,
    kernel: Kernel,
) -> DataFrame:
    """Split large level buckets into tiles, pack small ones together, and compare their rows."""
    pack_rows = min(
        Limits.of(probes.sparkSession).pack_rows, block_rows(left), block_rows(right)
    )
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    is_packed = left_rows + right_rows <= pack_rows
    left_blocks = F.when(is_packed, 1).otherwise(F.ceil(left_rows / block_rows(left)))
    right_blocks = F.when(is_packed, 1).otherwise(
        F.ceil(right_rows / block_rows(right))
    )
    total_packed_rows, total_tile_rows = level_buckets.agg(
        F.sum(F.when(is_packed, left_rows + right_rows)),
        F.sum(left_rows * right_blocks + right_rows * left_blocks),
    ).first()
    pack_id = F.pmod(
        F.xxhash64("key"), F.lit(1 + (total_packed_rows or 0) // pack_rows)
    )
    bucket_id = F.when(is_packed, pack_id).otherwise(F.xxhash64("key", "first"))
    layout_cols = [
        bucket_id.alias("bucket"),
        left_blocks.alias("left_blocks"),
        right_blocks.alias("right_blocks"),
    ]
    layout = stage(level_buckets.select("key", "first", "last", *layout_cols))

    left_assignments = skew_aware_join(probes, layout, "key").filter(
        "low <= last AND high >= first"
    )
    right_assignments = skew_aware_join(postings, layout, "key").filter(
        "level BETWEEN first AND last"
    )
    return _compare_assigned_rows(
        left, right, left_assignments, right_assignments, kernel, total_tile_rows or 0
    )


def _compare_assigned_rows(
    left: Staged,
    right: Staged,
    left_assignments: DataFrame,
    right_assignments: DataFrame,
    kernel: Kernel,
    total_tile_rows: int,
) -> DataFrame:
    """Join rows to their ``(id, bucket, left_blocks, right_blocks)`` assignments and compare each bucket's tiles."""
    parallelism = left.frame.sparkSession.sparkContext.defaultParallelism
    rows_per_task = 8 * min(block_rows(left), block_rows(right))
    num_partitions = min(
        max(parallelism, total_tile_rows // max(rows_per_task, MIN_TASK_ROWS)),
        MAX_PARTITIONS,
    )

    def join_assignments(side: Staged, assignments: DataFrame) -> DataFrame:
        distinct_assignments = (
            assignments.select("id", "bucket", "left_blocks", "right_blocks")
            .repartition(num_partitions, "id")
            .distinct()
        )
        return side.frame.repartition(num_partitions, "id").join(
            distinct_assignments.hint("merge"), "id"
        )

    def get_tile_id(row: Column, column: Column) -> Column:
        return F.xxhash64("bucket", row.cast("long"), column.cast("long"))

    left_blocks = F.col("left_blocks")
    right_blocks = F.col("right_blocks")
    left_tiled = _replicate_to_tiles(
        join_assignments(left, left_assignments), left_blocks, right_blocks, get_tile_id
    )
    right_tiled = _replicate_to_tiles(
        join_assignments(right, right_assignments),
        right_blocks,
        left_blocks,
        lambda block, other_block: get_tile_id(other_block, block),
    )
    return _apply_kernel(
        left_tiled.select("tile", *left.frame.columns).repartition(
            num_partitions, "tile"
        ),
        right_tiled.select("tile", *right.frame.columns).repartition(
            num_partitions, "tile"
        ),
        kernel,
    )


def _replicate_to_tiles(
    df: DataFrame,
    num_blocks: Column,
    num_other_blocks: Column,
    tile_id_fn: Callable[..., Column],
) -> DataFrame:
    """Hash each row to a block and replicate it to that block's tiles. Hashing is deterministic across task retries."""
    replicas = df.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )
    block_id = F.pmod(F.xxhash64("id"), num_blocks)
    return replicas.select(
        tile_id_fn(block_id, F.col("_other")).alias("tile"),
        *(F.col(c).alias(c) for c in df.columns),
    )


def _partition_round_robin(
    df: DataFrame, num_tiles: int, num_used_tiles: int
) -> DataFrame:
    """Assign tiles to partitions round-robin by ID, which balances tasks better than hash partitioning."""
    num_partitions = min(max(num_used_tiles, 1), MAX_PARTITIONS)
    if num_tiles > MAX_PARTITIONS:
        return df.repartition(num_partitions, "tile")
    return df.withColumn("tile", F.col("tile").cast("int")).repartitionById(
        num_partitions, "tile"
    )


def _with_pair_counting(kernel: Kernel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    compare = kernel.compare
    counter_name = kernel.counted_as
    record_work = effort.make_work_counter()

    def count_and_compare(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        pair_counts = (
            {counter_name: left_block.num_rows * right_block.num_rows}
            if counter_name
            else {}
        )
        record_work(moved=left_block.num_rows + right_block.num_rows, **pair_counts)
        return compare(left_block, right_block)

    return count_and_compare


def _apply_kernel(left: DataFrame, right: DataFrame, kernel: Kernel) -> DataFrame:
    compare = _with_pair_counting(kernel)

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not (left_block.num_rows and right_block.num_rows):
            return pa.table({})
        return compare(
            left_block.drop_columns("tile"), right_block.drop_columns("tile")
        )

    # Both sides may derive from the same table, so re-alias the columns to avoid ambiguous references.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(compare_tile, kernel.schema)
    )
