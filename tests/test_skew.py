"""Tests that joins, ordering and tiling return complete results while spreading a hot key across tasks."""

import random
from itertools import groupby, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gamekin.operators.joins import skew_aware_join
from gamekin.operators.ordering import (
    SLICE_COLUMN,
    fill_from_adjacent_rows,
    with_range_slices,
    with_row_number,
)
from gamekin.operators.tiles import Kernel, with_constant_level, compare_by_key
from gamekin.sources.workspace import create_local_table, stage
from tests.support import override_limits, rows_of, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small shuffles into one partition and hide how the data is split."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def max_partition_fraction(df, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join(spark, any_scale, how):
    left_df = create_local_table(
        spark,
        enumerate([1] * 200 + [None] * 50 + [2, 3, 4] + [9] * 90),
        "ours long, key long",
    )
    right_df = create_local_table(
        spark, enumerate([1] * 7 + [2] * 150 + [None, 3, 5]), "theirs long, key long"
    )
    assert rows_of(skew_aware_join(left_df, right_df, "key", how)) == rows_of(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize(("ours", "theirs"), [(20_000, 1), (1, 20_000), (150, 150)])
def test_skew_aware_join_spreads_hot_key_on_either_side(spark, ours, theirs):
    left_df = spark.range(ours).selectExpr("id AS ours", "1 AS key")
    right_df = spark.range(theirs).selectExpr("id AS theirs", "1 AS key")
    with override_limits(spark, broadcast_bytes=0, join_task_rows=200):
        assert (
            max_partition_fraction(
                skew_aware_join(left_df, right_df, "key"), F.spark_partition_id()
            )
            < 0.25
        )


@pytest.mark.parametrize("backward", [False, True])
def test_fill_propagates_across_all_null_slices(spark, backward):
    rng = random.Random(6)
    key_times = [
        (key, time) for key, size in enumerate([5, 400, 1, 90]) for time in range(size)
    ]
    rows = [
        (key, time, time if rng.random() < 0.02 else None) for key, time in key_times
    ]
    expected = []
    for _, group in groupby(sorted(rows, reverse=backward), key=lambda row: row[0]):
        last_value = None
        for key, time, value in group:
            expected.append((key, time, last_value))
            last_value = last_value if value is None else value

    sliced_df = with_range_slices(
        create_local_table(spark, rows, "key long, time long, value long"),
        ["key", "time"],
    )
    filled_df = fill_from_adjacent_rows(
        sliced_df, "key", ["time"], F.col("value"), "seen", backward=backward
    )
    assert max_partition_fraction(sliced_df, SLICE_COLUMN) < 0.25
    assert rows_of(filled_df, "key", "time", "seen") == sorted(expected)


def test_with_row_number_follows_global_sort_order(spark):
    numbered_df = with_row_number(
        spark.range(500).selectExpr("id * 37 % 500 AS value"), ["value"], "position"
    )
    assert rows_of(numbered_df) == [(value, value) for value in range(500)]


def test_tiles_stay_small_and_cover_all_hot_key_pairs(spark):
    staged = stage(spark.range(3000))
    keys_df = with_constant_level(
        staged.frame.selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    )

    def measure_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        hot_key_counts = [
            int((side["id"].to_numpy() % 3 == 0).sum()) for side in (left, right)
        ]
        return pa.table(
            {
                "rows": [max(len(left), len(right))],
                "hot_pairs": [hot_key_counts[0] * hot_key_counts[1]],
            }
        )

    with override_limits(spark, block_rows=100, pack_rows=100):
        tiles = compare_by_key(
            staged,
            staged,
            keys_df,
            keys_df,
            Kernel(measure_tile, "rows long, hot_pairs long"),
        ).collect()
    assert max(tile.rows for tile in tiles) < 150
    assert len(tiles) < 150
    assert sum(tile.hot_pairs for tile in tiles) == 1000 * 1000


def test_rows_with_many_hot_keys_are_compared_once_per_pair_and_others_by_key(spark):
    staged = stage(spark.range(300))
    keys_df = with_constant_level(
        staged.frame.selectExpr(
            "id", "explode(if(id < 100, sequence(-8L, -1L), array(id DIV 2))) key"
        )
    )

    def emit_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = product(left["id"].to_pylist(), right["id"].to_pylist())
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in pairs])

    with override_limits(spark, block_rows=64, pack_rows=2):
        pairs = rows_of(
            compare_by_key(
                staged, staged, keys_df, keys_df, Kernel(emit_pairs, "a long, b long")
            )
        )
    assert pairs == [
        (a, b) for a in range(300) for b in range(300) if a < 100 or a // 2 == b // 2
    ]
