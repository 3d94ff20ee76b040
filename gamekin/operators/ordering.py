"""Window operations over groups that are too large for a single task.

A regular window sends all rows of a key to one task. Here the rows are range-partitioned into balanced slices. Windows
run within each slice, and one summary row per slice carries state across the slice boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin.sources.workspace import checkpoint, create_local_table

SLICE_COLUMN = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a slice ID that is non-decreasing along ``order_by``. Checkpointing pins the sampled range boundaries."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def fill_from_adjacent_rows(
    sliced_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    backward=False,
) -> DataFrame:
    """Add the nearest non-null ``value`` from preceding rows with the same key (following rows if ``backward``).

    ``sliced_df`` must come from ``with_range_slices(df, [key, *order_by])`` and may have been filtered afterwards.
    """
    direction, boundary_agg = (F.desc, F.min_by) if backward else (F.asc, F.max_by)

    def previous_non_null(
        column: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    last_value = boundary_agg(value, F.when(value.isNotNull(), F.struct(*order_by)))
    summaries = sliced_df.groupBy(key, SLICE_COLUMN).agg(last_value.alias("_last"))
    carryover = summaries.select(
        key,
        SLICE_COLUMN,
        previous_non_null("_last", [key], [SLICE_COLUMN]).alias("_handed"),
    )
    # Only the key that spans a slice boundary carries a value over, so this broadcasts at most one row per slice.
    carryover = F.broadcast(carryover.filter(F.col("_handed").isNotNull()))
    filled_df = sliced_df.withColumn(
        output_col, previous_non_null(value, [key, SLICE_COLUMN], order_by)
    )
    return (
        filled_df.join(carryover, [key, SLICE_COLUMN], "left")
        .withColumn(output_col, F.coalesce(output_col, "_handed"))
        .drop("_handed")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, which must uniquely identify each row."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of the integer ``amount`` ordered by ``order_by``, excluding the current row."""
    sliced_df = with_range_slices(df, order_by)
    slice_totals = sorted(sliced_df.groupBy(SLICE_COLUMN).agg(F.sum(amount)).collect())
    offset_rows = zip(
        (slice_id for slice_id, _ in slice_totals),
        accumulate((total for _, total in slice_totals), initial=0),
        strict=False,
    )
    offsets = F.broadcast(
        create_local_table(
            df.sparkSession, offset_rows, f"{SLICE_COLUMN} int, _offset long"
        )
    )
    running_total = F.sum(amount).over(
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets, SLICE_COLUMN)
        .withColumn(output_col, F.col("_offset") + running_total - amount)
        .drop(SLICE_COLUMN, "_offset")
    )
