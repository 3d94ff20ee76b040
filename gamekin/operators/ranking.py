"""Top-k and latest-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by``. Uses an aggregation, so it also supports streaming."""
    value_cols = [name for name in df.columns if name not in (*group_by, *order_by)]
    latest_df = df.groupBy(*group_by).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("newest")
    )
    return latest_df.select(*group_by, "newest.*").select(*df.columns)
