"""Equi-joins for potentially skewed keys, such as a popular title or a common word."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.concurrency import run_concurrently
from gamekin.functions.names import quoted
from gamekin.limits import Limits, parallelism
from gamekin.sources.workspace import Staged, checkpoint, stage

# Keys are hashed into this many slots, and the salt plan has at most one row of three numbers per slot. This bounds
# its broadcast size regardless of the number of hot keys; keys that share a slot use the largest of their salt counts.
SALT_SLOTS = 1 << 20
# Pushing down more keys than this would slow query planning and leave few pages to skip.
MAX_PUSHDOWN_KEYS = 1000
# Target fraction of the broadcast limit when selecting a subset to broadcast. Leaves headroom, since row sizes vary.
BROADCAST_FILL_RATIO = 0.9


def skew_aware_join(
    df: DataFrame,
    table: DataFrame | Staged,
    key: str,
    how: str = "inner",
    *,
    row_cost: int = 1,
) -> DataFrame:
    """Perform an inner or left join that spreads hot keys across tasks.

    ``table`` is measured and broadcast if it is small enough. Otherwise both sides are counted per key, and each key
    that would overload a task is spread over a grid of salts so that every matching pair is still joined exactly once.
    Counting requires a separate pass over the keys of ``df``, so checkpoint it if it is expensive to compute.

    Args:
        row_cost: Cost of one joined row relative to a plain row. Increase it for wide rows or heavy downstream work.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    table = table if isinstance(table, Staged) else stage(table)
    limits = Limits.of(table.frame.sparkSession)
    if table.bytes <= limits.broadcast_bytes:
        return df.join(F.broadcast(table.frame), key, how)

    rows_per_task = max(limits.join_task_rows // row_cost, 1)
    # A left join needs all of a row's matches in one partition to tell whether the row is unmatched.
    salt_plan = F.broadcast(
        checkpoint(
            _build_salt_plan(
                df, table.frame, key, rows_per_task, split_table=how == "inner"
            )
        )
    )
    salted_df = _add_salt(df, salt_plan, key, own="_row_salt", other="_table_salt")
    salted_table = _add_salt(
        table.frame, salt_plan, key, own="_table_salt", other="_row_salt"
    )
    joined = salted_df.join(
        salted_table.hint("merge"), [key, "_row_salt", "_table_salt"], how
    )
    return joined.drop("_row_salt", "_table_salt")


def size_aware_join(
    df: DataFrame, table: DataFrame | Staged, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-skewed key. Broadcasts ``table`` if it is small enough, to avoid shuffling ``df``."""
    table = table if isinstance(table, Staged) else stage(table)
    can_broadcast = table.bytes <= Limits.of(table.frame.sparkSession).broadcast_bytes
    return df.join(
        table.frame.hint("broadcast" if can_broadcast else "merge"), key, how
    )


def select_broadcastable_rows(table: Staged, order_col: str) -> Staged:
    """Return the rows with the lowest ``order_col`` that fit the broadcast limit, which may be all or none."""
    max_bytes = Limits.of(table.frame.sparkSession).broadcast_bytes
    selected = table
    while selected.bytes > max(max_bytes, 0):
        cutoff = selected.frame.agg(
            F.percentile_approx(
                order_col, BROADCAST_FILL_RATIO * max(max_bytes, 0) / selected.bytes
            )
        ).first()[0]
        selected = stage(selected.frame.filter(F.col(order_col) < cutoff))
    return selected


def expand_pairs(
    pairs: DataFrame, left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Expand pairs of group keys into pairs of member rows. Use only when the full expansion is the desired output.

    Repartitioning between the two joins spreads a large group's members across tasks before the second join.
    """
    spark = pairs.sparkSession
    key_pairs, staged_left, staged_right = run_concurrently(
        spark, lambda: checkpoint(pairs), lambda: stage(left), lambda: stage(right)
    )
    left_expanded = skew_aware_join(key_pairs, staged_left, left_key)
    return skew_aware_join(
        left_expanded.repartition(parallelism(spark), _row_hash(left_expanded)),
        staged_right,
        right_key,
    )


def filter_by_keys(table: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose integer ``key`` appears in the single column of ``keys_df``.

    Up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down to the scan, enabling data skipping in files sorted by the key.
    Larger key sets use a semi-join.
    """
    distinct_keys = keys_df.toDF(key).dropna().distinct()
    if (
        len(collected_keys := distinct_keys.take(MAX_PUSHDOWN_KEYS + 1))
        > MAX_PUSHDOWN_KEYS
    ):
        return table.join(distinct_keys, key, "left_semi").select(
            *map(quoted, table.columns)
        )
    return table.filter(
        f"{quoted(key)} IN ({', '.join(f'{value:d}L' for (value,) in collected_keys) or 'NULL'})"
    )


def _build_salt_plan(
    df: DataFrame, table: DataFrame, key: str, rows_per_task: int, split_table: bool
) -> DataFrame:
    """Compute the number of salts on each side of the join for every slot that contains a hot key."""

    def tag_key_hashes(side: DataFrame, is_table: bool) -> DataFrame:
        return side.filter(F.col(key).isNotNull()).select(
            F.xxhash64(key).alias("_hash"), F.lit(is_table).alias("table")
        )

    key_hashes = tag_key_hashes(df, False).unionByName(tag_key_hashes(table, True))
    counts = key_hashes.groupBy("_hash").agg(
        F.count_if(~F.col("table")).alias("ours"), F.count_if("table").alias("theirs")
    )
    left_count = F.col("ours").cast("double")
    right_count = F.greatest("theirs", F.lit(1))
    num_tasks = F.ceil(
        F.greatest(left_count * right_count, right_count) / rows_per_task
    )
    # Roughly square grid cells minimise row replication.
    num_row_salts = (
        F.greatest(
            F.least(num_tasks, F.ceil(F.sqrt(num_tasks * left_count / right_count))),
            F.lit(1),
        )
        if split_table
        else num_tasks
    )
    slots = counts.filter(num_tasks > 1).groupBy(
        F.pmod("_hash", F.lit(SALT_SLOTS)).alias("_slot")
    )
    return slots.agg(
        F.max(num_row_salts).alias("_row_salt"),
        F.max(F.ceil(num_tasks / num_row_salts)).alias("_table_salt"),
    )


def _add_salt(
    df: DataFrame, salt_plan: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Assign each row a salt in column ``own`` and replicate it for every salt value in column ``other``."""
    with_plan = df.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(SALT_SLOTS))).join(
        salt_plan, "_slot", "left"
    )
    # Null keys never match, so they can go to any partition.
    num_salts = F.when(F.col(key).isNull(), SALT_SLOTS).otherwise(F.col(own))
    return with_plan.select(
        *map(quoted, df.columns),
        F.when(num_salts > 1, F.pmod(_row_hash(df), num_salts)).otherwise(0).alias(own),
        F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(other),
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a deterministic row hash. Excludes floats and collections, which may differ across task retries."""
    unstable_types = re.compile(r"\b(double|float|array|map)\b")
    return F.xxhash64(
        F.lit(0),
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if not unstable_types.search(dtype)
        ),
    )
