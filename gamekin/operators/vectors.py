"""Builders for the sparse vector tables used as search input.

A vector table has one row per item:

- ``id``
- ``features``: the 64-bit hash of each feature.
- ``weights``: the feature weights, in the same order.
- ``lead``: the number of leading features used for routing. Trailing features still contribute to every score.
- ``labels`` (optional): hashed exclusion labels. Items that share a label cannot be neighbors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.sources.workspace import checkpoint


def pack_vectors(entries: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Build a checkpointed vector table from long-format ``(id, feature, weight)`` rows.

    Every ``id`` in ``ids`` gets a row, with an empty vector if it has no entries. Set the optional ``trailing`` flag on
    features that are numerous but have little total weight, such as description terms alongside a few metadata terms.
    """
    is_trailing = F.col("trailing") if "trailing" in entries.columns else F.lit(False)
    entry_structs = _as_entries(entries, is_trailing)
    all_entries = (
        entry_structs
        if ids is None
        else entry_structs.unionByName(ids.select("id"), allowMissingColumns=True)
    )
    return _as_vectors(_collect_entries(all_entries))


def pack_concatenated_vectors(ids: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Like ``pack_vectors``, but concatenate several long-format tables for ``ids``. All but the first are trailing.

    Each table is aggregated separately, so one that is already partitioned by ``id`` is not shuffled again.
    """
    packed_df = ids.select("id").distinct()
    entry_cols = [f"entries{index}" for index in range(len(dfs))]
    for name, df in zip(entry_cols, dfs, strict=True):
        entries_df = _collect_entries(
            _as_entries(df, F.lit(name != entry_cols[0]))
        ).toDF("id", name)
        packed_df = packed_df.join(entries_df.hint("merge"), "id", "left")
    return _as_vectors(
        packed_df.withColumn(
            "entries", F.concat(*(F.coalesce(name, F.array()) for name in entry_cols))
        )
    )


def _as_entries(df: DataFrame, is_trailing: Column) -> DataFrame:
    feature = F.xxhash64("feature").alias("feature")
    weight = F.col("weight").cast("double").alias("weight")
    return df.select(
        "id", F.struct(is_trailing.alias("trailing"), feature, weight).alias("entry")
    )


def _collect_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def _as_vectors(packed_df: DataFrame) -> DataFrame:
    num_leading = F.size(F.array_remove(F.col("entries.trailing"), True))
    features = F.col("entries.feature").alias("features")
    weights = F.col("entries.weight").alias("weights")
    return checkpoint(
        packed_df.select("id", features, weights, num_leading.alias("lead"))
    )
