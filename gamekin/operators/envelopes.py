"""Prune whole blocks of texts by their letter counts before any text is shuffled to a tile.

Texts are sorted by script, length and most discriminative letters, then split into blocks. A block's *envelope* holds
the minimum and maximum letter counts of its texts, like a zone map. Letters that a query has in excess of the envelope,
or lacks, cannot be part of a common subsequence. This gives an upper bound on its score against any text in the block.
"""

import math
from string import ascii_lowercase
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.functions.alignment import (
    min_unrounded_score,
    length_bucket,
    longest_match,
    shortest_match,
)
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.ordering import with_row_number
from gamekin.operators.tiles import Kernel, block_rows, compare_in_groups
from gamekin.sources.workspace import Staged, checkpoint, stage

# The letter bitmask has one bit per occurrence of a letter, up to its cap: 63 bits in total.
LETTER_COUNT_CAPS = (
    dict.fromkeys(ascii_lowercase, 2) | dict.fromkeys("aeinort", 3) | {" ": 4}
)
SORT_KEY_BITS = 32
LENGTH_CLASSES_PER_DOUBLING = 8
# Blocks and envelopes, keyed by DataFrame and block size. Entries are evicted when the DataFrame is garbage collected.
_ENVELOPE_CACHE: WeakKeyDictionary[DataFrame, dict[int, tuple[Staged, Staged]]] = (
    WeakKeyDictionary()
)


def compare_in_envelopes(
    left: Staged, right: Staged, min_score: int, kernel: Kernel
) -> DataFrame:
    """Compare each left text (column ``id``) once with each block of right texts that could contain a match.

    The right side is sorted once and cached for reuse across searches and streaming micro-batches.
    """
    cache = _ENVELOPE_CACHE.setdefault(right.frame, {})
    block_size = block_rows(right)
    if block_size not in cache:
        cache[block_size] = _build_envelopes(right)
    blocks, envelopes = cache[block_size]
    threshold = F.lit(min_score)
    length = F.col("length")
    bucket_bounds = (
        length_bucket(bound(length, threshold), LENGTH_CLASSES_PER_DOUBLING)
        for bound in (shortest_match, longest_match)
    )
    queries_df = _with_text_stats(left.frame.select("id")).withColumn(
        "class", F.explode(F.sequence(*bucket_bounds))
    )
    joined_df = skew_aware_join(queries_df, envelopes, "class")

    matchable_chars = length - F.expr(
        "bit_count(letters & ~some_have) + greatest(foreign - most_foreign, 0)"
    )
    missing_chars = F.expr(
        "bit_count(all_have & ~letters) + greatest(least_foreign - foreign, 0)"
    )
    best_length = F.least(
        F.greatest(matchable_chars + missing_chars, "shortest"), "longest"
    )
    max_lcs_length = F.least(matchable_chars, best_length - missing_chars)
    candidate_blocks = stage(
        joined_df.filter(
            400 * max_lcs_length
            >= min_unrounded_score(threshold) * (length + best_length)
        ).select("id", "group")
    )
    return compare_in_groups(
        left,
        candidate_blocks,
        blocks.derive(blocks.frame.select("group", *right.frame.columns)),
        kernel,
    )


def rows_per_envelope(texts: Staged) -> int:
    """Return the maximum number of texts that share an envelope."""
    return min(2 * math.isqrt(texts.rows) + 1, block_rows(texts))


def _build_envelopes(texts: Staged) -> tuple[Staged, Staged]:
    """Return the texts with their block assignments, and the envelope of each block."""
    blocks = texts.derive(checkpoint(_in_blocks(texts)))
    envelopes_df = blocks.frame.groupBy("group", "class").agg(
        F.bit_or("letters").alias("some_have"),
        F.bit_and("letters").alias("all_have"),
        F.min("foreign").alias("least_foreign"),
        F.max("foreign").alias("most_foreign"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return blocks, stage(envelopes_df)


def _with_text_stats(texts: DataFrame) -> DataFrame:
    """Add the text ``length``, the letter bitmask (``letters``) and the non-ASCII character count (``foreign``)."""
    mask_exprs, shift = [], 0
    for letter, num_bits in LETTER_COUNT_CAPS.items():
        capped_count = (
            f"least(length(id) - length(replace(id, '{letter}')), {num_bits})"
        )
        mask_exprs.append(f"shiftleft(shiftleft(1L, {capped_count}) - 1, {shift})")
        shift += num_bits
    non_ascii_count = F.length(F.regexp_replace("id", r"\p{ASCII}+", ""))
    stat_cols = {
        "length": F.length("id").cast("long"),
        "letters": F.expr(" | ".join(mask_exprs)),
        "foreign": non_ascii_count,
    }
    return checkpoint(texts.withColumns(stat_cols))


def _in_blocks(texts: Staged) -> DataFrame:
    """Return the texts with their statistics, length bucket (``class``) and block id (``group``).

    Within a bucket, the sort key starts with the bits set in about half of the texts. They are decoded as a Gray
    code, so a block spanning two adjacent key values loses only one bit of its envelope.
    """
    stats_df = _with_text_stats(texts.frame).withColumn(
        "class", length_bucket(F.col("length"), LENGTH_CLASSES_PER_DOUBLING)
    )
    bits_df = stats_df.selectExpr(
        "class",
        "letters",
        f"explode(sequence(0, {sum(LETTER_COUNT_CAPS.values()) - 1})) AS bit",
    )
    imbalance_df = bits_df.groupBy("class", "bit").agg(
        F.abs(F.sum(2 * F.getbit("letters", "bit") - 1)).alias("lean")
    )
    bit_order = F.slice(
        F.sort_array(F.collect_list(F.struct("lean", "bit")))["bit"], 1, SORT_KEY_BITS
    )
    # Safe to broadcast: there are fewer than 250 length buckets.
    bit_orders_df = F.broadcast(
        imbalance_df.groupBy("class").agg(bit_order.alias("order"))
    )
    sort_key = F.expr(
        "aggregate(order, 0L, (code, bit) -> 2 * code + (code + getbit(letters, bit)) % 2)"
    )
    keyed_df = stats_df.join(bit_orders_df, "class").withColumns(
        {"code": sort_key, "script": F.expr("2 * foreign > length")}
    )
    numbered_df = with_row_number(
        keyed_df.drop("order"), ["script", "class", "code", "id"], "position"
    )
    rows_per_block = rows_per_envelope(texts)
    return numbered_df.withColumn(
        "group",
        F.xxhash64("script", "class", F.floor(F.col("position") / rows_per_block)),
    )
