"""Pack document pieces into training sequences with minimal padding.

The plan is computed from the length histogram, whose size is independent of the corpus, using shortest-pack-first
histogram packing (Krell et al., "Efficient sequence packing without cross-contamination", 2021). Each piece is then
ranked among the pieces of the same length and joined to the plan on length and rank.

Some length distributions pack poorly in any order, such as many copies of a text just over half a sequence long. The
plan then drops its last packs and splits their pieces across the gaps in the others, still using only the histogram.
"""

import heapq
import math
import struct
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin.functions.names import quoted
from gamekin.llm.expressions import temp_column_name
from gamekin.llm.tokens import ID_BYTES
from gamekin.sources.workspace import create_local_table, checkpoint_to_parquet


class Placement(NamedTuple):
    """An assignment of ``count`` pieces of one length, starting at ``first_rank``, to consecutive sequences, one each.

    It covers the ``taken`` tokens after a piece's first ``skipped`` tokens: the whole piece, unless it is split.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    skipped: int
    taken: int


def pack_pieces(
    pieces: DataFrame,
    max_length: int,
    *,
    max_padding: float = 0.01,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the ``(doc_id, start, length)`` rows produced by ``tokenize``.

    Sequences are numbered from 0. The pieces in a sequence are contiguous from offset 0 and total at most
    ``max_length`` tokens. The result is deterministic and independent of the cluster and the partitioning.

    Every row is placed, including duplicates and rows with a null ``doc_id``. A length that is null or outside 1 to
    ``max_length`` raises an error. Other columns pass through, unless their names collide with the new columns.

    Args:
        max_padding: Maximum fraction of total sequence capacity left unused, or less than one sequence if that cannot
            be met. Pieces are split only to meet this limit. Each fragment becomes a row with its own ``start``,
            ``length`` and binary ``ids``.
        derived: Columns to compute from each piece or fragment, such as a checksum. For whole pieces they are computed
            before the shuffle, so selecting them without ``ids`` shuffles only the ids of lengths that are split.
    """
    if not 0 <= max_padding < 1:
        raise ValueError(
            f"max_padding must be at least 0 and below 1, not {max_padding}"
        )
    pieces = checkpoint_to_parquet(pieces)
    derived = dict(derived or {})
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, max_length), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {max_length}"
        )
    plan = reduce_padding(plan_packs(histogram, max_length), max_length, max_padding)

    # Rank a length's n pieces in sqrt(n) salt buckets of sqrt(n) rows, so even the most common length causes no skew.
    num_buckets = math.isqrt(max(histogram.values(), default=0)) + 1
    placement_col = temp_column_name()
    whole_pieces = _assign_placements(
        pieces.withColumns(derived),
        [step for step in plan if step.taken == step.length],
        num_buckets,
        placement_col,
    )
    if not (split_steps := [step for step in plan if step.taken < step.length]):
        return whole_pieces.drop(placement_col)

    skipped = F.col(placement_col)["skipped"]
    taken = F.col(placement_col)["taken"]
    fragment_columns = {"start": F.col("start") + skipped, "length": taken}
    if ("ids", "binary") in pieces.dtypes:
        fragment_columns["ids"] = F.substring(
            "ids", (skipped * ID_BYTES + 1).cast("int"), (taken * ID_BYTES).cast("int")
        )
    fragments = _assign_placements(
        pieces.filter(length.isin(sorted({step.length for step in split_steps}))),
        split_steps,
        num_buckets,
        placement_col,
    )
    return whole_pieces.unionByName(
        fragments.withColumns(fragment_columns).withColumns(derived)
    ).drop(placement_col)


def plan_packs(histogram: Mapping[int, int], max_length: int) -> list[Placement]:
    """Assign lengths in descending order to the emptiest packs, opening new packs when those are too full.

    Packs with identical contents are stored as one pattern with a count. Each length adds at most two patterns, and
    each pattern takes at most ``max_length`` placements, so the plan size is bounded by ``max_length`` alone.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            if not patterns or patterns[0][0] + length > max_length:
                num_new_packs = max((num_pieces - rank) // (max_length // length), 1)
                heapq.heappush(patterns, (0, num_sequences, num_new_packs))
                num_sequences += num_new_packs
            filled, first_sequence, num_packs = heapq.heappop(patterns)
            count = min(num_packs, num_pieces - rank)
            placements.append(
                Placement(length, rank, count, first_sequence, filled, 0, length)
            )
            heapq.heappush(patterns, (filled + length, first_sequence, count))
            if count < num_packs:
                heapq.heappush(
                    patterns, (filled, first_sequence + count, num_packs - count)
                )
            rank += count
    return placements


def reduce_padding(
    plan: Sequence[Placement], max_length: int, max_padding: float
) -> list[Placement]:
    """Drop trailing packs to meet ``max_padding`` and split their pieces, longest first, across the emptiest packs."""
    total_tokens = sum(step.count * step.length for step in plan)
    max_sequences = max(
        -(-total_tokens // max_length),
        int(total_tokens / max_length / (1 - max_padding)),
    )
    placements = []
    unplaced = []
    fill_deltas = Counter()
    for step in plan:
        num_retained = min(max(max_sequences - step.first_sequence, 0), step.count)
        if num_retained:
            placements.append(step._replace(count=num_retained))
            fill_deltas.update(
                {
                    step.first_sequence: step.length,
                    step.first_sequence + num_retained: -step.length,
                }
            )
        if num_retained < step.count:
            heapq.heappush(
                unplaced,
                (
                    -step.length,
                    step.length,
                    step.first_rank + num_retained,
                    step.count - num_retained,
                ),
            )

    boundaries = sorted(fill_deltas)
    fill_levels = zip(
        accumulate(fill_deltas[boundary] for boundary in boundaries),
        pairwise(boundaries),
        strict=False,
    )
    patterns = sorted(
        (filled, first_sequence, end - first_sequence)
        for filled, (first_sequence, end) in fill_levels
    )
    while unplaced:
        neg_remaining, length, rank, num_pieces = heapq.heappop(unplaced)
        filled, first_sequence, num_packs = heapq.heappop(patterns)
        remaining = -neg_remaining
        count = min(num_packs, num_pieces)
        taken = min(remaining, max_length - filled)
        placements.append(
            Placement(
                length, rank, count, first_sequence, filled, length - remaining, taken
            )
        )
        heapq.heappush(patterns, (filled + taken, first_sequence, count))
        if count < num_packs:
            heapq.heappush(
                patterns, (filled, first_sequence + count, num_packs - count)
            )
        if count < num_pieces:
            heapq.heappush(
                unplaced, (-remaining, length, rank + count, num_pieces - count)
            )
        if taken < remaining:
            heapq.heappush(unplaced, (taken - remaining, length, rank, count))
    return placements


def assemble_sequences(
    packed_pieces: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad the pieces' ids into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` training rows.

    ``offsets`` marks where each document begins, for the attention mask. A sequence has at most ``max_length`` pieces.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (padded_length(F.col("n_tokens"), max_length) * ID_BYTES).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, padded_bytes, F.lit(struct.pack("<I", pad_id))).alias("ids"),
    )


def padded_length(num_tokens: Column, max_length: int) -> Column:
    """Return ``num_tokens`` if it is a power of two, which is batched without padding, and ``max_length`` otherwise."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(max_length)


def _assign_placements(
    pieces: DataFrame, plan: Sequence[Placement], num_buckets: int, placement_col: str
) -> DataFrame:
    """Rank the pieces within each length and join them to ``plan``, adding the matched entry as ``placement_col``."""
    bucket_col, tiebreak_col, bucket_offset_col, rank_col = (
        temp_column_name() for _ in range(4)
    )
    # Different texts may share an id, so break ties on content to keep ranks stable across recomputation.
    content_hash = F.xxhash64("ids") if ("ids", "binary") in pieces.dtypes else F.lit(0)
    salted = pieces.withColumns(
        {
            bucket_col: F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_buckets)),
            tiebreak_col: content_hash,
        }
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", bucket_col)
        .count()
        .select("length", bucket_col, preceding_count.alias(bucket_offset_col))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", bucket_col).orderBy(
                "doc_id", "start", tiebreak_col
            )
        )
        - 1
    )
    ranked = salted.join(
        bucket_offsets.hint("shuffle_hash"), ["length", bucket_col]
    ).withColumn(rank_col, F.col(bucket_offset_col) + rank_in_bucket)

    plan_df = create_local_table(
        pieces.sparkSession,
        plan,
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    placement = F.col(placement_col)
    relative_rank = F.col(rank_col) - placement["first_rank"]
    join_condition = (
        (F.col("length") == placement["length"])
        & (relative_rank >= 0)
        & (relative_rank < placement["count"])
    )
    joined = ranked.join(
        F.broadcast(plan_df.select(F.struct("*").alias(placement_col))), join_condition
    )
    new_columns = {
        "sequence_id": placement["first_sequence"] + relative_rank,
        "offset": placement["offset"],
    }
    return joined.withColumns(new_columns).select(
        *map(quoted, pieces.drop(*new_columns).columns), *new_columns, placement_col
    )
