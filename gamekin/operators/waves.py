"""Block-wise vector search in *waves* of increasing radius, without shuffling a row to every block it searches.

The item blocks form a ring. A row first searches its ``home`` block, which sets its score threshold, and then the
surrounding blocks. Between waves, each block is checkpointed once with its top matches and updated thresholds, then
reread for every block it is paired with. Disk usage stays at a few copies of the vectors for any number of pairs.

In a self-search, one tile produces the matches for both of its blocks, so no pair is compared twice.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gamekin.concurrency import run_concurrently
from gamekin.kernels.arrays import from_bytes, serialize_table
from gamekin.kernels.impacts import (
    NEIGHBORS_SCHEMA,
    Ranking,
    restrict_queries,
    with_score_thresholds,
)
from gamekin.limits import Limits
from gamekin.operators.joins import size_aware_join
from gamekin.operators.ordering import with_running_total
from gamekin.operators.search import recall_with_margin
from gamekin.operators.tiles import (
    cross_join_blocks,
    group_by_block,
    pack_blocks,
    map_blocks,
)
from gamekin.sources.workspace import Staged, checkpoint

# Each wave covers about this many times as many blocks as all previous waves combined.
WAVE_GROWTH_FACTOR = 8
# A block's buffered matches are pruned to the top matches whenever this many new ones accumulate.
MAX_PENDING_MATCHES = 1 << 20
_THRESHOLDS_TYPE = "array<struct<metric: long, neighbor_id: long, closeness: double>>"
# A query block and its matches so far. Records that carry only new matches have null ``homes`` and ``rows``.
_STATE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "homes": pa.list_(pa.int64()),
        "rows": pa.binary(),
        "finds": pa.binary(),
    }
)


def search_in_waves(
    queries: Staged | None,
    items: Staged,
    places: DataFrame,
    count: int,
    ranking: Ranking,
    farthest: int | None = None,
) -> DataFrame:
    """Run all waves and return the top matches as ``NEIGHBORS_SCHEMA`` rows. Without ``queries``, run a self-search.

    Args:
        places: ``(id, is_item, room, block)``: each row's size in bytes and its home among the ``count`` blocks.
        farthest: Maximum ring distance to search from a row's home block.
    """
    symmetric = queries is None
    schema = from_arrow_schema(_STATE_SCHEMA)
    places = places.withColumn("home", F.col("block"))
    waves = [*_iter_wave_ranges(count // 2 if farthest is None else farthest)]

    def build_blocks(
        side: Staged, assignments: DataFrame, num_blocks: int, asks: bool
    ) -> DataFrame:
        rows = size_aware_join(
            side.frame, assignments.select("id", "block", "home"), "id"
        )
        return pack_blocks(side.derive(with_empty_thresholds(rows, asks)), num_blocks)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_state(
            ranking, (row for batch in batches for row in batch.to_pylist())
        ).to_batches()

    item_blocks = build_blocks(items, places.where("is_item"), count, asks=symmetric)
    if symmetric:
        state = checkpoint(
            map_blocks(item_blocks, partial(_search_home_block, ranking), schema)
        )
        num_query_blocks = count
    else:
        waves.insert(0, range(1))
        query_assignments, num_query_blocks = split_into_blocks(
            places.where("NOT is_item"), ["home", "id"], F.col("room")
        )
        state = map_blocks(
            build_blocks(queries, query_assignments, num_query_blocks, asks=True),
            _initial_state,
            schema,
        )
        state, item_blocks = run_concurrently(
            places.sparkSession,
            partial(checkpoint, state),
            partial(checkpoint, item_blocks),
        )

    for wave in waves:
        block_pairs = cross_join_blocks(state, state if symmetric else item_blocks)
        scheduled_pairs = block_pairs.where(
            F.exists("homes", lambda home: _is_scheduled(home, wave, count, symmetric))
        )
        new_matches = map_blocks(
            scheduled_pairs.drop("homes", "finds"),
            partial(_compare_block_pair, ranking, wave, count),
            schema,
        )
        previous_state = (
            state
            if wave is not waves[-1]
            else state.withColumn("rows", F.lit(None).cast("binary"))
        )
        state = checkpoint(
            group_by_block(
                previous_state.union(new_matches), queries or items, num_query_blocks
            ).applyInArrow(merge_batches, schema)
        )
    return map_blocks(state.select("finds"), from_bytes, NEIGHBORS_SCHEMA)


def block_distance_for_recall(
    places: DataFrame, count: int, ground_truth: DataFrame, recall: float
) -> int:
    """Return the search radius, in blocks, needed to reach ``recall`` on a sample's ``ground_truth`` neighbors."""
    home_blocks = places.where("is_item").select("id", "block")
    query_blocks = home_blocks.join(
        F.broadcast(ground_truth.where("id != neighbor_id")), "id"
    )
    block_pairs = home_blocks.toDF("neighbor_id", "other").join(
        F.broadcast(query_blocks), "neighbor_id"
    )
    ring_offset = F.pmod(F.col("other") - F.col("block"), F.lit(count))
    return math.ceil(
        block_pairs.agg(
            F.percentile(
                F.least(ring_offset, count - ring_offset), recall_with_margin(recall)
            )
        ).first()[0]
        or 1
    )


def split_into_blocks(
    rows: DataFrame, order_by: Sequence[str], row_bytes: Column
) -> tuple[DataFrame, int]:
    """Split rows into evenly sized blocks along ``order_by``. Return them with a ``block`` ID, and the block count."""
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0]
    count = math.ceil(total_bytes / Limits.of(rows.sparkSession).block_bytes)
    block = F.least(F.floor(F.col("before") / (total_bytes / count)), F.lit(count - 1))
    return (
        with_running_total(rows, order_by, row_bytes, "before")
        .withColumn("block", block)
        .drop("before"),
        count,
    )


def with_empty_thresholds(vectors: DataFrame, asks: bool = True) -> DataFrame:
    """Add the columns that ``Ranking`` expects: empty score thresholds (``floors``) and the query flag (``asks``)."""
    return vectors.withColumns(
        {"floors": F.array().cast(_THRESHOLDS_TYPE), "asks": F.lit(asks)}
    )


def _initial_state(block: int, rows: bytes) -> pa.Table:
    home_blocks = from_bytes(rows)["home"].unique().to_pylist()
    return pa.Table.from_pylist(
        [{"block": block, "homes": home_blocks, "rows": rows}], _STATE_SCHEMA
    )


def _search_home_block(ranking: Ranking, block: int, rows: bytes) -> pa.Table:
    matches = serialize_table(ranking.within(from_bytes(rows)))
    return _merge_state(
        ranking, [{"block": block, "homes": [block], "rows": rows, "finds": matches}]
    )


def _compare_block_pair(
    ranking: Ranking,
    wave: range,
    count: int,
    block: int,
    rows: bytes,
    other: int,
    theirs: bytes,
) -> pa.Table:
    """Compare two blocks and return new matches for ``block``, and for ``other`` if it contains query rows."""
    left = from_bytes(rows)
    ring_offset = (other - left["home"].to_numpy()) % count
    in_wave = np.isin(np.minimum(ring_offset, count - ring_offset), wave)
    left, right = ranking.in_reach(restrict_queries(left, in_wave), from_bytes(theirs))
    matches_by_block = {block: (matches := ranking.between(left, right))}
    if pc.any(right["asks"]).as_py():
        is_left = pc.is_in(matches["id"], left["id"])
        matches_by_block = {
            block: matches.filter(is_left),
            other: matches.filter(pc.invert(is_left)),
        }
    return pa.Table.from_pylist(
        [
            {"block": block_id, "finds": serialize_table(matches_by_block[block_id])}
            for block_id in matches_by_block
            if len(matches_by_block[block_id])
        ],
        _STATE_SCHEMA,
    )


def _merge_state(ranking: Ranking, records: Iterable[dict]) -> pa.Table:
    """Merge new matches into a block's state and update its score thresholds."""
    matches, num_pending = [], 0
    for record in records:
        if record["homes"] is not None:
            state = record
        if record["finds"] is not None:
            matches.append(from_bytes(record["finds"]))
            num_pending += len(matches[-1])
        if num_pending > MAX_PENDING_MATCHES:
            matches = [ranking.best(matches)[0]]
            num_pending = 0
    top_matches, thresholds = ranking.best(matches)
    rows = state["rows"] and serialize_table(
        with_score_thresholds(from_bytes(state["rows"]), thresholds)
    )
    return pa.Table.from_pylist(
        [state | {"rows": rows, "finds": serialize_table(top_matches)}], _STATE_SCHEMA
    )


def _iter_wave_ranges(farthest: int) -> Iterator[range]:
    """Yield the range of block distances covered by each wave."""
    start = 1
    while start <= farthest:
        stop = min(start + WAVE_GROWTH_FACTOR * (2 * start - 1) // 2, farthest + 1)
        yield range(start, stop)
        start = stop


def _is_scheduled(home: Column, wave: range, count: int, symmetric: bool) -> Column:
    """Check whether ``home`` searches ``other`` in this wave. A self-search schedules each unordered pair only once."""
    ring_offset = F.pmod(F.col("other") - home, F.lit(count))
    is_left = (2 * ring_offset < count) | (2 * ring_offset == count) & (
        home < F.col("other")
    )
    return F.least(ring_offset, count - ring_offset).between(
        wave.start, wave.stop - 1
    ) & (is_left | F.lit(not symmetric))
