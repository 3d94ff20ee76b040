"""Prefix filtering: find pairs of short vectors that may reach a dot product threshold, skipping most other pairs.

A pair is looked up under its rarest shared feature, so only that feature and more frequent ones contribute to its dot
product. A vector's *prefix norm* at a feature is its norm over those features, and the product of two prefix norms
bounds the dot product (Anastasiu and Karypis, "L2AP", 2014). A row therefore probes only the posting lists of its rarer
features, and in those only the postings with the largest prefix norms. The higher its threshold, the fewer it visits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gamekin.kernels.arrays import (
    CHUNK_CELLS,
    concat_chunks,
    concat_ranges,
    nonzero_cells,
)
from gamekin.kernels.counts import MAX_MEAN_FEATURES
from gamekin.kernels.sparse import Entries

# Weights are scaled to about this norm and rounded up, so that dot products fit in uint16.
SCALED_NORM = 180
# With more features than this, rounding up could make a dot product overflow.
MAX_FEATURES = 2048
# Minimum number of pairs a feature must generate to justify a dense table of its postings.
TABLE_PAIRS = 2000
# Approximate limits on the dense table cells and candidate pairs held in memory at once.
TABLE_CELLS, BATCH_PAIRS = 1 << 22, 1 << 20
# Bounds are widened by far more than their relative error.
BOUND_MARGIN = 1e-9

# Query row indices, item row indices, and a bound on each pair's dot product.
PairBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def supports_prefix_filter(side: Entries) -> bool:
    """Return whether a block's vectors are short and their weights are non-negative and in a numerically safe range."""
    sizes = np.bincount(side.rows, minlength=side.height)
    weights = side.weights
    is_short = sizes.mean() <= MAX_MEAN_FEATURES and sizes.max() <= MAX_FEATURES
    return bool(
        is_short and np.all((weights == 0) | (weights > 1e-15) & (weights < 1e15))
    )


class Postings(NamedTuple):
    """A block's entries, sorted by row and then by descending feature frequency.

    ``levels`` are the quantized weights: multiplied by ``scale`` and rounded up. ``depths`` and ``reaches`` are the
    length and norm of the row's prefix up to and including each entry.
    """

    rows: np.ndarray
    features: np.ndarray
    levels: np.ndarray
    depths: np.ndarray
    reaches: np.ndarray
    scale: float

    def up_to(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated entry indices of the prefixes that end at the given entries."""
        return concat_ranges(entries - self.depths[entries] + 1, self.depths[entries])


def build_postings(
    left: Entries, right: Entries, features: int
) -> tuple[Postings, Postings]:
    """Build postings for the features shared by two blocks from ``reindex_features``, renumbered most frequent first."""
    pair_counts = np.bincount(left.features, minlength=features) * np.bincount(
        right.features, minlength=features
    )
    ranks = np.argsort(np.argsort(-pair_counts))

    def to_postings(side: Entries) -> Postings:
        side = side.having(pair_counts > 0)
        order = np.argsort(side.rows * features + ranks[side.features], kind="stable")
        weights = side.weights[order]
        sizes = np.bincount(side.rows, minlength=side.height)
        prefix_lengths = concat_ranges(np.ones_like(sizes), sizes)
        prefix_sq_norms = weights**2
        # Accumulate per row, since a single cumulative sum over all rows would lose precision on small values.
        ends = np.cumsum(sizes)
        active_rows = np.flatnonzero(sizes > 1)
        for offset in range(1, sizes.max()):
            active_rows = active_rows[sizes[active_rows] > offset]
            entries = ends[active_rows] - sizes[active_rows] + offset
            prefix_sq_norms[entries] += prefix_sq_norms[entries - 1]
        scale = SCALED_NORM / (np.sqrt(prefix_sq_norms.max(initial=0)) or 1)
        # An integer scale keeps counts exact, so ties can be detected.
        scale = np.floor(scale) if scale > 1 else scale
        quantized_weights = np.ceil(weights * scale).astype(np.uint16)
        return Postings(
            side.rows,
            ranks[side.features[order]],
            quantized_weights,
            prefix_lengths,
            np.sqrt(prefix_sq_norms),
            scale,
        )

    return to_postings(left), to_postings(right)


def generate_candidate_pairs(
    queries: Postings, items: Postings, thresholds: np.ndarray
) -> Iterator[PairBatch]:
    """Yield batches that include every pair whose dot product meets the query row's threshold, which must be positive.

    A pair may be emitted under several features. Its bound is only guaranteed under the rarest shared feature.
    """
    batch, size = [], 0
    for pairs in _candidates_by_feature(
        queries, items, thresholds * (1 - BOUND_MARGIN)
    ):
        batch.append(pairs)
        if (size := size + len(pairs[0])) >= BATCH_PAIRS:
            yield concat_chunks(batch)
            batch, size = [], 0
    if size:
        yield concat_chunks(batch)


def _candidates_by_feature(
    queries: Postings, items: Postings, thresholds: np.ndarray
) -> Iterator[PairBatch]:
    num_features = queries.features.max(initial=-1) + 1
    with np.errstate(divide="ignore"):
        required_norms = thresholds[queries.rows] / queries.reaches
    max_norms = np.zeros(num_features)
    min_required_norms = np.full(num_features, np.inf)
    np.maximum.at(max_norms, items.features, items.reaches)
    probes = np.flatnonzero(required_norms <= max_norms[queries.features])
    np.minimum.at(min_required_norms, queries.features[probes], required_norms[probes])
    postings = np.flatnonzero(items.reaches >= min_required_norms[items.features])

    # Sort by feature, then by descending prefix norm, so that each probe matches a contiguous range of postings.
    key_stride = 2 * max_norms.max(initial=0)
    posting_keys = items.features[postings] * key_stride - items.reaches[postings]
    postings, posting_keys = (
        postings[order := np.argsort(posting_keys)],
        posting_keys[order],
    )
    probe_keys = queries.features[probes] * key_stride - required_norms[probes]
    probes, probe_keys = probes[order := np.argsort(probe_keys)], probe_keys[order]
    probe_features = queries.features[probes]
    list_sizes = np.bincount(items.features[postings], minlength=num_features)
    starts = (np.cumsum(list_sizes) - list_sizes)[probe_features]
    lengths = np.searchsorted(posting_keys, probe_keys, "right") - starts

    uses_dense_table = np.bincount(probe_features, lengths, num_features) >= TABLE_PAIRS
    sparse_probes = np.flatnonzero(~uses_dense_table[probe_features])
    cumulative_pairs = np.cumsum(lengths[sparse_probes])
    for batch in np.split(
        sparse_probes,
        np.searchsorted(
            cumulative_pairs,
            np.arange(BATCH_PAIRS, cumulative_pairs.max(initial=0), BATCH_PAIRS),
        ),
    ):
        query_entries = np.repeat(probes[batch], lengths[batch])
        item_entries = postings[concat_ranges(starts[batch], lengths[batch])]
        yield queries.rows[query_entries], items.rows[item_entries], queries.reaches[
            query_entries
        ] * items.reaches[item_entries] * (1 + BOUND_MARGIN)

    feature_slots = np.zeros(num_features, int)
    for start, stop in np.searchsorted(
        probe_features, np.flatnonzero(uses_dense_table)[:, None] + [0, 1]
    ).tolist():
        group = probes[start:stop]
        widths = lengths[start:stop]
        table_features = np.unique(queries.features[queries.up_to(group)])
        feature_slots[table_features], step = np.arange(
            1, len(table_features) + 1
        ), max(TABLE_CELLS // len(table_features), 1)
        for offset in range(0, widths[-1], step):
            item_entries = postings[starts[start] :][
                offset : min(offset + step, widths[-1])
            ]
            is_active = widths > offset
            yield from _candidates_from_dense_table(
                queries,
                group[is_active],
                widths[is_active] - offset,
                items,
                item_entries,
                feature_slots,
                len(table_features),
                thresholds,
            )
        feature_slots[table_features] = 0


def _candidates_from_dense_table(
    queries: Postings,
    probes: np.ndarray,
    widths: np.ndarray,
    items: Postings,
    postings: np.ndarray,
    feature_slots: np.ndarray,
    num_slots: int,
    thresholds: np.ndarray,
) -> Iterator[PairBatch]:
    """Yield candidate pairs by accumulating quantized prefix dot products from a dense feature-by-posting table.

    ``widths`` is the number of leading postings that each probe must be compared with, in ascending order.
    """
    table = np.zeros((num_slots + 1, len(postings)), np.uint16)
    item_entries = items.up_to(postings)
    table_columns = np.repeat(np.arange(len(postings)), items.depths[postings])
    table[feature_slots[items.features[item_entries]], table_columns] = items.levels[
        item_entries
    ]
    scale = queries.scale * items.scale
    stop = len(probes)
    while stop:
        width = min(widths[stop - 1], len(postings))
        start = max(stop - max(CHUNK_CELLS // 4 // width, 1), 0)
        chunk, stop = probes[start:stop], start
        chunk = chunk[np.argsort(-queries.depths[chunk])]
        prefix_lengths = queries.depths[chunk]
        query_entries = np.maximum(chunk - np.arange(prefix_lengths[0])[:, None], 0)
        terms = (
            feature_slots[queries.features[query_entries]],
            queries.levels[query_entries][:, :, None],
        )
        products = np.zeros((len(chunk), width), np.uint16)
        for num_active, slots, weights in zip(
            np.searchsorted(-prefix_lengths, -np.arange(prefix_lengths[0])).tolist(),
            *terms,
            strict=True,
        ):
            contribution = table[slots[:num_active], :width]
            contribution *= weights[:num_active]
            products[:num_active] += contribution
        rows = queries.rows[chunk]
        min_products = (
            np.ceil(thresholds[rows] * scale)
            .clip(0, np.iinfo(np.uint16).max)
            .astype(np.uint16)
        )
        chunk_rows, columns = nonzero_cells(products >= min_products[:, None])
        yield rows[chunk_rows], items.rows[postings[columns]], products[
            chunk_rows, columns
        ] * ((1 + BOUND_MARGIN) / scale)
