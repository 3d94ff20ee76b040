"""Score a tile of sparse vectors. Each task emits only the pairs that meet the threshold."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.kernels.arrays import (
    CHUNK_CELLS,
    flatten_lists,
    concat_chunks,
    concat_ranges,
    row_chunks,
    to_millionths,
    nonzero_cells,
)
from gamekin.kernels.components import merge_roots
from gamekin.metrics import JACCARD, Metric

# The ``group`` values of two vectors, their score and their combined feature count.
PAIRS_SCHEMA = "a long, b long, score double, features int"
# A feature shared by more than this fraction of a tile's pairs is cheaper in a matrix product than in a posting list.
DENSE_SHARE = 0.012
# Number of candidate-pair weights looked up per batch, small enough to stay in the CPU cache.
LOOKUP_BATCH_SIZE = 1 << 16
# The most frequent features are skipped until they make up this fraction of the overlap two typical sets require.
SKIPPED_OVERLAP = 0.7
# Number of 64-bit words in a parity bitmap, enough to distinguish unrelated sets of up to about 400 elements.
PARITY_WORDS = 8


class Entries(NamedTuple):
    """The non-zero entries of a block of vectors in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Table, features_col: str, weights_col: str | None
    ) -> "Entries":
        values, lengths = flatten_lists(block[features_col])
        rows = np.repeat(np.arange(block.num_rows), lengths)
        return cls(
            block.num_rows,
            rows,
            values,
            flatten_lists(block[weights_col])[0] if weights_col else np.ones(len(rows)),
        )

    def having(self, feature_mask: np.ndarray) -> "Entries":
        """Return the entries whose feature index is selected by ``feature_mask``."""
        indices = np.flatnonzero(feature_mask[self.features])
        return Entries(
            self.height,
            self.rows[indices],
            self.features[indices],
            self.weights[indices],
        )

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.rows, self.weights**2, minlength=self.height).astype(
            float
        )

    def is_exact_in_float32(self) -> bool:
        """Check whether the weights are integers small enough for exact float32 arithmetic, which is twice as fast."""
        return (
            np.array_equal(self.weights, np.rint(self.weights))
            and self.squared_norms().max() < 1 << 24
        )


class CandidateDotProducts:
    """Computes dot products for candidate pairs, in time that scales only with the number of candidates."""

    def __init__(self, left: Entries, right: Entries):
        self.left, self.right, num_features = reindex_features(left, right)
        self.width = max(num_features, 1)
        self.height = min(max(4 * CHUNK_CELLS // self.width, 1), left.height)
        self.spread = np.zeros(self.height * self.width)
        self.bounds = np.searchsorted(right.rows, np.arange(right.height + 1))

    def __call__(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the dot product of each pair. ``rows`` must be sorted.

        Left rows are scattered into a dense buffer a few at a time, then probed with the right rows' features.
        """
        products = np.zeros(len(rows))
        nonempty = np.flatnonzero(self.bounds[columns + 1] > self.bounds[columns])
        rows = rows[nonempty]
        starts = self.bounds[columns[nonempty]]
        lengths = self.bounds[columns[nonempty] + 1] - starts
        ends, offset = np.cumsum(lengths), 0
        while offset < len(rows):
            first_row = rows[offset]
            stop = min(
                np.searchsorted(rows, first_row + self.height),
                np.searchsorted(ends, ends[offset] + LOOKUP_BATCH_SIZE),
            )
            batch = slice(offset, stop)
            left_idx = slice(
                *np.searchsorted(self.left.rows, [first_row, rows[stop - 1] + 1])
            )
            scatter_idx = (
                self.left.rows[left_idx] - first_row
            ) * self.width + self.left.features[left_idx]
            self.spread[scatter_idx] = self.left.weights[left_idx]
            right_idx = concat_ranges(starts[batch], lengths[batch])
            gather_idx = np.repeat(
                (rows[batch] - first_row) * self.width, lengths[batch]
            ) + self.right.features.take(right_idx)
            terms = self.spread.take(gather_idx) * self.right.weights.take(right_idx)
            products[nonempty[batch]] = np.add.reduceat(
                terms, np.cumsum(lengths[batch]) - lengths[batch]
            )
            self.spread[scatter_idx], offset = 0, stop
        return products


def reindex_features(left: Entries, right: Entries) -> tuple[Entries, Entries, int]:
    """Return both blocks with their features reindexed from 0, and the number of distinct features."""
    encoded = pa.array(
        np.concatenate([left.features, right.features])
    ).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(left.features)])
    return (
        left._replace(features=left_codes),
        right._replace(features=right_codes),
        len(encoded.dictionary),
    )


def all_products(
    left: Entries, right: Entries, *, triangle: bool = False
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact dot products per row chunk, using a matrix product for frequent features and posting lists for the rest.

    With ``triangle``, both sides are the same block and each chunk includes only the columns up to its last row.
    """
    left, right, num_features = reindex_features(left, right)
    left_counts, right_counts = (
        np.bincount(side.features, minlength=num_features) for side in (left, right)
    )
    is_dense = left_counts * right_counts > max(
        DENSE_SHARE * left.height * right.height, 1
    )
    dense_columns = np.cumsum(is_dense) - 1
    dtype = (
        np.float32
        if left.is_exact_in_float32() and right.is_exact_in_float32()
        else np.float64
    )

    def to_dense_matrix(side: Entries) -> np.ndarray:
        matrix = np.zeros((side.height, is_dense.sum()), dtype)
        entries = side.having(is_dense)
        matrix[entries.rows, dense_columns[entries.features]] = entries.weights
        return matrix

    left_matrix = to_dense_matrix(left)
    right_matrix = to_dense_matrix(right)
    is_sparse = ~is_dense & (left_counts > 0) & (right_counts > 0)
    probes = left.having(is_sparse)
    postings = right.having(is_sparse)
    posting_keys = postings.features * np.int64(right.height) + postings.rows
    order = np.argsort(posting_keys)
    posting_keys = posting_keys[order]
    posting_rows = postings.rows[order]
    posting_weights = postings.weights[order].astype(dtype)
    list_starts = np.cumsum(right_counts * is_sparse) - right_counts
    probe_weights = probes.weights.astype(dtype)

    for chunk in row_chunks(left.height, right.height):
        width = chunk.stop if triangle else right.height
        products = left_matrix[chunk] @ right_matrix[:width].T
        probe_idx = slice(*np.searchsorted(probes.rows, [chunk.start, chunk.stop]))
        probe_features = probes.features[probe_idx]
        starts = list_starts[probe_features]
        if triangle:
            lengths = (
                np.searchsorted(
                    posting_keys, probe_features * np.int64(right.height) + width
                )
                - starts
            )
        else:
            lengths = right_counts[probe_features]
        hits = concat_ranges(starts, lengths)
        flat_idx = np.repeat(
            (probes.rows[probe_idx] - chunk.start) * width, lengths
        ) + posting_rows.take(hits)
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.repeat(probe_weights[probe_idx], lengths) * posting_weights.take(hits),
        )
        yield chunk, products


def pairs_in_tile(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> pa.Table:
    """Return the tile's pairs that meet the threshold, as a ``PAIRS_SCHEMA`` table."""
    find_pairs = (
        _matching_jaccard_pairs
        if metric is JACCARD and threshold > 0
        else _matching_pairs
    )
    rows, columns, scores = concat_chunks(
        list(find_pairs(left, right, metric, threshold))
    )
    return _to_pairs_table(left, rows, right, columns, scores)


def score_candidates_in_tile(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> pa.Table:
    """Like ``pairs_in_tile``, but compare each left row only with the right rows whose ids are in its ``partners``."""
    candidate_ids, lengths = flatten_lists(left["partners"])
    positions = np.asarray(pc.index_in(candidate_ids, right["id"]).fill_null(-1))
    left_idx, rows = np.unique(
        np.repeat(np.arange(len(left)), lengths)[positions >= 0], return_inverse=True
    )
    right_idx, columns = np.unique(positions[positions >= 0], return_inverse=True)
    left = left.take(left_idx)
    right = right.take(right_idx)
    weights_col = None if metric.by_presence else "weights"
    left_entries = Entries.of(left, "features", weights_col)
    right_entries = Entries.of(right, "features", weights_col)
    norms = left_entries.squared_norms()[rows], right_entries.squared_norms()[columns]
    products = CandidateDotProducts(left_entries, right_entries)(rows, columns)
    scores, is_match = _apply_threshold(
        metric.from_products(products, *norms), metric, threshold
    )
    return _to_pairs_table(
        left, rows[is_match], right, columns[is_match], scores[is_match]
    )


def parity_bits(features: pa.Array) -> pa.Array:
    """Return a bitmap of ``PARITY_WORDS`` words for each set of hashes, in which every element toggles one bit."""
    hashes, lengths = flatten_lists(features)
    words = np.zeros(len(lengths) * PARITY_WORDS, np.int64)
    offsets = np.arange(len(lengths) + 1, dtype=np.int32) * PARITY_WORDS
    np.bitwise_xor.at(
        words,
        np.repeat(offsets[:-1], lengths) + (hashes >> 6) % PARITY_WORDS,
        1 << (hashes & 63),
    )
    return pa.ListArray.from_arrays(offsets, words)


def jaccard_candidates_in_tile(
    left: pa.Table, right: pa.Table, threshold: float
) -> pa.Table:
    """Return the group pairs ``(a, b)`` of the sets whose ``size`` and ``parity`` allow a Jaccard score of ``threshold``.

    The Hamming distance between two sets' ``parity_bits`` is a lower bound on the size of their symmetric difference.
    """
    left_bits, right_bits = (
        flatten_lists(side["parity"])[0].view(np.uint64).reshape(len(side), -1).T
        for side in (left, right)
    )
    left_slack, right_slack = (
        side["size"].to_numpy() * (1 - threshold) / (1 + threshold)
        for side in (left, right)
    )
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    candidates = []
    for chunk in row_chunks(len(left), len(right)):
        hamming = np.zeros((chunk.stop - chunk.start, len(right)), np.uint16)
        for left_word, right_word in zip(left_bits, right_bits, strict=True):
            hamming += np.bitwise_count(left_word[chunk, None] ^ right_word)
        is_candidate = hamming <= left_slack[chunk, None] + (right_slack + 1e-6)
        rows, columns = nonzero_cells(
            is_candidate & (left_ids[chunk, None] != right_ids)
        )
        candidates.append((rows + chunk.start, columns))
    rows, columns = concat_chunks(candidates)
    return pa.table({"a": left["group"].take(rows), "b": right["group"].take(columns)})


def links_in_tile(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> pa.Table:
    """Return edges that form the same connected components as ``pairs_in_tile``, with at most one edge per group."""
    groups, nodes = np.unique(
        np.concatenate([left["group"], right["group"]]), return_inverse=True
    )
    left_nodes, right_nodes = np.split(nodes, [left.num_rows])
    roots = np.arange(len(groups))
    for chunk, _, is_match in _thresholded_scores(left, right, metric, threshold):
        chunk_nodes = left_nodes[chunk]
        # Union each row with its first match to merge a cluster of near-duplicates without enumerating its pairs.
        has_match = is_match.any(axis=1)
        merge_roots(
            roots,
            chunk_nodes[has_match],
            right_nodes[is_match.argmax(axis=1)[has_match]],
        )
        rows, columns = nonzero_cells(
            is_match & (roots[chunk_nodes][:, None] != roots[right_nodes])
        )
        merge_roots(roots, chunk_nodes[rows], right_nodes[columns])
    is_child = roots != np.arange(len(groups))
    return pa.table({"a": groups[roots[is_child]], "b": groups[is_child]})


def _to_pairs_table(
    left: pa.Table,
    rows: np.ndarray,
    right: pa.Table,
    columns: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    feature_counts = (
        flatten_lists(left["features"])[1][rows]
        + flatten_lists(right["features"])[1][columns]
    )
    groups = {"a": left["group"].take(rows), "b": right["group"].take(columns)}
    return pa.table(
        groups | {"score": scores, "features": feature_counts.astype(np.int32)}
    )


def _matching_pairs(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> Iterator[tuple]:
    """Yield the rows, columns and scores of the pairs that meet the threshold, per row chunk."""
    for chunk, scores, is_match in _thresholded_scores(left, right, metric, threshold):
        rows, columns = nonzero_cells(is_match)
        yield rows + chunk.start, columns, scores[rows, columns]


def _matching_jaccard_pairs(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> Iterator[tuple]:
    """Like ``_matching_pairs`` for Jaccard, but compute the full overlap only for pairs sharing enough rare features.

    Two sets must overlap by at least ``ratio`` of their combined size. The skipped (frequent) features can contribute
    at most half of their combined count in the two sets.
    """
    left_all, right_all, num_features = reindex_features(
        *(Entries.of(side, "features", None) for side in (left, right))
    )
    ratio = threshold / (1 + threshold)
    counts = np.bincount(
        np.append(left_all.features, right_all.features), None, num_features
    )
    by_frequency = np.argsort(-counts)
    is_frequent = np.zeros(num_features, bool)
    is_frequent[by_frequency] = (
        np.cumsum(counts[by_frequency]) <= SKIPPED_OVERLAP * 2 * ratio * counts.sum()
    )
    left_freq = left_all.having(is_frequent)
    right_freq = right_all.having(is_frequent)
    left_sizes = left_all.squared_norms()
    right_sizes = right_all.squared_norms()
    freq_overlap = CandidateDotProducts(left_freq, right_freq)
    left_required, right_required = (
        ((ratio - 1e-5) * sizes - side.squared_norms() / 2).astype(np.float32)
        for sizes, side in ((left_sizes, left_freq), (right_sizes, right_freq))
    )
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    for chunk, rare_overlap in all_products(
        left_all.having(~is_frequent), right_all.having(~is_frequent)
    ):
        chunk_rows, columns = nonzero_cells(
            rare_overlap - right_required >= left_required[chunk, None]
        )
        rows = chunk_rows + chunk.start
        overlap = rare_overlap[chunk_rows, columns] + freq_overlap(rows, columns)
        scores = metric.from_products(overlap, left_sizes[rows], right_sizes[columns])
        is_match = (scores >= threshold) & (left_ids[rows] != right_ids[columns])
        yield rows[is_match], columns[is_match], scores[is_match]


def _thresholded_scores(
    left: pa.Table, right: pa.Table, metric: Metric, threshold: float
) -> Iterator[tuple]:
    """Yield each row chunk with its scores and a mask of those that meet the threshold, excluding self-pairs."""
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    for chunk, raw_scores in _compute_scores(left, right, metric):
        scores, is_match = _apply_threshold(raw_scores, metric, threshold)
        yield chunk, scores, is_match & (left_ids[chunk, None] != right_ids)


def _apply_threshold(
    scores: np.ndarray, metric: Metric, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores, rounded in place unless they are ratios of counts, and a mask of those meeting the threshold."""
    if not metric.by_presence:
        scores = np.divide(to_millionths(scores), 1e6, out=scores)
    return scores, scores <= threshold if metric.is_distance else scores >= threshold


def _compute_scores(
    left: pa.Table, right: pa.Table, metric: Metric
) -> Iterator[tuple[slice, np.ndarray]]:
    weights_col = None if metric.by_presence else "weights"
    left_entries = Entries.of(left, "features", weights_col)
    right_entries = Entries.of(right, "features", weights_col)
    left_norms = left_entries.squared_norms()
    right_norms = right_entries.squared_norms()
    for chunk, products in all_products(left_entries, right_entries):
        yield chunk, metric.from_products(
            products.astype(float, copy=False), left_norms[chunk, None], right_norms
        )
