"""Dot products of small count vectors, using 8-bit or 16-bit integers.

A row's dot products with a whole block are the weighted sum of one count vector per feature in that row. Game metadata
has few terms per row, so this is much cheaper than a matrix multiplication over all frequent terms.
"""

from collections.abc import Iterator

import numpy as np

from gamekin.kernels.arrays import concat_ranges, row_chunks
from gamekin.kernels.sparse import Entries

COUNT_DTYPE = np.int16
# Below this squared norm, neither a doubled dot product nor a squared distance overflows.
MAX_SQUARED_NORM = np.iinfo(COUNT_DTYPE).max // 2
# A feature present in more than this fraction of a block's rows is cheaper as a dense vector than as a posting list.
DENSE_FEATURE_SHARE = 0.005
# Above this mean number of features per vector, matrix multiplication is faster.
MAX_MEAN_FEATURES = 32


def has_small_counts(block: Entries) -> bool:
    """Return whether a block holds short vectors of small non-negative integers, as ``count_products`` requires."""
    is_count_block = _is_short_nonnegative(block) and np.array_equal(
        block.weights, np.rint(block.weights)
    )
    return is_count_block and block.squared_norms().max() < MAX_SQUARED_NORM


def count_products(
    left: Entries, right: Entries, num_features: int, triangular: bool
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dot products of two blocks by row chunk, like ``all_products`` but with integer arithmetic.

    Both blocks must come from ``reindex_features`` and satisfy ``has_small_counts``.
    """
    product_bound = np.sqrt(left.squared_norms().max() * right.squared_norms().max())
    dtype = np.uint8 if 0 < product_bound < np.iinfo(np.uint8).max else COUNT_DTYPE
    right_freq, left_freq = (
        np.bincount(block.features, minlength=num_features) for block in (right, left)
    )
    is_dense = (right_freq > DENSE_FEATURE_SHARE * right.height) & (left_freq > 0)
    dense_indices = np.cumsum(is_dense) - 1
    dense_matrix = np.zeros((is_dense.sum(), right.height), dtype)
    right_dense = right.having(is_dense)
    left_dense = left.having(is_dense)
    dense_matrix[dense_indices[right_dense.features], right_dense.rows] = (
        right_dense.weights
    )
    dense_entries = np.column_stack(
        [
            left_dense.rows,
            dense_indices[left_dense.features],
            left_dense.weights.astype(int),
        ]
    )

    is_sparse = ~is_dense & (right_freq > 0) & (left_freq > 0)
    probes = left.having(is_sparse)
    postings = right.having(is_sparse)
    order = np.argsort(postings.features)
    posting_offsets = np.cumsum(right_freq * is_sparse) - right_freq
    posting_rows = postings.rows[order]
    posting_weights = postings.weights[order].astype(dtype)
    dense_vectors = list(dense_matrix)
    probe_weights = probes.weights.astype(dtype)

    for chunk in row_chunks(left.height, right.height):
        products = np.zeros((chunk.stop - chunk.start, right.height), dtype)
        product_rows = list(products)
        entry_slice = slice(
            *np.searchsorted(left_dense.rows, [chunk.start, chunk.stop])
        )
        for row, dense_index, weight in dense_entries[entry_slice].tolist():
            product_rows[row - chunk.start] += (
                dense_vectors[dense_index]
                if weight == 1
                else weight * dense_vectors[dense_index]
            )
        entry_slice = slice(*np.searchsorted(probes.rows, [chunk.start, chunk.stop]))
        lengths = right_freq[probes.features[entry_slice]]
        posting_indices = concat_ranges(
            posting_offsets[probes.features[entry_slice]], lengths
        )
        flat_indices = np.repeat(
            (probes.rows[entry_slice] - chunk.start) * right.height, lengths
        ) + posting_rows.take(posting_indices)
        np.add.at(
            products.reshape(-1),
            flat_indices,
            np.repeat(probe_weights[entry_slice], lengths)
            * posting_weights.take(posting_indices),
        )
        yield chunk, products[:, : chunk.stop] if triangular else products


def _is_short_nonnegative(block: Entries) -> bool:
    return len(block.weights) <= MAX_MEAN_FEATURES * block.height and bool(
        np.all(block.weights >= 0)
    )
