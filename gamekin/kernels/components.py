"""Local connected components over the edges in a single partition."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

# Number of Arrow batches of edges held in memory and contracted together.
BATCHES_PER_MERGE = 100


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each ``(src, dst)`` edge in place.

    On entry and on return, ``roots`` maps each node to the lowest node in its component.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges ``(a, b)``, preserving connectivity: link each node ``b`` to its local component's lowest node."""
    for batch_group in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        node_ids, node_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = np.arange(len(node_ids))
        merge_roots(roots, *np.split(node_indices, 2))
        is_non_root = roots != np.arange(len(node_ids))
        yield pa.record_batch(
            {"a": node_ids[roots[is_non_root]], "b": node_ids[is_non_root]}
        )
