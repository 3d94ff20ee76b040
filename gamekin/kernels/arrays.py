"""Array helpers shared by the kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tiles are scored in row chunks of about this many cells, so that each chunk fits in the CPU cache.
CHUNK_CELLS = 1 << 19


def row_chunks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Return row slices that each cover about ``CHUNK_CELLS`` cells."""
    chunk_size = max(CHUNK_CELLS // max(num_cols, 1), 1)
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def flatten_lists(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(list_array)), np.asarray(
        pc.list_value_length(list_array), dtype=np.int64
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def nonzero_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true cells, in row-major order."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def to_millionths(scores: np.ndarray) -> np.ndarray:
    """Scale scores by 1e6 and round half up, in place. The epsilon absorbs floating-point error on exact halves."""
    scores *= 1e6
    scores += 0.5 + 1e-8
    return np.floor(scores, out=scores)


def top_k_per_row(
    closeness: np.ndarray, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` largest values that meet its threshold.

    ``closeness`` must be integer-valued. Ties are broken by lowest column index.
    """
    num_rows, num_cols = closeness.shape
    sort_keys = closeness + np.arange(num_cols, 0, -1) / (num_cols + 1)
    num_buckets = 4 * k
    if num_cols >= num_buckets:
        # The bucket maxima are distinct cells, so their k-th largest is a lower bound on the row's k-th largest key.
        bucket_maxima = (
            sort_keys[:, : num_cols - num_cols % num_buckets]
            .reshape(num_rows, -1, num_buckets)
            .max(axis=1)
        )
        thresholds = np.maximum(
            thresholds, np.partition(bucket_maxima, -k, axis=1)[:, -k]
        )
    rows, cols = nonzero_cells(sort_keys >= thresholds[:, None])
    order = np.lexsort((-closeness[rows, cols], rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], cols[top_indices]


def closeness_thresholds(
    queries: pa.Table, item_ids: np.ndarray, sign: int
) -> np.ndarray:
    """Compute the thresholds for ``top_k_per_row`` from two optional query columns.

    ``floor`` is the worst score a query accepts. At exactly that score, only ids below ``floor_id`` are accepted.
    """
    thresholds = (
        queries["floor"].to_numpy()
        if "floor" in queries.column_names
        else np.full(queries.num_rows, np.nan)
    )
    thresholds = np.nan_to_num(
        sign * np.rint(thresholds * 1e6), nan=np.finfo(float).min
    )
    if "floor_id" not in queries.column_names:
        return thresholds
    num_lower_ids = np.searchsorted(
        item_ids, queries["floor_id"].fill_null(0).to_numpy()
    )
    tie_break_offsets = (len(item_ids) - num_lower_ids + 0.5) / (len(item_ids) + 1)
    return thresholds + np.where(queries["floor_id"].is_valid(), tie_break_offsets, 0)


def concat_chunks(chunks: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Concatenate per-chunk results, field by field."""
    return [np.concatenate(field) for field in zip(*chunks, strict=True)]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_bytes(value: bytes) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        value, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
