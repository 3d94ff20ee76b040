"""Deduplicate substrings across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover modulo ``period`` is a set of residues whose pairwise differences produce every residue. For any two
positions, some shift smaller than ``period`` therefore moves both onto the cover (Burkhardt and Karkkainen, "Fast
lightweight suffix array construction and checking", 2003). Two identical windows thus share an *anchor*: an n-gram of
``window - period + 1`` words that starts on the cover in both documents. Only anchors are hashed across the full
corpus. Anchors found in multiple documents are then extended to the full windows containing them, and those windows
determine what is removed.

There is no pairwise comparison: each occurrence is checked against the minimum and maximum ``doc_id`` for its hash.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import flatten_lists, concat_chunks, concat_ranges
from gamekin.limits import parallelism
from gamekin.llm.batches import (
    Words,
    sizes_to_offsets,
    coverage_mask,
    split_bytes,
    lists,
    merge_ranges,
    run_offsets,
    mix64,
    slice_by_size,
    window_hashes,
)

# Approximate bytes of input text per hash bucket. A task holds one bucket in memory at a time.
BUCKET_TEXT_BYTES = 8 << 20
# Bytes of text per batch slice. Larger slices shuffle fewer, longer posting lists to the buckets.
SLICE_TEXT_BYTES = 2 << 20
# Larger than a typical bucket. Only a hot hash emitted by very many slices reaches this limit.
MAX_BUFFERED_ENTRIES = 1 << 21
RESULT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, so the first occurrence of a passage is kept, and repeats within a document are ignored. Windows are matched
    by a 64-bit hash within bounded-size buckets, which are assigned by a second hash.

    Returns ``(doc_id, text, n_words, n_removed, removed)`` per row, where ``text`` is the remaining text with its
    whitespace preserved, and ``removed`` lists spans of the original text as code-point offsets. A null text stays null
    and has no words. Rows with a null ``doc_id`` are unchanged and do not affect other rows. Rows sharing a ``doc_id``
    are treated as copies of one document and have the same word positions removed. Other columns are ignored. Empty
    input returns no rows.

    Args:
        period: Modulus of the difference cover. Larger values give fewer but shorter anchors, which produce more
            false positives.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"period must lie between 1 and the window of {window} words, not {period}"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / BUCKET_TEXT_BYTES), parallelism(documents.sparkSession)
    )
    params = {"window": window, "period": period, "buckets": buckets}

    anchor_postings = texts.mapInArrow(
        partial(_emit_anchor_postings, cover=difference_cover(period), **params),
        _postings_schema("int"),
    )
    # Both joins are outer joins over the same columns, so Spark reuses one shuffle of the texts.
    with_anchors = texts.join(
        _find_duplicate_positions(anchor_postings, buckets, first_too=True),
        "doc_id",
        "left",
    )
    window_postings = with_anchors.mapInArrow(
        partial(_emit_extension_postings, **params), _postings_schema("long")
    )
    with_duplicates = texts.join(
        _find_duplicate_positions(window_postings, buckets, first_too=False),
        "doc_id",
        "left",
    )
    deduplicated = with_duplicates.mapInArrow(
        partial(_remove_duplicate_spans, window=window), RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def difference_cover(period: int) -> list[int]:
    """Return a small difference cover modulo ``period``. Its size is optimal for periods up to 32."""
    if period > 32:
        step = math.isqrt(period // 2) + 1
        return sorted(
            {
                *range(step),
                *(multiple % period for multiple in range(0, period // 2 + step, step)),
            }
        )
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return list(
        next(
            cover
            for cover in candidates
            if len({(a - b) % period for a in cover for b in cover}) == period
        )
    )


def _postings_schema(hash_type: str) -> str:
    return f"bucket long, hash array<{hash_type}>, doc_id array<long>, position array<int>, recurs array<boolean>"


def _find_duplicate_positions(
    postings: DataFrame, buckets: int, first_too: bool
) -> DataFrame:
    """Return ``(doc_id, positions)`` for hashes shared with a lower ``doc_id``, or with any other if ``first_too``."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, positions in _iter_bucket_duplicates(batches, first_too):
            yield _group_by_bucket(
                doc_ids.view(np.uint64), buckets, doc_id=doc_ids, position=positions
            )

    def collect_positions(bucket: pa.Table) -> pa.Table:
        doc_ids, positions = (flatten_lists(column)[0] for column in bucket.columns[1:])
        return pa.table(_group_by_key("doc_id", doc_ids, positions=positions))

    duplicates = postings.groupBy("bucket").applyInArrow(
        find_duplicates, "bucket long, doc_id array<long>, position array<int>"
    )
    return duplicates.groupBy("bucket").applyInArrow(
        collect_positions, "doc_id long, positions array<int>"
    )


def _iter_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], first_too: bool, room: int = MAX_BUFFERED_ENTRIES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document IDs and positions of a bucket's duplicate entries in chunks.

    Whenever ``room`` new entries have been buffered, those above the minimum ``doc_id`` for their hash are flushed.
    Memory use therefore scales with the number of distinct hashes in the bucket rather than with their frequency.
    """

    def flag_duplicates(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        hashes, doc_ids, positions, is_duplicate = concat_chunks(chunks)
        min_ids, max_ids = _min_max_ids_by_hash(hashes, doc_ids)
        return (
            hashes,
            doc_ids,
            positions,
            is_duplicate | (min_ids < (max_ids if first_too else doc_ids)),
            doc_ids == min_ids,
        )

    buffer, num_new_entries = [], 0
    for batch in batches:
        if num_new_entries >= room:
            hashes, doc_ids, positions, is_duplicate, is_first_doc = flag_duplicates(
                buffer
            )
            yield doc_ids[~is_first_doc], positions[~is_first_doc]
            buffer = [
                tuple(
                    field[is_first_doc]
                    for field in (hashes, doc_ids, positions, is_duplicate)
                )
            ]
            num_new_entries = 0
        buffer.append(tuple(flatten_lists(column)[0] for column in batch.columns[1:]))
        num_new_entries += len(buffer[-1][0])
    _, doc_ids, positions, is_duplicate, _ = flag_duplicates(buffer)
    yield doc_ids[is_duplicate], positions[is_duplicate]


def _emit_anchor_postings(
    batches: Iterator[pa.RecordBatch],
    cover: list[int],
    window: int,
    period: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    anchor_length = window - period + 1
    on_cover = np.isin(np.arange(period), cover)
    for batch in _slice_batches(
        batch.filter(batch["doc_id"].is_valid()) for batch in batches
    ):
        words = Words.of(batch["text"])
        ngram_counts = np.where(
            words.counts >= window, words.counts - anchor_length + 1, 0
        )
        rows = np.repeat(np.arange(len(batch)), ngram_counts)
        positions = concat_ranges(np.zeros_like(ngram_counts), ngram_counts)
        is_anchor = on_cover[positions % period]
        rows = rows[is_anchor]
        positions = positions[is_anchor]
        hashes = window_hashes(
            words.hashes(), words.bounds[rows] + positions, anchor_length
        )
        # An anchor hash collision only costs an unnecessary extension, so 32 bits are enough.
        truncated_hashes = (hashes >> np.uint64(32)).astype(np.int32)
        yield _build_postings(
            truncated_hashes,
            hashes,
            np.asarray(batch["doc_id"])[rows],
            positions,
            buckets,
            first_too=True,
        )


def _emit_extension_postings(
    batches: Iterator[pa.RecordBatch], window: int, period: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(
        batch.filter(batch["positions"].is_valid()) for batch in batches
    ):
        words = Words.of(batch["text"])
        rows, anchors = _explode_positions(batch)
        min_starts = np.maximum(anchors - period + 1, 0)
        max_starts = np.minimum(anchors, words.counts[rows] - window)
        in_bounds = min_starts <= max_starts
        range_starts, range_ends = merge_ranges(
            (words.bounds[rows] + min_starts)[in_bounds],
            (words.bounds[rows] + max_starts + 1)[in_bounds],
        )
        starts, rows = concat_ranges(
            range_starts, range_ends - range_starts
        ), np.repeat(words.rows_of(range_starts), range_ends - range_starts)
        word_hashes = words.hashes()
        hashes, bucket_keys = (
            window_hashes(word_hashes, starts, window, seed) for seed in (1, 2)
        )
        doc_ids = np.asarray(batch["doc_id"])[rows]
        positions = starts - words.bounds[rows]
        yield _build_postings(
            hashes.view(np.int64),
            bucket_keys,
            doc_ids,
            positions,
            buckets,
            first_too=False,
        )


def _build_postings(
    hashes: np.ndarray,
    bucket_keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    buckets: int,
    first_too: bool,
) -> pa.RecordBatch:
    """Build one row of posting lists per bucket.

    For each hash, only entries with the minimum ``doc_id`` in the slice go to that hash's bucket. The rest are known
    duplicates and are bucketed by ``doc_id`` instead. This avoids skew even if a passage occurs in a third of the
    corpus.
    """
    min_ids, max_ids = _min_max_ids_by_hash(bucket_keys, doc_ids)
    is_duplicate = min_ids < (max_ids if first_too else doc_ids)
    columns = {
        "hash": hashes,
        "doc_id": doc_ids,
        "position": positions.astype(np.int32),
        "recurs": is_duplicate,
    }
    return _group_by_bucket(
        np.where(doc_ids == min_ids, bucket_keys, doc_ids.view(np.uint64)),
        buckets,
        **columns,
    )


def _group_by_bucket(
    bucket_keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket for the shuffle. Bucket IDs use the narrowest dtype, which sorts fastest."""
    return _group_by_key(
        "bucket",
        (mix64(bucket_keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets)),
        **columns,
    )


def _group_by_key(key: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct key, collecting each column's values into a list."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    list_columns = {
        name: lists(offsets, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {key: keys[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def _min_max_ids_by_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence, return the minimum and maximum document ID among occurrences with the same hash."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    grouped_ids = doc_ids[order]
    min_ids = np.empty_like(doc_ids)
    max_ids = np.empty_like(doc_ids)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(grouped_ids, offsets[:-1]), np.diff(offsets)
    )
    max_ids[order] = np.repeat(
        np.maximum.reduceat(grouped_ids, offsets[:-1]), np.diff(offsets)
    )
    return min_ids, max_ids


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        words = Words.of(batch["text"])
        rows, positions = _explode_positions(batch)
        starts = (words.bounds[rows] + positions)[
            positions + window <= words.counts[rows]
        ]
        span_starts, span_ends = merge_ranges(starts, starts + window)
        rows = words.rows_of(span_starts)
        # Remove each span's trailing whitespace too, but stop before the space that terminates its text in the buffer.
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends],
            words.text_bounds[rows + 1] - 1,
        )
        keep_mask = ~coverage_mask(
            words.starts[span_starts], byte_ends, len(words.data)
        )
        keep_mask[words.text_bounds[1:] - 1] = False
        sizes = np.add.reduceat(keep_mask, words.text_bounds[:-1], dtype=np.int64)
        text = split_bytes(
            np.frombuffer(words.data, np.uint8)[keep_mask], sizes_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(
                    batch["text"].is_valid(), text.cast(pa.binary()), None
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    rows, span_ends - span_starts, len(batch)
                ).astype(np.int64),
                "removed": words.spans(span_starts, span_ends),
            }
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["text"], max_bytes=SLICE_TEXT_BYTES)
    )


def _explode_positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Explode the ``positions`` column into arrays of row indices and values."""
    positions, sizes = flatten_lists(batch["positions"].fill_null([]))
    return np.repeat(np.arange(len(batch)), sizes), positions.astype(np.int64)
