"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Corpus and benchmark are both normalised to lower-case words. A single automaton holds every window (word n-gram) of
every item and finds all matches in one pass over a text. Offsets are then mapped back to the original text.

A benchmark too large for a worker's memory is hash-partitioned, with one automaton per partition. The corpus is still
scanned once, against a Bloom filter of all windows, and each candidate passage is routed to the only partition that
could contain it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import concat_chunks, concat_ranges
from gamekin.llm.automaton import UNKNOWN_WORD, Automaton
from gamekin.llm.batches import (
    Words,
    sizes_to_offsets,
    lists,
    merge_ranges,
    mix64,
    sliced_udf,
    struct_array,
    window_hashes,
)
from gamekin.llm.expressions import temp_column_name
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.tiles import Kernel, compare_in_groups
from gamekin.sources.workspace import checkpoint, stage, checkpoint_to_parquet

# Digits, lower-case letters and all non-ASCII characters.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SPAN_FIELDS = "start: long, end: long, first_word: long, end_word: long"
SPANS_SCHEMA = f"array<struct<{_SPAN_FIELDS}>>"
# The Bloom filter has one 64-bit mask per few windows, capped for broadcast. Hitting the cap only adds false positives.
WINDOWS_PER_MASK, MAX_MASKS = 3, 1 << 23
_PASSAGES_SCHEMA = (
    f"struct<n_words: long, passages: array<struct<{_SPAN_FIELDS}, passage: binary>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    automaton_states: int = 12_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to a DataFrame with a ``text`` column.

    A window is ``window`` consecutive words of a benchmark text, or the whole text if it is shorter. A document word
    is a hit if it lies inside a matched window. ``hit_spans`` gives the matched passages as code point offsets into the
    original text and as word offsets. ``item_ids`` lists the matching benchmark items as sorted strings.

    Null or empty texts have no words in either input, and long texts are never truncated. Benchmark items are
    deduplicated, and an item with a null ``item_id`` produces hits but is not listed. Each document row is evaluated
    independently, and there are no hits if either input is empty. Other columns pass through, unless their names
    collide with the added columns.

    Args:
        benchmark: Rows with ``item_id`` and the ``item_texts`` columns, such as a question and an answer.
        automaton_states: Maximum number of states per automaton. Each benchmark word needs up to ``window`` states.
            If the benchmark fits within this limit, no shuffle is needed. It does not affect the result.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    texts_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_texts)).alias("text")
    )
    items = stage(texts_df.filter("text != ''").distinct())
    word_count = (
        items.frame.agg(
            F.sum(F.regexp_count("text", F.lit(f"[A-Z{WORD_CHAR_PATTERN}]+")))
        ).first()[0]
        or 0
    )
    result_col = temp_column_name()
    if max(word_count * window, items.bytes) <= automaton_states:
        scanner_broadcast = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkScanner(items.frame.toArrow(), window)
        )
        result_schema = (
            f"struct<n_words: long, spans: {SPANS_SCHEMA}, items: array<string>>"
        )
        result = sliced_udf(
            lambda batch: scanner_broadcast.value.scan(batch), result_schema
        )("text")
    else:
        documents = _scan_partitioned(
            documents, items.frame, window, automaton_states, result_col
        )
        result = F.col(result_col)

    spans = result["spans"]
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact(result["items"])))
    new_columns = {
        "n_words": result["n_words"],
        "n_hit": n_hit,
        "hit_spans": spans,
        "item_ids": item_ids,
    }
    return documents.withColumns(new_columns).drop(result_col)


class _BenchmarkScanner:
    """Matches texts against ``(item_id, text)`` benchmark rows. Each worker builds the automaton lazily."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids, self.texts = (
            column.combine_chunks() for column in items.columns
        )
        self.window = window

    @cached_property
    def _built(self) -> tuple[pa.Array, Automaton, np.ndarray]:
        """The vocabulary, the automaton, and the sorted (final state, text index) pairs, each packed into an integer."""
        words = Words.of(self.texts, WORD_CHAR_PATTERN, lower=True)
        (vocabulary, word_ids), (starts, lengths) = words.encoded(), _windows(
            words, self.window
        )
        automaton = Automaton(word_ids, starts, lengths, len(vocabulary))
        return (
            vocabulary,
            automaton,
            np.unique(automaton.finals * len(self.texts) + words.rows_of(starts)),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the first word index, exclusive end index and final state of every window match."""
        (vocabulary, automaton, _), (dictionary, indices) = self._built, words.encoded()
        word_ids = np.full(len(dictionary) + 1, UNKNOWN_WORD)
        word_ids[pc.index_in(vocabulary, dictionary).fill_null(len(dictionary))] = (
            np.arange(len(vocabulary))
        )
        starts, stops, final_states = automaton.find(word_ids[indices])
        in_one_text = stops <= words.bounds[words.rows_of(starts) + 1]
        return starts[in_one_text], stops[in_one_text], final_states[in_one_text]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WORD_CHAR_PATTERN, lower=True)
        (starts, stops, final_states), state_items, n_items = (
            self.occurrences(words),
            self._built[2],
            max(len(self.texts), 1),
        )
        final_states, rows = np.divmod(
            np.unique(final_states * np.int64(len(texts)) + words.rows_of(starts)),
            len(texts),
        )
        lo, hi = (
            np.searchsorted(state_items, states * n_items)
            for states in (final_states, final_states + 1)
        )
        row_item_pairs = (
            np.repeat(rows, hi - lo) * n_items
            + state_items[concat_ranges(lo, hi - lo)] % n_items
        )
        rows, item_indices = np.divmod(np.unique(row_item_pairs), n_items)
        items = lists(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            self.item_ids.take(item_indices),
        )
        return struct_array(
            n_words=words.counts,
            spans=_build_spans(words, *merge_ranges(starts, stops)),
            items=items,
        )


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the length of every window in the benchmark texts."""
    lengths = np.minimum(words.counts, window)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)


def _build_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, **fields: pa.Array
) -> pa.Array:
    row_offsets = words.bounds[words.rows_of(starts)]
    return words.spans(
        starts,
        stops,
        first_word=starts - row_offsets,
        end_word=stops - row_offsets,
        **fields,
    )


def _scan_partitioned(
    documents: DataFrame,
    items: DataFrame,
    window: int,
    max_states: int,
    output_col: str,
) -> DataFrame:
    """Add the equivalent of ``_BenchmarkScanner.scan`` as ``output_col``, deduplicating windows, passages and texts."""
    windows_udf = sliced_udf(
        partial(_extract_windows, window=window),
        "array<struct<id: binary, length: long, hash: long>>",
    )
    item_windows_df = checkpoint_to_parquet(
        items.select("item_id", F.inline(windows_udf("text")))
    )
    windows = stage(item_windows_df.drop("item_id").distinct())
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        _WindowBloomFilter(windows.frame, windows.rows)
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    bloom_result = sliced_udf(
        lambda batch: bloom_broadcast.value.sift(batch), _PASSAGES_SCHEMA
    )("text")
    scanned_df = checkpoint_to_parquet(
        documents.select(digest.alias("digest"), bloom_result.alias("found")).select(
            "digest", "found.*"
        )
    )
    candidates_df = checkpoint(
        scanned_df.select("digest", F.inline("passages")).distinct()
    )

    partition_id = F.pmod(
        F.xxhash64("id"),
        F.lit(math.ceil(max(windows.rows * window, windows.bytes, 1) / max_states)),
    )
    passages = stage(candidates_df.selectExpr("passage AS id").distinct())
    probe_side, build_side = (
        side.derive(side.frame.select("id", partition_id.alias("group")))
        for side in (passages, windows)
    )
    verified_df = compare_in_groups(
        passages,
        probe_side,
        build_side,
        Kernel(partial(_find_full_matches, window=window), "passage binary"),
    )
    hits_df = checkpoint(skew_aware_join(candidates_df, verified_df, "passage"))

    span = F.struct("start", "end", "first_word", "end_word")
    spans_df = hits_df.groupBy("digest").agg(
        _merge_spans(F.collect_list(span)).alias("spans")
    )
    matched_windows_df = hits_df.selectExpr("digest", "passage AS id").distinct()
    matched_items_df = skew_aware_join(
        matched_windows_df, item_windows_df.select("id", "item_id"), "id"
    )
    item_ids_df = matched_items_df.groupBy("digest").agg(
        F.collect_set("item_id").alias("items")
    )
    texts_df = (
        scanned_df.select("digest", "n_words")
        .distinct()
        .join(spans_df, "digest", "left")
        .join(item_ids_df, "digest", "left")
    )
    result = F.struct(
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")),
    )
    results_df = texts_df.select("digest", result).toDF(
        join_key := temp_column_name(), output_col
    )
    return skew_aware_join(
        documents.withColumn(join_key, digest), results_df, join_key
    ).drop(join_key)


class _WindowBloomFilter:
    """A Bloom filter over the windows' ``hash`` column that also stores their distinct ``length`` values."""

    def __init__(self, windows: DataFrame, count: int):
        n_masks = min(count // WINDOWS_PER_MASK + 1, MAX_MASKS)

        def compute_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots, bits = _bloom_bits(
                    batch["hash"].to_numpy().view(np.uint64), n_masks
                )
                yield pa.record_batch(
                    {"slot": slots.astype(np.int32), "bits": bits.view(np.int64)}
                )

        masks_df = (
            windows.select("hash")
            .mapInArrow(compute_bits, "slot int, bits long")
            .groupBy("slot")
            .agg(F.bit_or("bits"))
        )
        slots, masks = map(np.asarray, masks_df.toArrow().columns)
        self.masks = np.zeros(n_masks, np.uint64)
        self.masks[slots] = masks.view(np.uint64)
        self.lengths = [
            row.length for row in windows.select("length").distinct().collect()
        ]

    def sift(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and the candidate passages that pass the filter."""
        words = Words.of(texts, WORD_CHAR_PATTERN, lower=True)
        hashes = words.hashes()
        candidates = [(np.empty(0, int),) * 2]
        for length in self.lengths:
            starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
            )
            slots, bits = _bloom_bits(
                window_hashes(hashes, starts, length), len(self.masks)
            )
            starts = starts[self.masks[slots] & bits == bits]
            candidates.append((starts, np.full(len(starts), length)))
        starts, lengths = concat_chunks(candidates)
        starts, lengths = (
            field[np.argsort(starts, kind="stable")] for field in (starts, lengths)
        )
        passages = _build_spans(
            words, starts, starts + lengths, passage=_join_words(words, starts, lengths)
        )
        return struct_array(n_words=words.counts, passages=passages)


def _bloom_bits(hashes: np.ndarray, n_masks: int) -> tuple[np.ndarray, np.ndarray]:
    bits = [
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in range(0, 30, 6)
    ]
    return mix64(hashes) % np.uint64(n_masks), np.bitwise_or.reduce(bits)


def _extract_windows(texts: pa.Array, window: int) -> pa.Array:
    words = Words.of(texts, WORD_CHAR_PATTERN, lower=True)
    starts, lengths = _windows(words, window)
    hashes = window_hashes(words.hashes(), starts, lengths).view(np.int64)
    rows = struct_array(
        id=_join_words(words, starts, lengths), length=lengths, hash=hashes
    )
    return lists(np.searchsorted(starts, words.bounds), rows)


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    dictionary, indices = words.encoded()
    word_lists = lists(
        sizes_to_offsets(lengths),
        dictionary.take(indices[concat_ranges(starts, lengths)]).cast(pa.binary()),
    )
    return pc.binary_join(word_lists, pa.scalar(b" "))


def _find_full_matches(passages: pa.Table, windows: pa.Table, window: int) -> pa.Table:
    """Return the passages that exactly match one of this partition's windows."""
    words = Words.of(passages["id"].combine_chunks(), WORD_CHAR_PATTERN)
    starts, stops, _ = _BenchmarkScanner(
        windows.select(["id", "id"]), window
    ).occurrences(words)
    rows = words.rows_of(starts)
    return pa.table(
        {"passage": passages["id"].take(rows[stops - starts == words.counts[rows]])}
    )


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_last = last.withField("end", span["end"]).withField(
            "end_word", span["end_word"]
        )
        extended = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended_last)
        is_contained = span["end_word"] <= last["end_word"]
        overlaps = span["first_word"] < last["end_word"]
        return (
            F.when(is_contained, merged)
            .when(overlaps, extended)
            .otherwise(F.array_append(merged, span))
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS_SCHEMA), merge_span)
