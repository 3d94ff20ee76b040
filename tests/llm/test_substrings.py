import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gamekin.llm.substrings import (
    _build_postings,
    _iter_bucket_duplicates,
    difference_cover,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, settings

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_substring_dedup(rows, window):
    """Yield ``(doc_id, word count, retained words)`` by checking every window of every text for duplicates."""
    tokenized_rows = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, tokens in sorted(
        (row for row in tokenized_rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            {
                tuple(tokens[start : start + window]): doc_id
                for start in range(len(tokens) - window + 1)
            }
        )
    for doc_id, tokens in tokenized_rows:
        starts = range(len(tokens) - window + 1) if doc_id is not None else ()
        removed = {
            start + offset
            for start in starts
            if min_doc_ids[tuple(tokens[start : start + window])] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(tokens), [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def assert_matches_reference(df, rows, window=13, **options):
    result = remove_duplicate_substrings(df, window, **options).collect()
    actual = [
        (row.doc_id, row.n_words, WORD_PATTERN.findall(row.text or ""))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))
    assert all(
        row.n_removed == row.n_words - len(retained_words)
        for row, (_, _, retained_words) in zip(result, actual, strict=True)
    )
    return result


@pytest.mark.parametrize("period", [*range(1, 22), 33, 64, 101])
def test_difference_cover_yields_every_residue(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5 + 2


def test_detects_minimum_length_duplicates_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    rows = []
    for left, right, length in (
        (a, b, n) for a in range(8) for b in range(8) for n in (12, 13)
    ):
        for prefix_length in (left, right):
            doc_id = len(rows)
            parts = (
                words((doc_id, "lead"), prefix_length),
                words((left, right, length), length),
                words((doc_id, "tail"), prefix_length % 3),
            )
            rows.append((doc_id, " ".join(word for part in parts for word in part)))
    assert (
        sum(row.n_removed for row in assert_matches_reference(table(spark, rows), rows))
        == 64 * 13
    )


@pytest.mark.parametrize(("window", "period"), [(13, 7), (13, 13), (9, 1), (12, 4)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, period):
    rng = random.Random(window + period)
    rows = [
        (rng.randrange(-(2**62), 2**62), make_text(seed, rng.randrange(90), 2))
        for seed in range(60)
    ]
    assert_matches_reference(table(spark, rows), rows, window, period=period)


def test_preserves_text_layout_and_reports_removed_spans(spark):
    passage = make_text("passage", 60)
    rows = [(1, f"{passage}\n{passage}"), (2, f" héllo 😀\n{passage}\n\nbye\n")]
    first, second = sorted(assert_matches_reference(table(spark, rows), rows))
    assert (first.text, first.removed) == (rows[0][1], [])
    assert second.text == " héllo 😀\nbye\n" and [
        rows[1][1][start:end] for start, end in second.removed
    ] == [passage]


def test_handles_edge_case_rows_and_many_exact_duplicates(spark):
    common_text = make_text("common", 40)
    long_text = make_text("long", 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, common_text),
        (20, long_text),
        (21, f"new {long_text[-5000:]}"),
        (100, common_text),
    ]
    rows += [(doc_id, common_text) for doc_id in range(100, 400)]
    result = assert_matches_reference(
        with_conflicting_columns(table(spark, rows)), rows
    )
    assert {row.doc_id: row.text for row in result if row.doc_id in range(20)} == dict(
        enumerate(EDGE_CASE_TEXTS)
    )


def test_handles_duplicate_doc_id_with_different_texts(spark):
    passage = make_text("passage", 40)
    result = remove_duplicate_substrings(
        table(spark, [(1, passage), (2, passage), (2, "short")])
    ).collect()
    assert sorted((row.doc_id, row.n_removed) for row in result) == [
        (1, 0),
        (2, 0),
        (2, 40),
    ]


def test_hot_hash_is_spread_across_buckets():
    identical_hashes = np.ones(10_000, np.uint64)
    postings = _build_postings(
        identical_hashes.view(np.int64),
        identical_hashes,
        np.arange(10_000),
        np.zeros(10_000),
        buckets=50,
        first_too=False,
    )
    assert max(map(len, postings["doc_id"].to_pylist())) < 400


@pytest.mark.parametrize("first_too", [False, True])
def test_bucket_streams_hot_hash_duplicates_with_bounded_buffer(first_too):
    rng = np.random.default_rng(6)
    hashes = np.where(rng.random(20_000) < 0.98, 0, rng.integers(300, size=20_000))
    ids, actual, max_buffered = rng.integers(-9000, 9000, 20_000), [], 0

    def iter_batches():
        nonlocal max_buffered
        for indices in np.arange(len(ids)).reshape(-1, 50):
            max_buffered = max(max_buffered, indices[0] - len(actual))
            columns = (
                [0],
                [hashes[indices]],
                [ids[indices]],
                [indices],
                [np.zeros(len(indices), bool)],
            )
            yield pa.record_batch(
                list(columns), ["bucket", "hash", "doc_id", "position", "recurs"]
            )

    for _, positions in _iter_bucket_duplicates(iter_batches(), first_too, room=100):
        actual.extend(positions)
    id_ranges = {
        value: (ids[hashes == value].min(), ids[hashes == value].max())
        for value in set(hashes)
    }
    min_ids, max_ids = np.array([id_ranges[value] for value in hashes]).T
    assert (
        sorted(actual)
        == np.flatnonzero(min_ids < (max_ids if first_too else ids)).tolist()
    )
    assert max_buffered < 500


def test_handles_bucket_split_across_arrow_batches(spark):
    rows = [(doc_id, make_text(doc_id, 80, 2)) for doc_id in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_matches_reference(table(spark, rows), rows)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
