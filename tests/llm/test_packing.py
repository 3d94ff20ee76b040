import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamekin.llm.packing import (
    assemble_sequences,
    reduce_padding,
    pack_pieces,
    plan_packs,
)
from gamekin.llm.tokens import _CachingEncoder, default_tokenizer_file, tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of

PIECES_SCHEMA = "doc_id long, start long, length long"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,1aZé×÷Ā日😀\x00",
    " ",
    "\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(pieces, max_length) -> int:
    """Assert that ``(sequence, offset, length)`` triples have no gaps, overlaps or overflow; return the sequence count."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence] and offset + length <= max_length
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    path = default_tokenizer_file()
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(30_000)
    ]
    encoder = _CachingEncoder(Path(path).read_text())
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in load_reference_tokenizer(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encoder.by_word
        and [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_places_each_piece_once_and_matches_worst_fit_decreasing_pack_count(
    histogram,
):
    steps = [(step, i) for step in plan_packs(histogram, 32) for i in range(step.count)]
    ranks = sorted((step.length, step.first_rank + i) for step, i in steps)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    packs = []
    for length, _ in reversed(ranks):
        packs.sort()
        packs = (
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 32
            else [*packs, length]
        )
    num_sequences = assert_contiguous(
        [(step.first_sequence + i, step.offset, step.length) for step, i in steps], 32
    )
    assert num_sequences == len(packs)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    assert len(plan_packs(histogram, 2048)) < 100_000


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_contain_every_input_token_exactly_once(spark, vocabulary):
    path = str(Path(default_tokenizer_file()).with_name(vocabulary))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, make_text("long", 30_000)),
    ]
    rows += [(doc_id, make_text(doc_id, doc_id % 50)) for doc_id in range(100, 300)] + [
        (7, "the same row")
    ] * 100
    packed_df = pack_pieces(
        tokenize(with_conflicting_columns(table(spark, rows)), path, 1, 64), 64
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 9).collect()
    }
    packed_df.unpersist()

    num_sequences = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 64 * num_sequences
    tokenizer = load_reference_tokenizer(path)
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    unpacked_ids = [
        decode_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        for piece in pieces
    ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, ids)
        for piece, ids in zip(pieces, unpacked_ids, strict=True)
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40)),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_reduce_padding_places_each_token_once_within_padding_limit(
    histogram, max_padding
):
    plan = reduce_padding(plan_packs(histogram, 32), 32, max_padding)
    steps = [(step, i) for step in plan for i in range(step.count)]
    placed_tokens = [
        (s.length, s.first_rank + i, s.skipped + pos)
        for s, i in steps
        for pos in range(s.taken)
    ]
    tokens = [
        (size, rank, pos)
        for size, count in histogram.items()
        for rank in range(count)
        for pos in range(size)
    ]
    assert sorted(placed_tokens) == sorted(tokens) and all(step.taken for step in plan)
    capacity = 32 * assert_contiguous(
        [(step.first_sequence + i, step.offset, step.taken) for step, i in steps], 32
    )
    assert capacity - len(tokens) <= max(31, max_padding * capacity + 1e-9)


@pytest.mark.parametrize("lengths", [[1025], range(700, 760), range(1025, 2049)])
def test_plan_size_with_splits_is_bounded_for_large_corpus(lengths):
    histogram = {length: 10**12 // (length + 50) for length in lengths}
    assert len(reduce_padding(plan_packs(histogram, 2048), 2048, 0.01)) < 100_000


def test_splits_pieces_just_over_half_length_with_their_tokens_despite_duplicate_doc_ids(
    spark,
):
    rows = [
        (i % 7 or None, 0, 9, np.arange(9 * i, 9 * i + 9, dtype="<u4").tobytes())
        for i in range(200)
    ]
    pieces_df = table(spark, rows, f"{PIECES_SCHEMA}, ids binary").repartition(5)
    parts = pack_pieces(pieces_df, 16, derived={"checksum": F.crc32("ids")}).collect()
    assert (
        assert_contiguous(
            [(part.sequence_id, part.offset, part.length) for part in parts], 16
        )
        == 113
    )
    assert sorted(
        token for part in parts for token in decode_token_ids(part.ids)
    ) == list(range(1800))
    for part in parts:
        assert [token % 9 for token in decode_token_ids(part.ids)] == list(
            range(part.start, part.start + part.length)
        )
        assert part.checksum == zlib.crc32(part.ids)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(size, 0, 0, size, bytes(4 * size)) for size in (3, 4, 8)]
    packed_df = table(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    padded = [
        decode_token_ids(ids)
        for _, ids in rows_of(
            assemble_sequences(packed_df, 8, pad_id=9), "sequence_id", "ids"
        )
    ]
    assert padded == [[0, 0, 0, 9, 9, 9, 9, 9], [0] * 4, [0] * 8]


def test_skewed_lengths_pack_tightly_and_independently_of_partitioning(spark):
    rows = [(doc_id, 0, 4 if doc_id % 3 else doc_id % 16 + 1) for doc_id in range(3000)]
    pieces_df = with_conflicting_columns(table(spark, rows, PIECES_SCHEMA))
    columns = "doc_id", "sequence_id", "offset", "length", "rank"
    baseline, repartitioned = (
        rows_of(pack_pieces(df, 16), *columns)
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert baseline == repartitioned and {row[4] for row in baseline} == {"extra"}
    assert (
        assert_contiguous([row[1:4] for row in baseline], 16)
        < 1.02 * sum(row[3] for row in baseline) / 16
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="outside 1 to 16"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 16)


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize(table(spark, []), default_tokenizer_file(), 1, 64), 64
        ).collect()
        == []
    )
