"""Test that chunk-table encoding and surface-form decoding match SentencePiece run on full texts."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gamekin.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    _ChunkTable,
    _LazyModel,
    decode,
    default_model_file,
    encode,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of

FRAGMENTS = [
    *" \n\t\r▁▂é日😀\x00�.",
    " ",
    "   ",
    " " * 19,
    "the",
    "ing",
    "</s>",
    "<unk>",
    "<0x41>",
    "12",
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_file())


@pytest.fixture(scope="module")
def model() -> _LazyModel:
    return _LazyModel(Path(default_model_file()).read_bytes())


def make_chunk_table(model: _LazyModel, chunks: list[bytes]) -> _ChunkTable:
    chunk_array = pa.array(chunks, pa.binary())
    return _ChunkTable(
        model,
        pa.table(
            {"chunk": chunk_array, "ids": model.segment(chunk_array).cast(pa.binary())}
        ),
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(8)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FRAGMENTS,
        *random_texts,
        make_text(1, 60_000, 30_000),
        "x" * 5000,
        "x" * 5000,
    ]
    return [
        *enumerate(texts),
        (3, "same id"),
        (3, "same id"),
        (None, "no id"),
        (None, "no name"),
        (None, None),
    ]


def write_modified_model(folder: Path, extra_bytes: bytes) -> str:
    (folder / "changed.model").write_bytes(
        Path(default_model_file()).read_bytes() + extra_bytes
    )
    return str(folder / "changed.model")


@pytest.mark.parametrize("table_bytes", [32 << 20, 5000, 0])
def test_ids_match_sentencepiece_for_any_broadcast_size(spark, library, table_bytes):
    rows = make_edge_case_rows()
    encoded_df = encode(
        with_conflicting_columns(table(spark, rows)),
        default_model_file(),
        table_bytes=table_bytes,
    )
    actual = rows_of(decode(encoded_df, default_model_file()))
    expected_ids = [library.encode(text or "", add_eos=True) for _, text in rows]
    assert actual == sort_rows(
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_ids_assembled_from_frequent_and_rare_chunks_match_sentencepiece(model, texts):
    column = pa.array(["skipped", *texts])[1:]
    chunk_table = make_chunk_table(
        model, model.chunks(column)[0].unique().to_pylist()[::2]
    )
    rare_chunks = chunk_table.rare_chunks(column)
    rare_ids = pa.ListArray.from_arrays(
        rare_chunks.offsets, model.segment(rare_chunks.flatten())
    )
    assert chunk_table.assemble(
        chunk_table.row_numbers(column), rare_ids
    ).to_pylist() == model.library.encode(texts)


def test_lookup_distinguishes_similar_frequent_and_rare_chunks(model):
    urls = [f"https://example.org/{i}/index.html" for i in range(20_000)]
    chunk_table = make_chunk_table(model, [f" {url}".encode() for url in urls[::2]])
    (rare_chunks,) = chunk_table.rare_chunks(pa.array([" ".join(urls)])).to_pylist()
    assert rare_chunks == [f" {url}".encode() for url in urls[1::2]]


def test_round_trips_very_long_text(spark):
    text = make_text(2, 900_000)
    encoded_df = encode(
        table(spark, [(1, text)]), default_model_file(), add_start=True, add_end=False
    )
    (row,) = (
        decode(encoded_df, default_model_file())
        .selectExpr("ids[0] AS first", "text")
        .collect()
    )
    assert row.first == 1 and row.text == text


def test_respects_model_normalizer_settings(spark, tmp_path):
    trimming_model_path = write_modified_model(tmp_path, b"\x1a\x02\x20\x01")
    processor = SentencePieceProcessor(model_file=trimming_model_path)
    rows = make_edge_case_rows()
    assert processor.encode("  a   b ") == processor.encode("a b")
    expected_ids = [processor.encode(text or "", add_eos=True) for _, text in rows]
    expected = sort_rows(
        (doc_id, ids, processor.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    )
    assert (
        rows_of(
            decode(encode(table(spark, rows), trimming_model_path), trimming_model_path)
        )
        == expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(9)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        229,
        153,
        132,
        259,
        library.piece_to_id(WORD_BOUNDARY_MARKER),
        264,
    ]
    rows = [
        rng.choices(edge_case_ids + rng.sample(range(32_000), 4), k=rng.randint(1, 7))
        for _ in range(3000)
    ]
    encoded_df = with_conflicting_columns(
        table(spark, enumerate([*rows, [], None]), "doc_id long, ids array<int>")
    )
    actual = rows_of(decode(encoded_df, default_model_file()), "doc_id", "text")
    assert actual == list(enumerate([*library.decode(rows), "", ""]))


def test_rejects_out_of_range_token_id(spark):
    with pytest.raises(Exception, match="Ids must lie between"):
        decode(
            table(spark, [([5, 32_000],)], "ids array<int>"), default_model_file()
        ).collect()


def test_handles_empty_input(spark):
    assert (
        rows_of(
            decode(encode(table(spark, []), default_model_file()), default_model_file())
        )
        == []
    )


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    piece_text = f"of{WORD_BOUNDARY_MARKER}the".encode()
    piece = (
        b"\x0a"
        + bytes([len(piece_text)])
        + piece_text
        + b"\x15"
        + struct.pack("<f", -1)
    )
    with pytest.raises(ValueError, match="span words"):
        encode(
            table(spark, []),
            write_modified_model(tmp_path, b"\x0a" + bytes([len(piece)]) + piece),
        )
