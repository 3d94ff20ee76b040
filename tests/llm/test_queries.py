"""Test the queries on the sample tables against their reference SQL or known properties of the data."""

import math
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gamekin.llm import queries
from gamekin.llm.sentence_pieces import default_model_file
from gamekin.llm.sql import get_statement
from gamekin.llm.tokens import default_tokenizer_file
from tests.llm.test_centroids import COLUMNS, reference_kmeans
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def database(sample):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passages",
        "benchmark_overlap",
        "near_duplicate_groups",
        "archived_pages",
    ],
)
def test_query_matches_reference_sql(spark, sample, database, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample).toArrow(),
        database.sql(get_statement(name)).to_arrow_table(),
    )


def test_predicts_language_of_held_out_documents(spark, sample, database):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    result = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_flags_exactly_the_documents_with_license_notices(spark, sample, texts):
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("Licensed under|License|All rights reserved", text)
    }
    assert (
        {
            row.doc_id
            for row in queries.license_notices(spark, sample).collect()
            if row.license
        }
        == expected
        != set()
    )


def test_replaces_pii_and_preserves_other_text(spark, sample, texts):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\d{16}|[0-9a-f]{40}"
    )
    for row in queries.pseudonymized_documents(spark, sample).collect():
        mentions = pii_pattern.findall(texts[row.doc_id])
        assert row.n_entities == len(mentions) and not any(
            mention in row.text for mention in mentions
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])


def test_packed_pieces_match_document_tokens_with_low_padding(spark, sample, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    num_tokens = sum(row.length for row in pieces)
    assert num_tokens == sum(map(len, ids.values())) and num_tokens > 0.99 * 2048 * len(
        {row.sequence_id for row in pieces}
    )


def test_round_trip_matches_sentencepiece(spark, sample, texts):
    processor = SentencePieceProcessor(model_file=default_model_file())

    def build_expected_row(doc_id: int) -> tuple:
        ids = processor.encode(texts[doc_id], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), processor.decode(ids))
        )
        return doc_id, len(ids), *digests

    assert rows_of(queries.sentence_piece_round_trip(spark, sample)) == list(
        map(build_expected_row, sorted(texts))
    )


def test_embedding_clusters_match_reference_kmeans(spark, sample, database):
    embeddings = database.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    assert rows_of(
        queries.embedding_clusters(spark, sample), *COLUMNS
    ) == reference_kmeans(rows, 8, 10, 3)


def test_embedding_clusters_match_reference_sql(spark, sample, database):
    actual = queries.embedding_clusters(spark, sample).select(*COLUMNS).toArrow()
    assert_same_rows(
        actual, database.sql(get_statement("embedding_clusters")).to_arrow_table()
    )
