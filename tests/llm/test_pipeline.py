import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gamekin.llm.tokens import default_tokenizer_file
from gamekin.sources.workspace import checkpoint_to_parquet
from tests.llm.corpora import table, with_conflicting_columns
from tests.llm.test_language import make_language_text
from tests.support import sort_rows, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = make_language_text("aa", -1, 15)
# Synthetic address, not real PII.
EMAIL_ADDRESS = "nobody@example.com"
TEXTS = {
    doc_id: make_language_text("aa" if doc_id % 2 else "bb", doc_id, 80)
    for doc_id in range(40)
} | {
    41: None,
    43: "",
    45: "123 !!!",
    47: "日本語の文章です",
    51: make_language_text("aa", 1, 80).upper(),
    53: make_language_text("aa", 3, 78),
    61: f"{make_language_text('aa', 61)} {QUESTION}",
    71: f"{make_language_text('aa', 71)} {EMAIL_ADDRESS}",
    73: make_language_text("aa", 73, 20_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = {doc_id: "aa" if doc_id % 2 else "bb" for doc_id in range(40)}
    rows = [
        (doc_id, text, labels.get(doc_id), "web", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [rows[5], (None, make_language_text("aa", 99), None, None, None)]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{path}/documents.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_each_stage_affects_expected_rows_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, apply), affected_ids in zip(
        corpus_pipeline.STAGES,
        ([41, 43, 45, 47], [5, 51, 53], [61], [71]),
        strict=False,
    ):
        previous_df, docs_df = docs_df, checkpoint_to_parquet(
            apply(spark, docs_df, folder)
        )
        assert docs_df.dtypes == previous_df.dtypes
        assert (
            sorted(row.doc_id for row in previous_df.exceptAll(docs_df).collect())
            == affected_ids
        )
    (changed_row,) = docs_df.exceptAll(previous_df).collect()
    assert EMAIL_ADDRESS not in changed_row.text and changed_row.n_chars == len(
        changed_row.text
    )


def test_packed_ids_decode_to_retained_texts(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert ids.keys() == {*range(40), 71, 73, None}
    assert all(
        tokenizer.decode(ids[doc_id][:-1]) == TEXTS[doc_id]
        for doc_id in (*range(40), 73)
    )


def test_language_filter_on_unlabelled_input_drops_only_texts_without_letters(
    spark, folder
):
    docs_df = table(
        spark,
        [
            (1, "abc", None, None, 3),
            (2, "123", None, None, 3),
            (3, None, None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, folder
        ).collect()
    ] == [1]


def test_downstream_stages_preserve_null_and_empty_texts(spark, folder):
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "web", 0),
        (None, None, None, None, None),
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    for _, apply in corpus_pipeline.STAGES[1:-1]:
        assert rows_of(apply(spark, docs_df, folder)) == sort_rows(rows)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert rows_of(pieces_df, "doc_id", "length") == [(None, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_handles_empty_input(spark, folder, apply):
    assert apply(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
