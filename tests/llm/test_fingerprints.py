import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamekin.llm.fingerprints import (
    HALVINGS,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
    subset_masks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    has_python_stage,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import override_limits, rows_of

BAND = (math.log(4), math.log(50))
BASE_WORDS = words("base", 150, 3000)
TEXTS = {
    doc_id: f"the {make_text(doc_id, 150, 3000)} rare{doc_id}" for doc_id in range(100)
} | {
    100: " ".join(BASE_WORDS),
    101: "THE "
    + ", ".join(reversed(BASE_WORDS + BASE_WORDS[:9])).upper()
    + " unheard-of!",
    102: " ".join(BASE_WORDS[:147] + words("slight", 3, 3000)),
    103: " ".join(BASE_WORDS[:100] + words("heavy", 50, 3000)),
}


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, TEXTS.items())


@pytest.fixture(scope="module")
def prints(documents):
    return dict(
        rows_of(
            fingerprint_texts(documents, build_lexicon(documents, BAND)),
            "doc_id",
            "fingerprint",
        )
    )


def test_signatures_match_iff_term_subsets_match(spark, prints):
    terms_by_doc = {
        doc_id: set(re.findall(r"\w+", text.lower())) for doc_id, text in TEXTS.items()
    }
    doc_frequencies = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    lexicon = [
        (term,)
        for term, count in doc_frequencies.items()
        if BAND[0] <= math.log(len(TEXTS) / count) <= BAND[1]
    ]
    hashes = dict(
        rows_of(
            table(spark, lexicon, "term string").withColumn("hash", F.xxhash64("term"))
        )
    )
    for index, mask in enumerate([0, *subset_masks(HALVINGS)]):
        sampled_terms = frozenset(
            term for term, term_hash in hashes.items() if not term_hash & mask
        )
        subsets = {
            doc_id: sampled_terms & doc_terms
            for doc_id, doc_terms in terms_by_doc.items()
        }
        pairs = {
            (subsets[doc_id], prints[doc_id].split(".")[index]) for doc_id in TEXTS
        }
        assert (
            len(pairs)
            == len({subset for subset, _ in pairs})
            == len({signature for _, signature in pairs})
        )
        assert all(bool(subset) == bool(signature) for subset, signature in pairs)


def test_similarity_decreases_with_edit_size(spark, prints):
    rows = [(doc_id, prints[100], prints[doc_id]) for doc_id in (101, 102, 103, 0)]
    pairs = table(spark, rows, "key long, a string, b string")
    similarities = dict(rows_of(pairs.select("key", fingerprint_similarity("a", "b"))))
    assert (
        1
        == similarities[101]
        > similarities[102]
        > similarities[103]
        > similarities[0]
        == 0
    )


def test_non_broadcast_lexicon_gives_same_fingerprints(spark, documents, prints):
    with override_limits(spark, broadcast_bytes=0, join_task_rows=40):
        result = fingerprint_texts(documents, build_lexicon(documents, BAND))
        assert dict(
            rows_of(result, "doc_id", "fingerprint")
        ) == prints and not has_python_stage(result)


def test_handles_edge_case_rows(spark, documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "y z"),
        (9, "Z, y, z!"),
        (50, make_text("long", 200_000, 3000)),
    ]
    texts = with_conflicting_columns(table(spark, rows))
    result = fingerprint_texts(texts, build_lexicon(documents, BAND), carry=["term"])
    result_rows = result.withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    ).collect()
    by_id = {row.doc_id: row.fingerprint for row in result_rows}
    assert len(result_rows) == len(rows) - 1 and {
        (row.term, row.own) for row in result_rows
    } == {("extra", 1)}
    assert (
        by_id[0] == by_id[1] == by_id[2]
        and by_id[None] == by_id[9]
        and len(set(by_id.values())) == len(by_id) - 3
    )


def test_long_texts_remain_similar_when_one_third_is_replaced(spark):
    tokens_by_doc = {doc_id: words(doc_id, 9000, 60_000) for doc_id in range(40)}
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_doc.items()]
    rows += [
        (
            100 + doc_id,
            " ".join(tokens[:6000] + tokens_by_doc[(doc_id + 1) % 40][:3000]),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    documents = table(spark, rows)
    fingerprints = fingerprint_texts(documents, build_lexicon(documents, BAND))
    pairs = fingerprints.groupBy(F.col("doc_id") % 100).agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    assert pairs.filter(fingerprint_similarity("a", "b") > 0).count() >= 36


def test_handles_empty_input(spark):
    assert (
        fingerprint_texts(table(spark, []), build_lexicon(table(spark, []))).collect()
        == []
    )
