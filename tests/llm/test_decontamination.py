import random
import re

import pytest

from gamekin.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = split(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[ngram]
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def assert_matches_reference(spark, rows, items, window=10, **options):
    documents = with_conflicting_columns(table(spark, rows))
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    result = find_contamination(documents, benchmark, window=window, **options)
    assert result.columns == documents.columns
    assert rows_of(result, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        reference_contamination(rows, items, window)
    )


@pytest.mark.parametrize("states", [1 << 20, 200])
def test_overlapping_ngrams_match_reference(spark, states):
    rng = random.Random(7)

    def random_text(length: int) -> str:
        tokens = ["a", "A", "ab", "b", "é", "É", "1"]
        separators = [" ", ", ", "\n", "_", "-"]
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(length)
        )

    items = [(item_id, random_text(rng.randrange(2, 12))) for item_id in range(20)]
    assert_matches_reference(
        spark,
        [(doc_id, random_text(doc_id)) for doc_id in range(120)],
        items,
        window=4,
        automaton_states=states,
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    item = 7, "What's the café's name?", "Zum Löwen"
    benchmark = table(spark, [item], "item_id long, question string, answer string")
    text = (
        "😀 ... WHAT'S   the\ncafé's NAME?! Quite so: (zum  Löwen), not zum Löwenbräu."
    )
    (row,) = find_contamination(
        table(spark, [(1, text)]), benchmark, item_texts=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHAT'S   the\ncafé's NAME",
        "zum  Löwen",
    ]
    assert (row.n_hit, row.item_ids) == (8, ["7"])


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents = table(spark, [(doc_id, "b a") for doc_id in range(30)])
    assert (
        find_contamination(documents, table(spark, [(1, "a b")], ITEMS_SCHEMA))
        .filter("n_hit > 0")
        .count()
        == 0
    )


@pytest.mark.parametrize("states", [1 << 20, 200])
def test_handles_edge_case_rows(spark, states):
    leaked_text = make_text("leak", 30)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, leaked_text),
        (10, leaked_text),
        (9, leaked_text),
        (None, "orphan words"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, leaked_text),
        (8, "Orphan words"),
        (8, "Orphan words"),
    ]
    assert_matches_reference(
        spark,
        [*rows, (9, f"{make_text('long', 350_000)} {leaked_text}")],
        items,
        automaton_states=states,
    )


def test_handles_empty_inputs(spark):
    assert_matches_reference(spark, [], [(1, "a b")])
    assert_matches_reference(spark, [(1, "a b")], [])


@pytest.mark.parametrize("states", [1 << 20, 12_000])
def test_shared_ngram_reports_all_items(spark, states):
    benchmark = table(
        spark,
        [(item_id, "choose the best answer") for item_id in range(600)],
        "item_id long, text string",
    )
    documents = table(spark, [(1, "Now choose the best answer.")])
    (row,) = find_contamination(documents, benchmark, automaton_states=states).collect()
    assert (row.n_hit, len(row.hit_spans), len(row.item_ids)) == (4, 1, 600)


def test_million_ngrams_need_one_scan_and_no_shuffle(spark, capsys):
    items = [(item_id, make_text(item_id, 80, 5000)) for item_id in range(14_000)]
    rows = [
        (
            doc_id,
            f"{make_text(-doc_id, 50, 5000)} {items[doc_id * 97][1][: doc_id * 4]}",
        )
        for doc_id in range(1, 120)
    ]
    result = find_contamination(table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert rows_of(result, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        reference_contamination(rows, items, 10)
    )
