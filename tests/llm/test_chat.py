"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import random

import pytest

from gamekin.llm.chat import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    loss_text,
    parse_conversation,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_python_stage,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip(df, template=INSTRUCT, **options):
    formatted = format_conversations(df, template, **options)
    derived_columns = {
        "turns": parse_conversation("formatted", template),
        "loss": loss_text("formatted", "loss_spans", template),
    }
    assert not has_python_stage(formatted.withColumns(derived_columns))
    result = formatted.withColumns(derived_columns).collect()
    assert all(row.round_trips for row in result)
    return result


def test_only_conflicting_texts_are_escaped(spark):
    turns = [
        ("system", "a < b [c] \\n"),
        ("user", "</s>[INST] ok"),
        ("assistant", "é <\\/s> </s>"),
        ("a tool", "x"),
    ]
    (row,) = round_trip(
        table(
            spark, [(1, index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA
        )
    )
    assert row.formatted == (
        "<s>[SYS]a < b [c] \\n[/SYS][INST]<\\/s>[\\INST] ok[/INST][REPLY]é <\\\\/s> <\\/s></s>[ROLE]a+tool\nx[/ROLE]"
    )
    ((start, length),) = row.loss_spans
    assert (
        row.formatted.encode()[start : start + length].decode() == "é <\\\\/s> <\\/s>"
    )
    assert (row.turns, row.loss) == (turns, turns[2][1])


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_control_token_fragments_in_texts_and_roles_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        part
        for token in template.controls
        for part in (token, token[0], token[1:], token[:-1])
    ]
    fragments += ["\\", "\\", "\\\\", "\n", "$1", "%", "+", "😀", " "]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(conv_id % 6 + 1)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    result = round_trip(table(spark, rows, TURNS_SCHEMA), template)
    assert {row.conv_id: row.turns for row in result} == conversations
    assert all(
        row.loss == "".join(text for role, text in row.turns if role == "assistant")
        for row in result
    )


def test_handles_edge_case_rows(spark):
    long_text = "</s> word " * 100_000
    rows = [
        (1, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(3, 0, "user", long_text)]
    rows += [
        (None, None, "user", "last"),
        (None, 0, None, "first"),
        *((None, 1, "user", text) for text in "baa"),
    ]
    turns_by_id = {
        row.conv_id: row.turns
        for row in round_trip(
            with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
        )
    }
    assert turns_by_id == {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        3: [("user", long_text)],
        None: [
            ("", "first"),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
    }


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, index, "user", str(index)) for index in range(1000)]
    parts = sorted(round_trip(table(spark, rows, TURNS_SCHEMA), turns_per_part=100))
    assert len(parts) == 10 and [text for part in parts for _, text in part.turns] == [
        row[3] for row in rows
    ]


def test_malformed_text_parses_to_null(spark):
    malformed = [
        None,
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[ROLE]a[/ROLE]",
    ]
    texts = table(spark, enumerate([*malformed, "<s>"]))
    assert [
        turns
        for _, turns in rows_of(texts.select("doc_id", parse_conversation("text")))
    ] == [None] * len(malformed) + [[]]


@pytest.mark.parametrize(
    "markers", [("<a", "<ab"), ("<a>", "[<]"), ("<a>", "x"), ("<a>", "<\\a>")]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {}, markers)


def test_handles_empty_input(spark):
    assert round_trip(table(spark, [], TURNS_SCHEMA)) == []
