"""Tests for column expressions. Texts, response bodies and records are synthetic; many are deliberately malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamekin.functions import ratings, responses, text
from gamekin.sources.workspace import create_local_table
from tests.catalogs import make_response_body

STOP_WORDS = ["the", "don", "t"]
SUMMARY = '{"num_reviews":2,"total_positive":3,"total_negative":4}'


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression on each input value, preserving order."""

    def evaluate(expression, values, data_type="string") -> list:
        df = create_local_table(
            spark, enumerate(values), f"place int, value {data_type}"
        ).repartition(1)
        return [
            row[0]
            for row in df.orderBy("place").select(expression(F.col("value"))).collect()
        ]

    return evaluate


def test_tokenizes_descriptions(apply):
    cases = {
        "<b>Red</b>&amp;blue": "red blue",
        "&Auml;pfel": "auml pfel",
        "&#8211;&#x2f;&#X2F;": "x2f",
        "<script>track()</script>": "track",
        "<img\nsrc>": "img src",
        "<img\rsrc>a": "a",
        "The cat, the CAT_2²": "cat cat_2²",
        "ΟΔΟΣ İz": "οδος i z",
        None: "",
    }
    actual = apply(
        lambda html: text.remove_stop_words(
            text.tokenize_description(html), STOP_WORDS
        ),
        cases,
    )
    assert [" ".join(tokens) for tokens in actual] == list(cases.values())


def test_empty_stop_word_list_keeps_all_tokens(apply):
    actual = apply(
        lambda html: text.remove_stop_words(text.tokenize_description(html), []),
        ["The end"],
    )
    assert actual == [["the", "end"]]


def test_metadata_is_tokenized_before_lowercasing(apply):
    names = ["Don't Stop: Co-op 2", "İz <b>", None]
    cleaned = apply(
        lambda name: text.remove_stop_words(text.tokenize_metadata(name), STOP_WORDS),
        names,
    )
    assert list(map(" ".join, cleaned)) == [
        "stop co op 2",
        "i\N{COMBINING DOT ABOVE}z b",
        "",
    ]


def test_terms_require_at_least_two_code_points(apply):
    assert apply(text.terms, ["co op 2 𠀀 𠀀𠀀"]) == [["co", "op", "𠀀𠀀"]]


def test_list_items_are_deduplicated_and_untrimmed(apply):
    assert apply(text.list_pieces, ["a;;a; a;A", "", None]) == [
        ["a", " a", "A"],
        [],
        [],
    ]


def test_run_lengths_count_values_in_sorted_array(apply):
    arrays = [[], ["a"], ["a", "a"], ["a", "b", "b", "b", "c", "c"]]
    assert [
        dict(runs) for runs in apply(text.run_lengths, arrays, "array<string>")
    ] == list(map(Counter, arrays))


def test_percentages_round_half_to_even(apply):
    assert apply(ratings.as_percent, [1 / 64, 0.9, None], "double") == [
        1.562,
        90.0,
        None,
    ]


def reference_counts(body: str) -> tuple:
    """Extract the three review counts using strict JSON parsing in Python as the reference."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        summary = json.loads(
            body.removeprefix("\N{BYTE ORDER MARK}"), parse_constant=reject_constant
        )["query_summary"]
        values = [summary.get(name) for name in responses.COUNT_FIELDS]
    except (ValueError, LookupError, TypeError, AttributeError):
        return None, None, None
    return tuple(
        value if type(value) is int and -(2**63) <= value < 2**63 else None
        for value in values
    )


def assert_counts_match_reference(apply, bodies: list[str]) -> None:
    parsed = [
        tuple(counts or (None,) * 3)
        for counts in apply(responses.summary_counts, bodies)
    ]
    assert dict(zip(bodies, parsed, strict=True)) == {
        body: reference_counts(body) for body in bodies
    }


def test_edge_case_bodies_match_strict_json_parser(apply):
    body = '{"query_summary":' + SUMMARY + "}"
    numbers = [
        "-0",
        "-7",
        "3.0",
        "3e0",
        '"3"',
        '""',
        "true",
        "null",
        "[3]",
        "{}",
        "03",
        "+3",
        "NaN",
        2**63 - 1,
        2**63,
    ]
    summaries = ["5", "null", '""', "[]", "{}", '{"num_reviews":0}']
    assert_counts_match_reference(
        apply,
        [
            *(body.replace(":3", f":{number}") for number in numbers),
            *(
                body.replace(":3", f":{number}").replace(":2", ":0")
                for number in numbers
            ),
            *(
                body.replace(":3", f':3,"total_positive":{number}')
                for number in numbers
            ),
            *(
                body.replace(":3", f':{number},"total_positive":3')
                for number in numbers
            ),
            *(f'{body[:-1]},"query_summary":{summary}}}' for summary in summaries),
            *(f'{{"query_summary":{summary},{body[1:]}' for summary in summaries),
            *(
                body + suffix
                for suffix in (" \r\n", "x", "}", "]", ",", body, "," + body, "] x")
            ),
            *(body[:length] for length in range(len(body))),
            *("\N{BYTE ORDER MARK}" * bom_count + body for bom_count in (1, 2)),
            f"[{body}]",
            f'{{"inner":{body}}}',
            f'{{"recent":{SUMMARY},"query_summary":{{"num_reviews":9}}}}',
            json.dumps({"query_summary": SUMMARY}),
            body.replace('"', "'"),
            body.replace("query", "Query"),
            body.replace("query_", "query\\u005f"),
        ],
    )


def test_fuzzed_bodies_match_strict_json_parser(apply):
    rng = random.Random(3)
    bodies = []
    for _ in range(6000):
        chars = list(
            make_response_body(3, 4, rng.choice([0, 2]))[:-1]
            + ', "reviews": [{"text": "a\\"b"}]}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\.e0 \t']
            )
        bodies.append("".join(chars))
    assert_counts_match_reference(apply, bodies)
