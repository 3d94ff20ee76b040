"""All people, addresses, numbers and credentials in these tests are synthetic."""

import random
import re
import unicodedata
from hashlib import sha256
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from gamekin.llm.people import GIVEN_NAMES
from gamekin.llm.surrogates import (
    _generate_candidate,
    assign_surrogates,
    replace_entities,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    has_python_stage,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, override_limits, rows_of

MENTIONS = {
    "nobody.34@mail7.example.com": "email",
    "Ñandú+x@Example.ORG": "email",
    "+1 (017) 555-0113": "phone",
    "212-555-0142": "phone",
    "212 555 0142": "phone",
    "020 7946 0958": "phone",
    "01 99 00 12 34": "phone",
    "+49 30 5550 1234": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "000-12-3456": "ssn",
    "DE00 1234 5678 9012 3456 78": "iban",
    "04dbebab91ab85687d33eeaaf9ac699e1188f962": "secret",
    "ghp_madeUpForThisTest0123456789": "secret",
}
TEXT_WITH_NAMES = "Sarah Quill met John Quill, Dr. Blorp and Иван Петров. Later, Quill and Blorp thanked Ольга Петрова and Sarah."
TEXT_WITHOUT_PII = "Version 2.0.1 of 2024-01-15 costs 1,250.00 at 10:30:45; pi is 3.1415926535897932. The Grand Hotel @ noon."


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def run_replace_entities(spark, texts, key="test key") -> list[str]:
    return [
        text
        for _, text in rows_of(
            replace_entities(table(spark, enumerate(texts)), key), "doc_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def surrogates(spark) -> dict[str, str]:
    result_df = replace_entities(
        table(
            spark, [(doc_id, f'é "{text}", ok') for doc_id, text in enumerate(MENTIONS)]
        ),
        "test key",
    )
    rows = sorted(result_df.collect())
    assert [row.entity_kinds for row in rows] == [
        [kind] for kind in MENTIONS.values()
    ] and not has_python_stage(result_df)
    return {
        mention: re.fullmatch('é "(.*)", ok', row.text)[1]
        for mention, row in zip(MENTIONS, rows, strict=True)
    }


def test_surrogates_differ_and_preserve_format(surrogates):
    assert all(
        mention != surrogate and shape(mention) == shape(surrogate)
        for mention, surrogate in surrogates.items()
    )
    assert surrogates["+49 30 5550 1234"].startswith("+49") and surrogates[
        "Ñandú+x@Example.ORG"
    ].endswith(".ORG")
    assert surrogates["ghp_madeUpForThisTest0123456789"].startswith("ghp_")


def test_surrogates_are_valid_for_entity_kind(surrogates):
    assert [
        ip_address(surrogates[mention]).version
        for mention in ("192.0.2.17", "2001:db8::8a2e:370:7334")
    ] == [4, 6]
    assert (
        len(bytes.fromhex(surrogates["04dbebab91ab85687d33eeaaf9ac699e1188f962"])) == 20
    )
    card = [int(digit) for digit in surrogates["4111 1111 1111 1111"].replace(" ", "")]
    assert (
        card[0] == 4
        and (sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2]))
        % 10
        == 0
    )
    iban = surrogates["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    (text,) = run_replace_entities(spark, [TEXT_WITH_NAMES])
    pattern = r"(\w+) (\w+) met (\w+) \2, Dr\. (\w+) and (\w+) (\w+)\. Later, \2 and \4 thanked (\w+) (\w+) and \1\."
    names = re.fullmatch(pattern, text).groups()
    name_groups = {
        0: ("Latin", "female"),
        2: ("Latin", "male"),
        4: ("Cyrillic", "male"),
        6: ("Cyrillic", "female"),
    }
    assert all(
        names[index] in GIVEN_NAMES[group].split()
        for index, group in name_groups.items()
    )
    assert re.fullmatch("[А-Я][а-я]{3}ов", names[5]) and re.fullmatch(
        "[А-Я][а-я]{3}ова", names[7]
    )
    assert all(
        new != old
        for new, old in zip(
            names, re.fullmatch(pattern, TEXT_WITH_NAMES).groups(), strict=True
        )
    )


def test_surrogates_are_consistent_across_case_format_and_documents(spark, surrogates):
    texts = [
        "4111-1111-1111-1111 or 4111111111111111",
        "NOBODY.34@MAIL7.EXAMPLE.COM!!",
        "password: hunter2hunter2",
    ]
    with override_limits(spark, broadcast_bytes=0, join_task_rows=40):
        actual = run_replace_entities(spark, texts * 100)
    card = surrogates["4111 1111 1111 1111"]
    assert (
        actual == actual[:3] * 100
        and actual[0] == f"{card.replace(' ', '-')} or {card.replace(' ', '')}"
    )
    assert actual[1] == surrogates["nobody.34@mail7.example.com"].upper() + "!!"
    assert actual[2].startswith("password: ") and "hunter2" not in actual[2]


def test_different_key_produces_different_surrogates(spark, surrogates):
    assert run_replace_entities(spark, ["192.0.2.17"], "another key") != [
        surrogates["192.0.2.17"]
    ]


def test_detects_unlisted_names_by_context_and_shape_and_preserves_other_text(spark):
    annotated = [
        "We met [Aisha] [Khan] and [Wei] [Zhang]. Ask [Wei].",
        "FOR [JOHN] [SMITH] ONLY",
        "See the list.\n[Smith], [John]\n[Blorp], [Maria] (1999)",
        "Then [John] F. [Kennedy] and J. K. [Zorble] left with [Tivo] Q. [Marn].",
        "Dr. [محمد] [علي] and Prof. [王伟] agreed.",
        "My name is [Ngozi] [Adeyemi]. [Oyelaran] [Folu] said so to [Hans] von [Quitt].",
        "[Sarah] [May] came. May is warm, says Mrs. [May].",
        "Vitamin C. Then Plan B. The Smith chart of New York shows 100 212 555 0142 77. Later, John left Paris.",
    ]
    texts = [re.sub(r"[][]", "", text) for text in annotated]
    for text, replaced_text in zip(
        annotated, run_replace_entities(spark, texts), strict=True
    ):
        segments = re.split(r"[][]", text)
        names = re.fullmatch(
            r"(\w+)".join(map(re.escape, segments[::2])), replaced_text
        ).groups()
        assert (
            len(set(zip(segments[1::2], names, strict=True)))
            == len(set(names))
            == len(set(segments[1::2]))
        )
        for original, surrogate in zip(segments[1::2], names, strict=True):
            assert original != surrogate and original.isupper() == surrogate.isupper()
            assert (
                unicodedata.name(original[0]).split()[0]
                == unicodedata.name(surrogate[0]).split()[0]
            )


def make_annotated_sentences() -> list[str]:
    """Generate sentences with PII marked in brackets, plus hard negatives that contain no PII."""
    rng = random.Random(7)
    given = "Maria John Priya Kevin Ngozi Tivo Aisha Wei".split()
    family = "Khan Smith Quill Marn Adeyemi Folu".split()
    templates = [
        "Please ask Dr. [{given}] [{family}] about it.",
        "It was signed by [{given}] [{family}] on Monday.",
        "Last week [{given}] [{family}] said that prices fell.",
        "We thank [{given}] T. [{family}] for the photos.",
        "The prize went to [{given}] [{family}] again.",
        "Write to [{given}.{number}@example.org] today.",
        "Ring [212-555-0{number}] after six.",
        "The request came from [192.0.2.{number}] twice.",
        "The form shows [000-12-3{number}] in its first box.",
        "Order 2024-01-{number} left New York on 15 March for the Grand Hotel.",
        "Version 2.1.{number} of Apache Spark costs 1,{number}.00 in South Africa.",
        "See Table B. The Pacific Ocean covers {number} 000 000 square miles.",
    ]
    sentences = (
        template.format(
            given=rng.choice(given),
            family=rng.choice(family),
            number=rng.randrange(100, 200),
        )
        for template in templates * 40
    )
    return [
        *sentences,
        *(
            f"Then {org} said that prices rose."
            for org in ("Acme Tools", "Northern Rail", "City Hall")
        ),
    ]


def test_precision_and_recall_on_annotated_words(spark, record_property):
    annotated = make_annotated_sentences()
    texts = [re.sub(r"[][]", "", text) for text in annotated]
    words = list(
        zip(
            *(
                " ".join(docs).split()
                for docs in (annotated, texts, run_replace_entities(spark, texts))
            ),
            strict=True,
        )
    )
    labeled = {
        index for index, (word, _, _) in enumerate(words) if word.startswith("[")
    }
    changed = {index for index, (_, old, new) in enumerate(words) if old != new}
    record_property(
        "words",
        {
            "planted": len(labeled),
            "changed": len(changed),
            "both": len(labeled & changed),
        },
    )
    assert len(labeled & changed) >= max(0.9 * len(labeled), 0.95 * len(changed))


def test_surrogates_match_title_gender_and_never_reuse_input_names(spark):
    female_names, male_names = (
        GIVEN_NAMES["Latin", gender].split() for gender in ("female", "male")
    )
    actual = run_replace_entities(
        spark,
        [
            "Mrs. Gertrude",
            "Mr. Tobias",
            *(f"{name} Quill" for name in female_names[:45]),
        ],
    )
    mrs_name, mr_name, *others = (
        actual[0].split()[1],
        actual[1].split()[1],
        *(text.split()[0] for text in actual[2:]),
    )
    assert (
        mr_name in male_names
        and len({mrs_name, *others} - set(female_names[:45])) == 46
    )
    assert all(
        name in female_names or name.endswith("na") for name in [mrs_name, *others]
    )


def test_exhausted_value_space_matches_sequential_assignment_and_flags_overflow(spark):
    entities = {f"ssn:{number}" for number in range(10)} | {
        f"ssn:{number}" for number in range(100, 400)
    }
    mentions_df = table(
        spark, [(entity, None) for entity in entities], "entity string, role string"
    )
    assigned = {}
    secret = sha256(b"test key").hexdigest()
    attempt = 0
    while len(assigned) < len(entities):
        for entity, candidate in rows_of(
            mentions_df.select(
                "entity",
                _generate_candidate(F.col("entity"), F.col("role"), secret, attempt),
            )
        ):
            if (
                entity not in assigned
                and candidate not in entities
                and candidate not in assigned.values()
            ):
                assigned[entity] = candidate
        attempt += 1
    expected = [
        (entity, surrogate, len(surrogate) > len(entity))
        for entity, surrogate in sorted(assigned.items())
    ]
    assert rows_of(assign_surrogates(mentions_df, "test key")) == expected
    assert 10 <= sum(overlong for *_, overlong in expected) < 30


def test_preserves_edge_case_rows_and_text_without_pii(spark, surrogates):
    long_text = make_text("long", 100_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TEXT_WITHOUT_PII]),
        *((doc_id, "192.0.2.17") for doc_id in (None, 20, 20)),
        (20, "other"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, (21, f"{long_text} 192.0.2.17")])
    )
    result_df = replace_entities(documents_df, "test key")
    address = surrogates["192.0.2.17"]
    expected = [
        (doc_id, text and text.replace("192.0.2.17", address))
        for doc_id, text, *_ in documents_df.collect()
    ]
    assert (
        rows_of(result_df, "doc_id", "text") == sort_rows(expected)
        and result_df.columns == documents_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert run_replace_entities(spark, []) == []
