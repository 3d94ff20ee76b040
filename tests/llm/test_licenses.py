import random
import re
import textwrap
from collections import Counter
from importlib.resources import files
from itertools import pairwise

import pytest

from gamekin.llm.license_templates import (
    LICENSE_PASSAGES,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from gamekin.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_close, rows_of


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(re.findall(r"[^\W_]+", text.lower())))


def reference_notices(
    text: str, template_counts: list[tuple[str, Counter]], min_dice: float
) -> list[tuple[str, float]]:
    """Score each template on every window starting at one of its bigrams; return the best non-overlapping matches."""
    text_bigrams = bigrams(text)
    matches = []
    covered = set()
    selected = []
    for name, bigram_counts in template_counts:
        size, starts = bigram_counts.total(), [
            pos for pos, bigram in enumerate(text_bigrams) if bigram in bigram_counts
        ]
        overlaps = {
            pos: (Counter(text_bigrams[pos : pos + size]) & bigram_counts).total()
            for pos in starts
        }
        for pos, count in overlaps.items():
            dice = 2 * count / (size + min(size, len(text_bigrams)))
            if dice >= min_dice and count >= max(
                overlaps.get(pos - 1, 0), overlaps.get(pos + 1, 0)
            ):
                matches.append(
                    (
                        -count,
                        -dice,
                        name,
                        pos,
                        max(start for start in starts if start < pos + size) + 2,
                    )
                )
    for _, dice, name, first, stop in sorted(matches):
        if covered.isdisjoint(range(first, stop)):
            covered.update(range(first, stop))
            selected.append((first, name, -dice))
    return [notice[1:] for notice in sorted(selected)]


def test_detects_notices_embedded_in_text(spark):
    notices = {
        "Released under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU General Public Licence, Version 2": "GPL-2.0",
        "LICENSED!! UNDER!! CC!! BY-NC!! 4.0": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "This work is licensed under the Unheard License": None,
        "She renewed the license of the shop under the bridge": None,
    }
    texts = [
        f"é😀 {make_text(1, 30)}. {notice}. {make_text(2, 30)}\n{make_text(3, 9)}"
        for notice in notices
    ]
    result = sorted(scan_licenses(table(spark, enumerate(texts))).collect())
    assert [row.license for row in result] == list(notices.values())
    matched_texts = [
        row.text[notice.start : notice.end] for row in result for notice in row.notices
    ]
    assert matched_texts == [notice for notice, name in notices.items() if name]


def test_wrapped_license_in_block_comment_yields_one_notice(spark):
    def format_as_comment(passage: str) -> str:
        return textwrap.indent(
            textwrap.fill(passage.replace('"AS IS"', "“AS IS”"), 50), " * "
        )

    passages = [
        (name, passage)
        for name, variants in LICENSE_PASSAGES.items()
        for passage in variants
    ]
    rows = enumerate(
        f"/* (c) Nobody\n *\n{format_as_comment(text)}\n */\n{make_text(text, 300)}"
        for _, text in passages
    )
    result = sorted(scan_licenses(table(spark, rows)).collect())
    assert [(row.license, row.dice, len(row.notices)) for row in result] == [
        (name, 1, 1) for name, _ in passages
    ]


def test_detects_full_licenses_standalone_without_appendix_and_concatenated(spark):
    texts = {
        file.name[:-4]: file.read_text()
        for file in files("gamekin.llm").joinpath("license_texts").iterdir()
    }
    cases = [([name], text) for name, text in texts.items()]
    cases += [
        ([name], f"{make_text(name, 900)} {text.split('END OF TERMS')[0]}")
        for name, text in texts.items()
    ]
    cases += [
        (
            ["LGPL-3.0", "GPL-3.0", "LGPL-3.0"],
            texts["LGPL-3.0"] + texts["GPL-3.0"] + texts["LGPL-3.0"],
        )
    ]
    result = sorted(
        scan_licenses(table(spark, enumerate(text for _, text in cases))).collect()
    )
    assert [
        [n.license for n in row.notices if n.license != ALL_RIGHTS_RESERVED]
        for row in result
    ] == [names for names, _ in cases]
    assert all(
        row.license in names and row.dice > 0.9
        for row, (names, _) in zip(result, cases, strict=True)
    )


def test_detects_notice_within_sentence(spark):
    notices = {
        "Copyright 2020 Acme Inc, all rights reserved.": ALL_RIGHTS_RESERVED,
        "This file is licensed under the MIT license, see LICENSE for details.": "MIT",
        "It is distributed under the GNU General Public License, version 3, as is the rest": "GPL-3.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
    }
    assert rows_of(
        scan_licenses(table(spark, enumerate(notices))), "text", "license"
    ) == sorted(notices.items())


@pytest.mark.parametrize("min_dice", [0.5, 0.85])
def test_pruning_keeps_all_matches_in_texts_with_corrupted_passages(spark, min_dice):
    rng = random.Random(5)
    short_templates = [entry for entry in standard_templates() if len(entry[1]) < 700]
    templates = short_templates[:20] + rng.sample(short_templates, 60)

    def make_corrupted_passage(doc_id: int) -> str:
        retained_words = [
            word
            for word in rng.choice(templates)[1].split()
            if rng.random() > doc_id % 4 * 0.05
        ]
        return " ".join([*retained_words, make_text(doc_id, rng.randrange(3))])

    rows = [
        (
            doc_id,
            " ".join(make_corrupted_passage(doc_id) for _ in range(1 + doc_id % 3)),
        )
        for doc_id in range(150)
    ]
    template_counts = [
        (name, Counter(bigrams(template_text))) for name, template_text in templates
    ]
    expected = [
        (doc_id, pos, *notice)
        for doc_id, text in rows
        for pos, notice in enumerate(reference_notices(text, template_counts, min_dice))
    ]
    notices_df = scan_licenses(table(spark, rows), templates, min_dice).selectExpr(
        "doc_id", "posexplode(notices)"
    )
    assert_close(
        rows_of(notices_df, "doc_id", "pos", "col.license", "col.dice"), expected
    )


def test_handles_edge_case_rows_and_tied_templates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "use it freely"),
        (None, "use it freely"),
    ]
    rows.append((9, f"{make_text('long', 400_000)}\nUse it freely"))
    templates = [
        ("Zed", "Use it freely."),
        ("Abe", "use it freely"),
        ("Blank", ""),
        ("Word", "x"),
    ]
    actual = rows_of(
        scan_licenses(with_conflicting_columns(table(spark, rows)), templates),
        "doc_id",
        "license",
        "rank",
    )
    assert [name for _, name, _ in actual] == [
        "Abe",
        "Abe",
        *[None] * len(EDGE_CASE_TEXTS),
        "Abe",
    ]
    assert {extra for _, _, extra in actual} == {"extra"}


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    assert rows_of(
        scan_licenses(table(spark, [(1, "All rights reserved.")]), []), "license"
    ) == [(None,)]
