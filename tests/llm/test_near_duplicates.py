import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gamekin import effort
from gamekin.llm.near_duplicates import (
    MinMaxHash,
    _filter_link_candidates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, rows_of


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def reference_duplicate_pairs(rows) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return {
        (a, b)
        for a, b, count in overlaps
        if count and 175 * count >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    }


def reference_near_duplicates(rows) -> list[tuple]:
    components = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in reference_duplicate_pairs(rows):
        low, high = sorted((components[a], components[b]))
        components = (
            {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
            if low < high
            else components
        )
    return sort_rows(
        (doc_id, len(shingles(text)), components[doc_id], components[doc_id] == doc_id)
        for doc_id, text in rows
    )


def make_near_threshold_texts() -> list[tuple[int, str]]:
    """Generate texts by successive small edits, so many pairs fall just above or below the similarity threshold."""
    rng = random.Random(2)
    texts = [words(seed, 70) for seed in range(6)]
    for i in range(200):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 5)):
            text[rng.randrange(len(text))] = f"edit{i}"
        texts.append(text[: len(text) - rng.randrange(3)])
    return list(
        zip(
            rng.sample(range(-1000, 1000), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash()
    pairs = [
        (" ".join(text[:84]), " ".join(text[20:]))
        for text in (words(seed, 104) for seed in range(400))
    ]
    left, right = (
        hasher.extremes(hasher.sets(pa.array(side)))
        for side in zip(*pairs, strict=True)
    )
    assert np.allclose((left == right).mean(axis=(0, 1)), 0.6, atol=0.01)
    assert (left == right).mean(axis=(1, 2)).var() < 1.15 * 0.6 * 0.4 / left[0].size


def test_pairs_at_threshold_share_lsh_bucket():
    hasher = MinMaxHash()
    pairs = [
        (" ".join(text[:39]), " ".join(text[5:]))
        for text in (words(seed, 44) for seed in range(10_000))
    ]
    assert {
        4 * len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs[:100]
    } == {3}
    left, right = (
        hasher.sketch(pa.array(side)).field("buckets").flatten()
        for side in zip(*pairs, strict=True)
    )
    assert np.equal(left, right).reshape(len(pairs), -1).any(axis=1).all()


def test_near_threshold_groups_match_brute_force(spark, any_scale):
    rows = make_near_threshold_texts()
    assert rows_of(
        group_near_duplicates(table(spark, rows))
    ) == reference_near_duplicates(rows)


def test_finds_duplicate_pair_when_bucket_pivot_is_dissimilar(spark):
    hasher = MinMaxHash(bands=1, band_permutations=1)
    prefix = make_text("shared", 100)
    suffix_specs = [("other", 40), ("same", 40), ("same", 39)]
    trials = (
        [f"{prefix} {make_text((trial, seed), size)}" for seed, size in suffix_specs]
        for trial in range(99)
    )
    texts = next(
        trial
        for trial in trials
        if len(set(hasher.sketch(pa.array(trial)).field("buckets").flatten())) == 1
    )
    assert rows_of(
        group_near_duplicates(table(spark, enumerate(texts)), hasher),
        "doc_id",
        "component_id",
    ) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def get_candidate_ids(spark, rows: list[tuple[int, int, str]]) -> set[int]:
    shingle_sets = (
        MinMaxHash().shingles(pa.array([text for *_, text in rows])).to_pylist()
    )
    feature_rows = [
        (*row[:2], features) for row, features in zip(rows, shingle_sets, strict=True)
    ]
    candidates_df = _filter_link_candidates(
        table(spark, feature_rows, "id long, component long, features array<long>"),
        MinMaxHash(),
    )
    return {row.id for row in candidates_df.collect()}


def test_prefix_filter_keeps_all_cross_component_pairs(spark):
    rows = make_near_threshold_texts()
    candidate_ids = get_candidate_ids(
        spark, [(doc_id, doc_id % 5, text) for doc_id, text in rows]
    )
    assert {
        doc_id
        for a, b in reference_duplicate_pairs(rows)
        if (a - b) % 5
        for doc_id in (a, b)
    } <= candidate_ids


def test_prefix_filter_drops_same_component_and_boilerplate_only_pairs(spark):
    boilerplate = make_text("boilerplate", 100)
    same_component_rows = [
        (doc_id, 0, f"{boilerplate} copy{doc_id}") for doc_id in range(200)
    ]
    shared_boilerplate_rows = [
        (doc_id, doc_id, f"{boilerplate} {make_text(doc_id, 35)}")
        for doc_id in range(200, 400)
    ]
    assert (
        get_candidate_ids(spark, same_component_rows + shared_boilerplate_rows) == set()
    )


def test_templated_texts_match_brute_force_with_bounded_shuffle(spark):
    rng = random.Random(3)
    template = words("form", 400)

    def fill_template() -> str:
        return " ".join(
            f"{word}_{rng.randrange(6)}" if pos % 20 == 9 else word
            for pos, word in enumerate(template)
        )

    rows = [(doc_id, fill_template()) for doc_id in range(300)]
    with effort.measured(spark) as metrics:
        actual = rows_of(group_near_duplicates(table(spark, rows)))
    assert actual == reference_near_duplicates(rows) and not all(
        is_canonical for *_, is_canonical in actual
    )
    assert 0 < metrics["moved"] <= 8 * len(rows)


def test_handles_edge_case_rows_transitive_chain_and_many_exact_duplicates(spark):
    chain_words = words("chain", 400)
    long_text = make_text("long", 350_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "X"),
        (21, "É"),
        (22, "é"),
        (None, "x"),
        (30, long_text),
        (31, f"{long_text} more"),
    ]
    rows += [
        (100 - step, " ".join(chain_words[10 * step :][:74])) for step in range(30)
    ]
    rows += [(doc_id, "the  same\tshort text") for doc_id in (200, *range(200, 350))]
    assert rows_of(
        group_near_duplicates(with_conflicting_columns(table(spark, rows)))
    ) == reference_near_duplicates(rows)


@pytest.mark.parametrize("rows", [[], [(1, "alone")], [(1, None)]])
def test_handles_input_without_duplicates(spark, rows):
    assert rows_of(
        group_near_duplicates(table(spark, rows))
    ) == reference_near_duplicates(rows)
