"""Test that spelling groups match an all-pairs comparison regardless of how the tries are partitioned."""

import random
from collections import Counter

import pytest

from gamekin.llm.spelling import group_spellings, word_occurrences
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import override_limits, rows_of


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(
    counts: dict[str, int], neighbors: dict[str, list[str]] | None = None
) -> list[tuple]:
    neighbors = neighbors or {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def run_group_spellings(
    spark, counts: dict[str | None, int], **options: int
) -> list[tuple]:
    occurrences_df = with_conflicting_columns(
        table(spark, zip(Counter(counts).elements()), "word string")
    )
    return rows_of(group_spellings(occurrences_df, **options))


@pytest.mark.parametrize(
    ("slice_letters", "broadcast_bytes"), [(1 << 20, 1 << 20), (25, 0)]
)
def test_groups_match_brute_force(spark, slice_letters, broadcast_bytes):
    rng = random.Random(4)
    words = (
        "".join(rng.choices("aab\xe9￮😀", k=rng.randint(1, 7))) for _ in range(900)
    )
    counts = {word: rng.choice([1, 1, 2, 3, 4, 8, 16, 40]) for word in words}
    with override_limits(spark, broadcast_bytes=broadcast_bytes, join_task_rows=20):
        assert run_group_spellings(
            spark, counts, min_length=1, min_count=1, slice_letters=slice_letters
        ) == reference_spelling_groups(counts)


def test_handles_ties_repeated_letters_chains_and_thresholds(spark):
    chain_counts = {
        "house" + "s" * suffix_length: 3 << 6 - suffix_length
        for suffix_length in range(7)
    }
    tied_counts = {"table": 6, "cable": 6, "fable": 3, "sable": 4}
    actual = {
        row[0]: row[1:]
        for row in run_group_spellings(
            spark, chain_counts | tied_counts | {"gable": 2, "able": 99, "": 9, None: 9}
        )
    }
    assert actual.keys() == chain_counts.keys() | tied_counts.keys()
    assert actual["housessssss"] == ("housesssss", "house", 3, 1, 6)
    assert actual["housess"] == ("houses", "house", 48, 2, 96)
    assert actual["fable"] == ("cable", "cable", 3, 3, 6)
    assert actual["sable"] == (None, "sable", 4, 3, None)


def test_processes_very_long_words_in_linear_time(spark):
    word = "a" * 100_000
    counts = {word: 6, word + "a": 3, word[:500] + "b" + word[501:]: 3, "bb" + word: 3}
    actual = [
        (len(parent or ""), n, num_neighbors)
        for _, parent, _, n, num_neighbors, _ in run_group_spellings(
            spark, counts, slice_letters=9999
        )
    ]
    assert actual == [(0, 6, 2), (100_000, 3, 1), (100_000, 3, 1), (0, 3, 0)]


def test_word_occurrences_lowercases_only_ascii_and_handles_edge_cases(spark):
    docs_df = table(
        spark,
        [(1, "ÉCOLE Über-x2Y"), (1, "AB"), *((None, text) for text in EDGE_CASE_TEXTS)],
    )
    actual = Counter(
        word
        for _, word in word_occurrences(with_conflicting_columns(docs_df)).collect()
    )
    assert actual == Counter("École Über x y ab x naïve café end a b c".split())


def test_handles_empty_input(spark):
    assert run_group_spellings(spark, {}) == []


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="at least twice"):
        run_group_spellings(spark, {}, dominance=1)
