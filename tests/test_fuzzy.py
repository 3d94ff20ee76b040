"""Check fuzzy joins against a brute-force reference, using synthetic titles with deliberate typos."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamekin import effort
from gamekin.kernels import subsequence
from gamekin.kernels.subsequence import matches_in_tile
from gamekin.operators import envelopes, fuzzy
from gamekin.operators.search import CALIBRATION_QUERIES, weighted_sample
from gamekin.sources.workspace import create_local_table, stage
from tests.brute_force import fuzzy_score
from tests.support import override_limits, rows_of, shuffled


def make_misspelt_titles(seed: int, count: int) -> dict[int, str | None]:
    """Generate variants of a few titles, with lengths on both sides of every routing and scoring threshold."""
    base_rng = random.Random(0)
    base_titles = [
        "".join(base_rng.choices("abcdef é🎲", k=length))
        for length in (1, 4, 9, 10, 17, 30, 58, 64, 70, 105)
    ]
    rng = random.Random(seed)
    titles = [None, "", *[base_titles[4].upper()] * (count // 3)]
    while len(titles) < count:
        chars = list(rng.choice(base_titles))
        for _ in range(rng.randint(0, 1 + len(chars) // 5)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
        titles.append("".join(chars))
    return dict(enumerate(titles))


TYPED = make_misspelt_titles(1, 60)
NAMES = make_misspelt_titles(2, 150)


def run_tile_scoring(
    left_texts: list[str],
    right_texts: list[str],
    min_score: int = 1,
    best_only: bool = False,
) -> list[tuple]:
    matches = matches_in_tile(
        pa.table({"id": left_texts}),
        pa.table({"id": right_texts}),
        min_score,
        best_only,
    )
    return sorted(tuple(row.values()) for row in matches.to_pylist())


@pytest.fixture(scope="module")
def all_scores() -> list[tuple]:
    return [
        (a, b, fuzzy_score(TYPED[a], NAMES[b]))
        for a in TYPED
        for b in NAMES
        if TYPED[a] and NAMES[b]
    ]


@pytest.fixture
def typed(spark):
    return create_local_table(spark, TYPED.items(), "query long, title string")


@pytest.fixture
def names(spark):
    return create_local_table(spark, NAMES.items(), "game long, name string")


@pytest.mark.parametrize(
    ("ours", "theirs", "score"),
    [
        ("star racr", "star racer", 95),
        ("moon", "moon farm", 62),
        ("abcde", "abxye", 60),
        ("abcdefgh", "abcdexyz", 62),
        ("abcdefgh", "abcdefgx", 88),
        ("a" * 64, "a" * 64, 100),
        ("a" * 5000, "a" * 5000 + "b", 100),
    ],
)
def test_scores_match_known_values(ours, theirs, score):
    assert run_tile_scoring([ours], [theirs], min_score=score) == [
        (ours, theirs, score)
    ]


texts = st.lists(
    st.text("ab🎲", min_size=1, max_size=90) | st.text(min_size=1),
    min_size=1,
    max_size=6,
    unique=True,
)


@settings(max_examples=200, deadline=None, database=None)
@given(texts, texts, st.integers(1, 100))
def test_kernel_matches_brute_force(left_texts, right_texts, min_score):
    matches = [
        (a, b, score)
        for a in left_texts
        for b in right_texts
        if (score := fuzzy_score(a, b, lower=False)) >= min_score
    ]
    best_matches = [
        (a, b, score)
        for a, b, score in matches
        if score == max(s for text, _, s in matches if text == a)
    ]
    assert run_tile_scoring(left_texts, right_texts, min_score) == sorted(matches)
    assert run_tile_scoring(
        left_texts, right_texts, min_score, best_only=True
    ) == sorted(best_matches)


@pytest.mark.parametrize("min_score", [60, 88, 100])
def test_fuzzy_join(typed, names, all_scores, any_scale, min_score):
    matches_df = fuzzy.fuzzy_join(typed, "title", names, "name", min_score)
    assert rows_of(matches_df, "query", "game", "score") == [
        pair for pair in all_scores if pair[2] >= min_score
    ]


def test_best_match(typed, names, all_scores, any_scale):
    def get_expected_match(query_id: int) -> tuple:
        scores = {
            game_id: score
            for left_id, game_id, score in all_scores
            if left_id == query_id and score >= 60
        }
        tied_ids = [
            game_id
            for game_id, score in scores.items()
            if score == max(scores.values())
        ]
        return (
            query_id,
            min(tied_ids, default=None),
            max(scores.values(), default=None),
            len(tied_ids),
        )

    matches_df = fuzzy.best_match(
        typed, "title", fuzzy.prepare_match_candidates(names, "name")
    )
    assert rows_of(matches_df, "query", "match.game", "score", "ties") == list(
        map(get_expected_match, TYPED)
    )


def test_fuzzy_self_join(names, any_scale):
    pairs = combinations(filter(NAMES.get, NAMES), 2)
    scored_pairs = [
        (a, b, NAMES[a], NAMES[b], fuzzy_score(NAMES[a], NAMES[b])) for a, b in pairs
    ]
    assert rows_of(fuzzy.fuzzy_self_join(names, "game", "name", 90)) == [
        pair for pair in scored_pairs if pair[-1] >= 90
    ]


def make_unique_titles(count: int) -> list[str]:
    """Generate distinct titles of two to four synthetic words."""
    rng = random.Random(8)
    syllables = [
        first + vowel + last
        for first in "bdfghklmnprstvwz"
        for vowel in "aeiou"
        for last in ["", *"lnrs"]
    ]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]
    return sorted(
        {" ".join(rng.choices(words, k=rng.randint(2, 4))) for _ in range(count)}
    )


def sample_with_typos(names: list[str], count: int) -> list[str]:
    """Sample names and randomly replace, drop or duplicate some of their characters."""
    rng = random.Random(9)
    misspelt_names = (
        "".join(rng.choice([c] * 9 + ["e", "", 2 * c, "o"]) for c in name)
        for name in rng.sample(names, count)
    )
    return sorted(set(filter(None, misspelt_names)))


def count_similar_length_pairs(
    left_texts: list[str], right_texts: list[str], min_score: int
) -> int:
    a = np.array([len(text) for text in left_texts])[:, None]
    b = np.array([len(text) for text in right_texts])
    return int((400 * np.minimum(a, b) >= (2 * min_score - 1) * (a + b)).sum())


def test_envelopes_prune_more_pairs_than_length_filter_without_losing_matches(spark):
    names = make_unique_titles(6000)
    queries = sample_with_typos(names, 150)
    join_args = (
        create_local_table(spark, zip(queries), "title string"),
        "title",
        create_local_table(spark, zip(names), "name string"),
    )
    with override_limits(
        spark, comparisons_per_signature=0, block_rows=8
    ), effort.measured(spark) as counters:
        actual = rows_of(fuzzy.fuzzy_join(*join_args, "name"))
    assert actual == run_tile_scoring(queries, names, 60)
    assert counters["met"] < 0.9 * count_similar_length_pairs(queries, names, 60)


def test_candidates_are_sorted_once_across_batches(spark, monkeypatch):
    names = make_unique_titles(300)
    sort_calls = []
    original_sort = envelopes._in_blocks
    monkeypatch.setattr(
        envelopes,
        "_in_blocks",
        lambda texts: sort_calls.append(texts) or original_sort(texts),
    )
    candidates = fuzzy.prepare_match_candidates(
        create_local_table(spark, zip(names), "name string"), "name"
    )
    queries = sorted(set(sample_with_typos(names, 20)))
    for batch in (queries[::2], queries[1::2]):
        with override_limits(spark, comparisons_per_signature=0):
            matches_df = fuzzy._find_matches(
                stage(create_local_table(spark, zip(batch), "id string")),
                candidates,
                60,
            )
            assert rows_of(matches_df, "text", "id", "score") == run_tile_scoring(
                batch, names, 60
            )
    assert len(sort_calls) == 1


def test_best_match_prunes_similar_length_candidates_for_moderate_scores(spark):
    names = make_unique_titles(4000)
    best_matches = [
        row
        for row in run_tile_scoring(
            sample_with_typos(names, 100), names, 74, best_only=True
        )
        if row[2] <= 87
    ]
    queries = sorted({title for title, _, _ in best_matches})
    candidates = fuzzy.prepare_match_candidates(
        create_local_table(spark, zip(names), "name string"), "name"
    )
    with override_limits(
        spark, comparisons_per_signature=0, pack_rows=8
    ), effort.measured(spark) as counters:
        actual = rows_of(
            fuzzy.best_match(
                create_local_table(spark, zip(queries), "title string"),
                "title",
                candidates,
            )
        )
    ties_by_title = {
        title: [row for row in best_matches if row[0] == title] for title in queries
    }
    assert actual == [
        (title, rows[0][1:2], rows[0][2], len(rows))
        for title, rows in ties_by_title.items()
    ]
    assert counters["met"] < 0.6 * count_similar_length_pairs(queries, names, 74)


def test_approximate_match_meets_recall_and_compares_smaller_fraction_as_catalog_grows(
    spark,
):
    def measure_compared_fraction(catalog_size: int) -> float:
        names = make_unique_titles(catalog_size)
        queries = sample_with_typos(names, catalog_size // 2)
        candidates = fuzzy.prepare_match_candidates(
            create_local_table(spark, zip(names), "name string"), "name"
        )
        with effort.measured(spark) as counters:
            matches_df = fuzzy.approximate_best_match(
                create_local_table(spark, zip(queries), "title string"),
                "title",
                candidates,
            )
            actual = rows_of(matches_df, "title", "match.name", "score")
        assert [title for title, _, _ in actual] == queries
        assert all(
            score == fuzzy_score(title, name) >= 60
            for title, name, score in actual
            if name
        )
        expected = {
            (title, score)
            for title, _, score in run_tile_scoring(queries, names, 80, best_only=True)
        }
        assert len(
            expected & {(title, score) for title, _, score in actual}
        ) >= 0.95 * len(expected)
        return counters["met"] / (len(queries) * len(names))

    assert 1.5 * measure_compared_fraction(8000) < measure_compared_fraction(2000) < 1


def test_weighted_sample_includes_frequent_texts(spark):
    counts = [(f"title {i}", 1 if i % 1000 else 3000) for i in range(5000)]
    sample = weighted_sample(
        stage(create_local_table(spark, counts, "id string, count long")), "count"
    )
    assert sample.rows == CALIBRATION_QUERIES
    assert {(text,) for text, count in counts if count > 1} < set(rows_of(sample.frame))


@pytest.mark.parametrize(
    ("titles", "catalog"),
    [([], ["moon"]), (["moon", "", None], []), (["MOON"], ["moon"])],
)
def test_approximate_match_handles_empty_inputs_and_exact_matches(
    spark, titles, catalog
):
    candidates = fuzzy.prepare_match_candidates(
        create_local_table(spark, zip(catalog), "name string"), "name"
    )
    matches_df = fuzzy.approximate_best_match(
        create_local_table(spark, zip(titles), "title string"), "title", candidates
    )
    assert dict(rows_of(matches_df, "title", "score")) == dict.fromkeys(
        titles, 100 if catalog else None
    )


def test_anagram_tile_alignment_uses_bounded_memory():
    rng = random.Random(6)
    anagrams = sorted({"".join(rng.sample("abcdefghijkl", 12)) for _ in range(4000)})
    left = pa.table({"id": anagrams[:500]})
    right = pa.table({"id": anagrams})
    tracemalloc.start()
    try:
        matches = matches_in_tile(left, right, 95, best_only=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches.to_pylist() == [
        {"text": text, "id": text, "score": 100} for text in anagrams[:500]
    ]
    assert peak_bytes < 120 << 20


@pytest.mark.parametrize("min_score", [30, 60, 65])
def test_short_text_matches_at_low_thresholds_are_exact_without_pairwise_alignment(
    monkeypatch, min_score
):
    monkeypatch.delattr(subsequence, "_lcs")
    rng = random.Random(min_score)
    lengths = [*range(1, 13)] * 26 + [31, 32, 33, 62, 63]
    left_texts, right_texts = (
        sorted(
            {"".join(rng.choices("abcdé 🎲xyz", k=n)) for n in lengths + extra_lengths}
        )
        for extra_lengths in ([], [140])
    )
    matches = [
        (a, b, score)
        for a in left_texts
        for b in right_texts
        if (score := fuzzy_score(a, b)) >= min_score
    ]
    best_scores = {
        a: score for a, _, score in sorted(matches, key=lambda match: match[2])
    }
    assert run_tile_scoring(left_texts, right_texts, min_score) == matches
    assert run_tile_scoring(left_texts, right_texts, min_score, best_only=True) == [
        row for row in matches if row[2] == best_scores[row[0]]
    ]


def test_large_mixed_length_tile_matches_batched_results():
    names = make_unique_titles(2500)
    names += [" ".join(names[start : start + 4]) for start in range(0, 2400, 60)]
    queries = sample_with_typos(names, 700)
    batch_results = (
        run_tile_scoring(queries[start : start + 100], names, 60)
        for start in range(0, len(queries), 100)
    )
    assert run_tile_scoring(queries, names, 60) == [
        row for batch in batch_results for row in batch
    ]


def test_low_threshold_fuzzy_join_does_not_shuffle_titles_to_every_block(spark):
    names = make_unique_titles(4000)
    queries = sample_with_typos(names, 2000)
    join_args = (
        create_local_table(spark, zip(queries), "title string"),
        "title",
        create_local_table(spark, zip(names), "name string"),
    )
    with override_limits(
        spark, comparisons_per_signature=600, block_rows=400
    ), shuffled(spark) as shuffle_metrics:
        actual = rows_of(fuzzy.fuzzy_join(*join_args, "name"))
    assert actual == run_tile_scoring(queries, names, 60)
    assert shuffle_metrics["rows"] < len(actual) + 3 * (len(queries) + len(names))


def test_best_match_does_not_shuffle_poorly_matched_titles_to_every_block(spark):
    names = make_unique_titles(4000)
    queries = sample_with_typos(names, 2000)
    candidates = fuzzy.prepare_match_candidates(
        create_local_table(spark, zip(names), "name string"), "name"
    )
    with override_limits(
        spark, comparisons_per_signature=600, block_rows=400
    ), shuffled(spark) as shuffle_metrics:
        matches_df = fuzzy.best_match(
            create_local_table(spark, zip(queries), "title string"), "title", candidates
        )
        actual = dict(rows_of(matches_df, "title", "score"))
    best_scores = {
        title: score
        for title, _, score in run_tile_scoring(queries, names, 60, best_only=True)
    }
    assert actual == dict.fromkeys(queries) | best_scores
    assert shuffle_metrics["rows"] < 7 * (len(queries) + len(names))
