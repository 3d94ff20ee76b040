"""Tests for edition merging, request co-occurrence and release impact, with hand-computed results on synthetic data."""

import math
import random

import pytest

from gamekin import effort
from gamekin.jobs import catalog, datasets
from gamekin.plans.together import cooccurrence_neighbors
from gamekin.sources import store
from gamekin.sources.workspace import create_local_table
from tests.brute_force import ranked, round_score
from tests.catalogs import make_game, write_tables
from tests.support import assert_close, rows_of

MATCHES_SCHEMA = "list_id long, query_id long"


def test_merges_editions_transitively_by_shared_studio(spark, tmp_path):
    games = [
        make_game(5, "Star Racer: Gold Pack", "Nova", positive=600, negative=None),
        make_game(
            6, "STAR  RACER", "Nova;Acre", positive=None, negative=None, english=0
        ),
        make_game(7, "Star Racer", "Acre;;Zen", positive=300, negative=100),
        make_game(8, "Star Racer", "Zen ", positive=None, negative=None),
        make_game(9, "Star Racer 2", "Nova"),
        *(
            make_game(appid, name, studio)
            for appid, name, studio in [(1, "Gold Pack", "Nova"), (2, "!", "Nova")]
        ),
        *(
            make_game(appid, "Moon", studio)
            for appid, studio in [(10, None), (11, None), (12, ";"), (13, ";")]
        ),
    ]
    tables = write_tables(
        tmp_path / "tables", games=games, edition_phrases=[(1, "Gold Pack")]
    )
    merged_df = catalog.merge_editions(spark, tables, str(tmp_path))
    actual = rows_of(
        merged_df.filter("appid BETWEEN 5 AND 8"),
        "appid",
        "name",
        "positive_ratings",
        "editions",
    )
    assert actual == [(5, "Star Racer: ", 900, 3), (8, "Star Racer", None, 1)]
    canonical_ids = dict(
        store.read_table(spark, f"{tmp_path}/edition_entries").collect()
    )
    assert canonical_ids == {row[0]: row[0] for row in games} | {6: 5, 7: 5}
    ratings_df = datasets.rating_dataset(
        spark, tables, catalog=f"{tmp_path}/merged_catalog"
    )
    assert rows_of(ratings_df, "appid", "rating_percentage") == [(5, 0.9)]


def test_cooccurrence_neighbors_match_brute_force(spark, any_scale, monkeypatch):
    rng = random.Random(6)
    appids = rng.choices([*[None, 1] * 10, *range(60)], k=400)
    rows = [(rng.choice([0, 1, rng.randrange(70)]), appid) for appid in appids]
    lists = {
        appid: {list_id for list_id, other in rows if other == appid}
        for _, appid in rows
        if appid is not None
    }

    def score(a: int, b: int) -> float | None:
        overlap = len(lists[a] & lists[b])
        return (
            round_score(overlap / math.sqrt(len(lists[a]) * len(lists[b])))
            if overlap and a != b
            else None
        )

    monkeypatch.setattr("gamekin.plans.together.FAINT_FROM_LISTS", 10)
    expected = [
        (a, n, b, len(lists[a] & lists[b]), s)
        for a, n, b, s in ranked(lists, lists, 4, score, lowest=False)
    ]
    assert_close(
        rows_of(
            cooccurrence_neighbors(create_local_table(spark, rows, MATCHES_SCHEMA), 4)
        ),
        expected,
    )


def test_full_catalog_list_is_not_expanded_into_pairs(spark):
    rows = [(0, appid) for appid in range(20_000)] + [(1, 70), (1, 80)]
    with effort.measured(spark) as counters:
        actual = rows_of(
            cooccurrence_neighbors(create_local_table(spark, rows, MATCHES_SCHEMA), 2)
        )
    assert len(actual) == 40_000 and counters["met"] < 100
    assert [row for row in actual if row[0] == 70] == [
        (70, 1, 80, 2, 1.0),
        (70, 2, 0, 1, 0.707107),
    ]


@pytest.mark.parametrize("job", [catalog.merge_editions])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).count() == 0
