"""Tests that reports match hand-computed results. All games, responses and requests are synthetic."""

import pytest

from gamekin.jobs import catalog, ratings, tags
from tests.catalogs import make_response_body, day_timestamp, make_game, write_tables
from tests.support import rows_of


@pytest.fixture(scope="module")
def fetched(tmp_path_factory) -> str:
    """Write input tables covering four fetch histories and return their directory.

    Game 1's ratings change and then revert, game 2's fetches start failing, game 3 is delisted and game 4 is
    never fetched.
    """
    responses = [
        (1, 1, day_timestamp(1), make_response_body(8, 2)),
        (2, 1, day_timestamp(2), make_response_body(1, 1)),
        (3, 1, day_timestamp(2), make_response_body(8, 2)),
        (4, 1, day_timestamp(5), make_response_body(8, 2)),
        (5, 1, day_timestamp(3), make_response_body(9, 3)),
        (6, 1, day_timestamp(4), "<html>"),
        (7, 2, day_timestamp(1), make_response_body(0, 0)),
        *[(8, 2, day_timestamp(2), None)] * 2,
        (9, 2, day_timestamp(3), "{"),
        (10, 3, day_timestamp(1), ""),
        (11, 3, day_timestamp(2), make_response_body(0, 0, reviews=0)),
        (12, 99, day_timestamp(1), make_response_body(1, 1)),
    ]
    games = [
        make_game(1, "Star Racer", positive=1, negative=3),
        make_game(2, "Moon Farm"),
        make_game(3, "Iron"),
        make_game(4, "Quest"),
    ]
    queries = [
        (0, "star racer"),
        (3, "star racer"),
        (4.5, "STAR RACR"),
        (9, "moon farm"),
        (9, "zzzz"),
    ]
    requests = [
        (query_no, 1, day_timestamp(day), title)
        for query_no, (day, title) in enumerate(queries)
    ]
    input_dir = tmp_path_factory.mktemp("fetched")
    return write_tables(
        input_dir, games=games, review_responses=responses, title_requests=requests
    )


def test_rating_history(spark, fetched):
    assert rows_of(ratings.rating_history(spark, fetched)) == [
        (1, day_timestamp(1), day_timestamp(3), 8, 2),
        (1, day_timestamp(3), day_timestamp(5), 9, 3),
        (1, day_timestamp(5), None, 8, 2),
        (2, day_timestamp(1), None, 0, 0),
    ]


def test_refetch_queue(spark, fetched):
    expected = [
        (2, "malformed", 2, day_timestamp(2), day_timestamp(1)),
        (4, "not_fetched", 0, None, None),
    ]
    assert rows_of(ratings.refetch_queue(spark, fetched)) == expected


def test_ratings_at_request_time(spark, fetched):
    assert rows_of(ratings.ratings_at_request_time(spark, fetched)) == [
        (0, day_timestamp(0), 1, None, 1, 3, 0.25),
        (1, day_timestamp(3), 1, day_timestamp(3), 9, 3, 0.75),
        (2, day_timestamp(4.5), 1, day_timestamp(3), 9, 3, 0.75),
        (3, day_timestamp(9), 2, day_timestamp(1), 0, 0, None),
    ]


def test_trailing_content_and_invalid_escaped_duplicate_keys_are_malformed(
    spark, tmp_path
):
    duplicate_key_template = make_response_body(2, 1).replace(
        "}}", ', "total_\\u006eegative": %s}}'
    )
    bodies = [
        make_response_body(2, 1) + ',{"end":true}] junk',
        duplicate_key_template % '"x"',
        duplicate_key_template % 7,
    ]
    input_dir = write_tables(
        tmp_path,
        review_responses=[
            (response_id, 1, day_timestamp(1), body)
            for response_id, body in enumerate(bodies)
        ],
    )
    actual = rows_of(
        ratings.parse_review_responses(spark, input_dir),
        "response_id",
        "status",
        "total_negative",
    )
    assert actual == [(0, "malformed", None), (1, "malformed", None), (2, "ok", 7)]


def test_catalog_validation(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        ("racing",),
        games=[
            make_game(1, "Go", "Zen", "Board"),
            make_game(2, "Go", " ", "", -1),
            make_game(3, None, None, "Board", english=2),
        ],
        game_descriptions=[(1, "Stones"), (2, ""), (2, ""), (8, "Stray")],
        tag_votes=[(1, 1), (2, 1), (7, 1)],
        review_responses=[
            (1, 9, day_timestamp(1), ""),
            (2, 9, day_timestamp(2), ""),
            (3, 1, day_timestamp(1), ""),
        ],
    )
    problems_by_appid = {
        1: "repeated_name",
        2: "repeated_name no_tags bad_votes empty_description repeated_description",
        3: "no_name no_developer bad_english no_description no_tag_votes",
        7: "orphan_tag_votes",
        8: "orphan_description",
        9: "orphan_response",
    }
    expected = sorted(
        (problem, appid)
        for appid, names in problems_by_appid.items()
        for problem in names.split()
    )
    assert rows_of(catalog.catalog_validation(spark, input_dir)) == expected


def test_related_tags(spark, tmp_path):
    votes = [(1, 5, 1, None, 0), (2, 1, 1, 2, 0), (3, 1, 0, -1, 0), (4, 0, 0, 0, 3)]
    assert rows_of(
        tags.related_tags(spark, write_tables(tmp_path, tuple("abcd"), tag_votes=votes))
    ) == [
        ("a", 1, "b", 2, 2 / 3),
        ("a", 2, "c", 1, 1 / 3),
        ("b", 1, "a", 2, 2 / 3),
        ("b", 2, "c", 1, 1 / 2),
        ("c", 1, "b", 1, 1 / 2),
        ("c", 2, "a", 1, 1 / 3),
    ]
