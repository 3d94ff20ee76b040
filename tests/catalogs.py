"""Small input tables for tests. All games, texts and responses are synthetic, including the malformed ones."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
TABLE_COLUMNS = {
    "games": {
        "appid": _LONG,
        "name": _TEXT,
        "release_date": pa.date32(),
        "english": _LONG,
        "developer": _TEXT,
        "publisher": _TEXT,
        "steamspy_tags": _TEXT,
        "positive_ratings": _LONG,
        "negative_ratings": _LONG,
    },
    "game_descriptions": {"steam_appid": _LONG, "about_the_game": _TEXT},
    "review_responses": {
        "response_id": _LONG,
        "appid": _LONG,
        "fetched_at": _TIME,
        "body": _TEXT,
    },
    "title_requests": {
        "query_no": _LONG,
        "list_id": _LONG,
        "requested_at": _TIME,
        "title": _TEXT,
    },
    "listing_updates": {
        "update_id": _LONG,
        "appid": _LONG,
        "changed_at": _TIME,
        "csv_text": _TEXT,
    },
    "tag_fixes": {"raw_tag": _TEXT, "tag": _TEXT},
    "edition_phrases": {"priority": _LONG, "phrase": _TEXT},
    "stop_words": {"word": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
}
RAW_TAGS = ("racing", "space", "2.5d", "a_&_b", "board", "boards", "qqq")


def write_tables(
    folder: Path, raw_tags: tuple[str, ...] = RAW_TAGS, **tables: list[tuple]
) -> str:
    """Write every input table, leaving a table empty if no rows are provided for it."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in {
        **TABLE_COLUMNS,
        "tag_votes": dict.fromkeys(("appid", *raw_tags), _LONG),
    }.items():
        write_rows(folder / f"{name}.parquet", columns, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, columns: dict[str, pa.DataType], rows: list[tuple]) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def make_game(
    appid, name, developer=None, tags=None, positive=0, negative=0, english=1
) -> tuple:
    """Build a row for the ``games`` table."""
    return (
        appid,
        name,
        date(2020, 1, 1),
        english,
        developer,
        "Publisher",
        tags,
        positive,
        negative,
    )


def day_timestamp(day_offset: float) -> datetime:
    """Return the timestamp ``day_offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=day_offset)


def make_response_body(positive, negative, reviews=20) -> str:
    """Build a JSON response body in the review service's format."""
    summary = {
        "num_reviews": reviews,
        "total_positive": positive,
        "total_negative": negative,
    }
    return json.dumps({"success": 1, "query_summary": summary})


def make_example_tables() -> dict[str, list[tuple]]:
    """Build example tables in which games 1 to 4 form the content dataset.

    Game 5 fails the language check, game 6 is not flagged as English, and game 7 has no description.
    """
    return {
        "games": [
            make_game(1, "Star Racer", "Nova", "Racing;Space", 900, 100),
            make_game(
                2, "Star Racer 2", "Nova;Star Works", "Racing;Space;Arcade", 1500, 500
            ),
            make_game(3, "Moon Farm", "Acre", "Farming;Space;Casual", 800, 200),
            make_game(4, "Go", "Zen", "Board", 1000, 1000),
            make_game(5, "Tiny Quest Gold Pack Tin Pack", "Acre", "RPG", 999, 0),
            make_game(6, "Sternfahrt", "Nova", "Racing", 5000, 0, english=0),
            make_game(7, "Lost Page", "Zen", "Puzzle", 0, 1000),
        ],
        "game_descriptions": [
            (1, "<p>Fast ships &amp; fast tracks</p>"),
            (2, "Ships on new tracks"),
            (3, "Grow crops on the moon"),
            (4, "The and of"),
            (5, "café " * 40),
            (6, "Schnelle Schiffe"),
            (9, "Fast crops"),
        ],
        "tag_votes": [(1, 9, 4, 0, 0, 0, 0, None), (4, 0, 0, 2, 1, 3, 7, 0)],
        "review_responses": [
            (1, 1, day_timestamp(1), make_response_body(1800, 200)),
            (2, 3, day_timestamp(1), "<html>"),
            (3, 8, day_timestamp(1), make_response_body(1, 1)),
        ],
        "title_requests": [
            (1, 1, day_timestamp(2), "star racr"),
            (2, 1, day_timestamp(2), "zzzzzz"),
        ],
        "listing_updates": [
            (1, 9, day_timestamp(1), "Crop Racer,1,Acre,Racing;Farming,5,1"),
            (2, 4, day_timestamp(1), "Go,2,Zen,,1,1"),
        ],
        "tag_fixes": [("2.5d", "2.5D "), ("a_&_b", "SPACE")],
        "edition_phrases": [(1, "Gold Pack"), (2, "Tin Pack")],
        "stop_words": [(word,) for word in ("the", "and", "of", "on")],
    }


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Build skewed tables: a third of games are duplicates, and a third of responses and requests target one game."""
    rng = random.Random(7)
    words = (
        "star moon farm racer quest tiny iron gold pack the of 2 é_x 城堡 naïve".split()
    )

    def random_phrase(max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    def maybe_corrupt(value, *replacements):
        return value if rng.random() < 0.8 else rng.choice([None, *replacements])

    appids = [-3, 0, *range(1, 88), 2**40]
    edge_case_names = (
        "",
        " ",
        "NA",
        "null",
        'Say "Hi", \\',
        "Two\r\nLines",
        "Bare\rReturn",
        "🎲 " * 50,
        "Gold PackGold Pack",
    )
    tag_lists = (
        "Racing;Space",
        "Board;;Board; Space",
        "racing",
        "2.5D;Boards",
        "Farming;Racing;Space",
    )
    games = [
        (
            make_game(appid, "Star Racer", "Nova", "Racing;Space", 900, 100)
            if appid % 3 == 0
            else make_game(
                appid,
                maybe_corrupt(
                    random_phrase(4).title()
                    + rng.choice(["", "", " Gold Pack", ": Iron Edition"]),
                    *edge_case_names,
                ),
                maybe_corrupt(
                    rng.choice(["Nova", "Acre;Nova", "Zen", "Zen "]), "", ";"
                ),
                maybe_corrupt(rng.choice(tag_lists), ""),
                maybe_corrupt(rng.choice([0, 500, 750, 999, 1500, 3000]), -5),
                maybe_corrupt(rng.choice([0, 250, 500, 1000])),
                maybe_corrupt(1, 1, 1, 0, 2),
            )
        )
        for appid in appids
    ]
    games += [
        make_game(100, None),
        make_game(101, "The"),
        make_game(102, "Gold Pack", positive=2000),
    ]
    edge_case_texts = (
        "",
        "the of",
        "é " * 39,
        "é " * 40,
        "<b\nstar>&Auml; a < b",
        '"quoted"\r\n\\',
    )
    descriptions = [
        (
            appid,
            (
                "<p>iron racer</p>"
                if appid % 3 == 0
                else maybe_corrupt(random_phrase(30), *edge_case_texts)
            ),
        )
        for appid in [*appids[:-3], appids[-1], *range(200, 206)]
    ] + [(100, None), (101, ""), (102, "gold")]
    edge_case_bodies = (
        "",
        "[]",
        "<html>",
        make_response_body(1, 1)[:-1],
        make_response_body(0, 0, 0),
        make_response_body("7", 1),
        "\N{BYTE ORDER MARK}" + make_response_body(8, 8),
    )
    responses = [
        (
            response_id,
            1 if response_id % 3 == 0 else rng.randint(1, 95),
            day_timestamp(rng.randint(0, 40) / 4),
            body,
        )
        for response_id in range(600)
        for body in [
            maybe_corrupt(
                make_response_body(rng.choice([400, 800]), 400), *edge_case_bodies
            )
        ]
    ]
    titles = [
        (
            "star racr"
            if query_no % 3 == 0
            else maybe_corrupt(random_phrase(3), "", "🎲 " * 45)
        )
        for query_no in range(45)
    ]
    requests = [
        (query_no, max(query_no % 9 - 3, 0), day_timestamp(query_no / 4), title)
        for query_no, title in enumerate(titles)
    ]
    edge_case_records = (
        "",
        "a,1",
        '"open,1,a,b,1,1',
        "a,2,b,c,1,1",
        ",,,,,",
        '"x, ""y""\n",1,"",Racing,007,',
        "Gone,0,,,,",
    )
    updates = [
        (
            update_id,
            rng.choice([*range(1, 20), 200, 201, 202]),
            day_timestamp(rng.randint(0, 2)),
            record,
        )
        for update_id in range(60)
        for record in [
            rng.choice(
                [
                    f"{random_phrase(3)},1,Nova,Racing,900,100",
                    rng.choice([None, *edge_case_records]),
                ]
            )
        ]
    ]
    edge_case_vectors = (
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [float("nan")] * 3,
        [float("inf"), 0.0, 0.0],
        [1.0, 2.0],
    )
    return {
        "games": games,
        "game_descriptions": descriptions + descriptions[:5] * 3,
        "tag_votes": [
            (appid, *(maybe_corrupt(rng.choice([0, 0, 1, 2, 9]), -1) for _ in RAW_TAGS))
            for appid in range(5, 95)
        ],
        "review_responses": responses + responses[:30],
        "title_requests": requests,
        "listing_updates": updates + updates[:9],
        "tag_fixes": [
            ("2.5d", "2.5D "),
            ("a_&_b", "SPACE"),
            ("qqq", "racing"),
            ("racing", None),
            ("gone", "Gone"),
        ],
        "edition_phrases": [
            (5, "Gold Pack"),
            (2, ""),
            (9, "Pack"),
            (7, "Gold Pack"),
            (8, "Star Gold Pack"),
        ],
        "stop_words": [("the",), ("of",)],
        "embeddings": [
            (
                vec_id,
                maybe_corrupt(rng.choices([0.0, 0.5, -2.0], k=3), *edge_case_vectors),
            )
            for vec_id in range(120)
        ],
    }


def make_topic_vectors(count: int) -> dict[int, dict[str, float]]:
    """Generate description-like term vectors: low-weight common terms plus rarer terms from two of twenty topics."""
    rng, vectors = random.Random(5), {}
    for vec_id in range(count):
        common_weights = {f"m{int(rng.paretovariate(0.6))}": 0.15 for _ in range(12)}
        topic_terms = (
            f"m{topic}_{rng.randrange(60)}"
            for topic in rng.sample(range(20), 2)
            for _ in range(12)
        )
        vectors[vec_id] = common_weights | {
            term: 0.5 + rng.random() ** 3 * 2 for term in topic_terms
        }
    return vectors
