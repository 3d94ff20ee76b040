"""Check trained models for quality and target leakage. The small catalogs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from gamekin.plans import themes
from gamekin.plans.features import Corpus
from gamekin.plans.topics import topic_distributions
from gamekin.sources.workspace import create_local_table, checkpoint_to_parquet
from tests.catalogs import RAW_TAGS, make_game, write_tables
from tests.support import (
    connect_duckdb,
    expected_rows,
    override_limits,
    rows_of,
    shuffled,
)

TOPIC_WORDS = [[f"{topic}{i}" for i in range(12)] for topic in ("car", "crop", "pawn")]


@pytest.fixture(scope="module")
def weights(sample):
    """Return the description TF-IDF weights as a game-by-term matrix."""
    tfidf_pdf = expected_rows(connect_duckdb(sample), "tfidf_vectors").to_pandas()
    return tfidf_pdf.pivot(index="appid", columns="term", values="weight").fillna(0)


def write_topic_tables(folder, relabeled_appid: int | None = None) -> str:
    """Write three classes of games with distinct words, tags and ratings. Optionally change one game's tag and rating."""
    rng = random.Random(9)
    labels = {appid: (appid + (appid == relabeled_appid)) % 3 for appid in range(54)}
    descriptions = {
        appid: " ".join(rng.choices(TOPIC_WORDS[appid % 3], k=25))
        for appid in range(1, 54)
    }
    return write_tables(
        folder,
        games=[
            make_game(appid, f"Game {appid}", positive=1000 * label, negative=1000)
            for appid, label in labels.items()
        ],
        game_descriptions=[(appid, descriptions.get(appid)) for appid in labels],
        tag_votes=[
            (appid, *(9 * (tag_index == label) for tag_index in range(len(RAW_TAGS))))
            for appid, label in labels.items()
        ],
    )


def test_latent_directions_capture_rare_terms_in_large_vocabulary(spark):
    rng = np.random.default_rng(1)
    game_terms = [
        (int(appid), f"t{term}")
        for term in range(45_000)
        for appid in rng.choice(600, 6, replace=False)
    ]
    game_terms += [
        (600 + 5 * group + i, f"rare{group}") for group in range(32) for i in range(5)
    ]
    terms_per_game = Counter(appid for appid, _ in game_terms)
    rows = [(appid, term, terms_per_game[appid] ** -0.5) for appid, term in game_terms]
    weights_df = checkpoint_to_parquet(
        create_local_table(spark, rows, "appid long, term string, weight double")
    )
    directions_df = checkpoint_to_parquet(themes.latent_directions(weights_df, 32))
    retained_energy = sum(
        np.square(vector).sum()
        for _, vector in themes.latent_vectors(weights_df, directions_df).collect()
    )
    # The long documents share one direction with squared singular value 6; each group of duplicates has one with 5.
    assert directions_df.count() == 45_032 and retained_energy >= 0.95 * (6 + 31 * 5)


def test_models_too_large_to_broadcast_do_not_shuffle_weights_every_iteration(spark):
    rng = random.Random(4)
    num_games = 1500
    words_per_game = 80
    descriptions = [
        " ".join(
            f"w{appid % 2}x{word}" for word in rng.sample(range(100), words_per_game)
        )
        for appid in range(num_games)
    ]
    descriptions_df = create_local_table(
        spark, enumerate(descriptions), "appid long, about_the_game string"
    )
    corpus = Corpus(
        checkpoint_to_parquet(
            descriptions_df.selectExpr("*", "'' AS name", "'' AS recommendation_info")
        )
    )
    with override_limits(spark, broadcast_bytes=0), shuffled(spark) as shuffle_metrics:
        dominant_topics = rows_of(
            topic_distributions(corpus, 2).where("share > 0.9"), "appid", "top_terms"
        )
    assert [(appid, terms[:2]) for appid, terms in dominant_topics] == [
        (appid, f"w{appid % 2}") for appid in range(num_games)
    ]
    assert 0 < shuffle_metrics["rows"] < 7 * num_games * words_per_game
