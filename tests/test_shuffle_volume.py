"""Tests that each step avoids unnecessary shuffles of wide rows. All games and texts are synthetic."""

import random

import pytest
from gamekin.metrics import DOT, METRICS
from gamekin.operators.neighbors import find_nearest_neighbors
from gamekin.operators.pivots import PivotTree
from gamekin.operators.search import select_first_duplicates, rank_neighbors
from gamekin.plans import recommend
from gamekin.plans.features import BLOCKS, TEXT, Corpus, tfidf
from gamekin.plans.index import SimilaritySetting, SimilarityIndex, with_old_ranks
from gamekin.plans.similarity import filter_to_games
from gamekin.sources.workspace import create_local_table, stage, checkpoint_to_parquet
from tests.support import override_limits, rows_of, settings, shuffled
from tests.test_sparse_search import make_packed_vectors

GAMES, WORDS = 400, 200
# Total size of all vectors, where each entry is a hash and a weight.
VECTOR_BYTES = 16 * GAMES * WORDS
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_long_vectors() -> dict[int, dict[str, float]]:
    """Build vectors with metadata shared by groups of four games and low-weight text features for each game.

    The last three vectors are duplicates of the first.
    """
    rng = random.Random(1)
    vectors = {
        id_: {f"m{id_ // 4}_{word}": 1 for word in range(12)}
        | {f"t{word}": rng.random() / 8 for word in rng.sample(range(20_000), WORDS)}
        for id_ in range(GAMES - 3)
    }
    return vectors | dict.fromkeys(range(GAMES - 3, GAMES), vectors[0])


@pytest.fixture(scope="module")
def vectors(spark):
    return make_packed_vectors(spark, make_long_vectors())


def test_select_first_duplicates_shuffles_only_duplicate_vectors(spark, vectors):
    with shuffled(spark) as shuffle_stats:
        actual = sorted(
            (row.id, row.first, row.rank)
            for row in select_first_duplicates(vectors, 2).collect()
        )
    assert actual == [(id_, id_, 1) for id_ in range(GAMES - 3)] + [(GAMES - 3, 0, 2)]
    assert 0 < shuffle_stats["bytes"] < 0.1 * VECTOR_BYTES


def test_vectors_are_partitioned_into_blocks_in_one_shuffle(spark, vectors):
    with override_limits(spark, block_rows=GAMES // 4), shuffled(
        spark
    ) as shuffle_stats:
        actual = rows_of(
            find_nearest_neighbors(vectors, vectors, DOT, 1), "id", "neighbor_id"
        )
    assert [(id_, neighbor_id // 4) for id_, neighbor_id in actual[4:-4]] == [
        (id_, id_ // 4) for id_ in range(4, GAMES - 4)
    ]
    assert 0 < shuffle_stats["bytes"] < 1.7 * VECTOR_BYTES


def test_small_query_set_avoids_shuffling_items(spark, vectors):
    with override_limits(spark, block_rows=GAMES // 4), shuffled(
        spark
    ) as shuffle_stats:
        actual = rows_of(
            find_nearest_neighbors(
                vectors.filter("id BETWEEN 4 AND 11"), vectors, DOT, 1
            ),
            "id",
            "neighbor_id",
        )
    assert [(id_, neighbor_id // 4) for id_, neighbor_id in actual] == [
        (id_, id_ // 4) for id_ in range(4, 12)
    ]
    assert 0 < shuffle_stats["bytes"] < 0.2 * VECTOR_BYTES


def test_neighbor_lists_over_broadcast_limit_are_shuffled_only_for_ranking(
    spark, vectors
):
    def fake_search(distinct, candidates, depth):
        neighbors_df = distinct.frame.selectExpr(
            "id", f"explode(sequence(1, {depth})) AS place"
        )
        return neighbors_df.selectExpr(
            "id", "xxhash64(id, place) AS neighbor_id", "sqrt(id + 1 / place) AS score"
        )

    def run_ranking(broadcast_bytes: int) -> tuple[list[tuple], int]:
        with override_limits(spark, broadcast_bytes=broadcast_bytes), shuffled(
            spark
        ) as shuffle_stats:
            rows = rows_of(rank_neighbors(vectors, vectors, 100, fake_search, sign=1))
        return rows, shuffle_stats["bytes"]

    (expected, broadcast_join_bytes), (actual, shuffle_join_bytes) = run_ranking(
        1 << 25
    ), run_ranking(20_000)
    assert actual == expected and len(actual) == 100 * GAMES
    assert 0 < shuffle_join_bytes < 1.3 * broadcast_join_bytes


@pytest.fixture
def corpus(spark) -> Corpus:
    """Build a corpus where each description has ``WORDS`` terms, one of them unique to that game.

    Each group of four consecutive games shares three metadata terms.
    """
    rng = random.Random(2)

    def make_listing(appid: int) -> tuple:
        words = (
            f"w{word} " * rng.randint(1, 3)
            for word in rng.sample(range(2 * WORDS), WORDS - 1)
        )
        return (
            appid,
            "",
            " ".join(f"{word}{appid // 4}" for word in "abc"),
            "".join(words) + f"own{appid}",
        )

    schema = (
        "appid long, name string, recommendation_info string, about_the_game string"
    )
    return Corpus(
        checkpoint_to_parquet(
            create_local_table(spark, map(make_listing, range(GAMES)), schema)
        )
    )


def test_packing_vectors_avoids_reshuffling_weights(spark, corpus):
    with shuffled(spark) as weighting_stats:
        corpus.features().toArrow()
    with shuffled(spark) as packing_stats:
        actual = rows_of(
            corpus.vectors(BLOCKS).selectExpr(
                "id", "lead", "size(features)", "slice(weights, 1, 3)"
            )
        )
    assert actual == [(appid, 3, 3 + WORDS, [1, 1, 1]) for appid in range(GAMES)]
    assert 0 < packing_stats["bytes"] < 1.3 * weighting_stats["bytes"]


def test_with_old_ranks_shuffles_one_row_per_neighbor_list(spark):
    def make_index(num_games: int, offset: int):
        games_df = spark.range(num_games).selectExpr(
            "'dot' AS metric", "true AS with_description", "id AS appid"
        )
        ranks_df = games_df.selectExpr("*", "explode(sequence(1L, 20L)) AS rank")
        return checkpoint_to_parquet(
            ranks_df.selectExpr(
                "*", f"rank + {offset} AS neighbor_id", "1 / rank AS score"
            )
        )

    with settings(spark, NO_AUTO_BROADCAST), shuffled(spark) as shuffle_stats:
        actual = rows_of(
            with_old_ranks(make_index(49, 0), make_index(50, 2)),
            "appid",
            "rank",
            "old_rank",
        )
    game_ranks = [(appid, rank) for appid in range(50) for rank in range(1, 21)]
    assert actual == [
        (appid, rank, rank + 2 if rank <= 18 and appid < 49 else None)
        for appid, rank in game_ranks
    ]
    assert 0 < shuffle_stats["rows"] <= 99


def test_tfidf_shuffles_only_rare_terms_when_vocabulary_exceeds_broadcast_limit(
    spark, corpus
):
    expected = rows_of(corpus.weights(TEXT))
    with override_limits(
        spark, broadcast_bytes=corpus.rarities.bytes * 3 // 4
    ), shuffled(spark) as shuffle_stats:
        actual = rows_of(tfidf(corpus.description_bags, corpus.rarities))
    assert actual == expected
    assert 0 < shuffle_stats["rows"] < 0.2 * GAMES * WORDS


def make_wide_rows(spark, count: int, key_col: str):
    """Stage ``count`` incompressible rows of 1,600 bytes each."""
    wide_expr = "transform(sequence(0, 199), place -> xxhash64(id, place)) AS wide"
    return stage(spark.range(count).selectExpr(f"id AS {key_col}", wide_expr))


def test_pivot_tree_samples_before_fetching_vectors(spark):
    items = stage(
        spark.range(5000).selectExpr(
            "id", "transform(sequence(1, 64), n -> xxhash64(id, n) / 1e18D) vector"
        )
    )
    with shuffled(spark) as shuffle_stats:
        tree = PivotTree(items, 5000)
    assert rows_of(tree.members.frame, "id", "vector") == rows_of(items.frame)
    assert 0 < shuffle_stats["bytes"] < 3 * items.bytes


def test_filter_to_games_avoids_shuffling_vectors(spark, vectors):
    query_ids_df = create_local_table(spark, zip([7, 7, 9, None, -1]), "query_id long")
    with settings(spark, NO_AUTO_BROADCAST), shuffled(spark) as shuffle_stats:
        actual = rows_of(filter_to_games(vectors, query_ids_df))
    assert actual == rows_of(vectors.filter("id IN (7, 9)"))
    assert shuffle_stats["bytes"] < 0.1 * VECTOR_BYTES


def test_explain_shuffles_descriptions_only_for_pairs_unexplained_by_metadata(
    spark, corpus
):
    same_metadata_pairs = [
        (a, b)
        for a in range(GAMES)
        for b in range(GAMES)
        if a != b and a // 4 == b // 4
    ]
    neighbors_df = create_local_table(
        spark, [*same_metadata_pairs, (0, 9)], "appid long, neighbor_id long"
    )
    features_df = checkpoint_to_parquet(corpus.features())
    with override_limits(spark, broadcast_bytes=10_000), shuffled(
        spark
    ) as shuffle_stats:
        actual = rows_of(recommend.explain(neighbors_df, features_df, 3))
    ranked_words = list(enumerate("abc", start=1))
    expected = [
        (a, b, rank, "meta", f"{word}{a // 4}", 1)
        for a, b in same_metadata_pairs
        for rank, word in ranked_words
    ]
    assert [row for row in actual if row[:2] != (0, 9)] == expected
    assert [row[2:4] for row in actual if row[:2] == (0, 9)] == [
        (rank, "text") for rank, _ in ranked_words
    ]
    assert 0 < shuffle_stats["bytes"] < 0.3 * VECTOR_BYTES


def test_index_update_selects_changed_games_without_shuffling_all_vectors(
    spark, corpus, tmp_path
):
    index = SimilarityIndex(spark, str(tmp_path))
    setting = SimilaritySetting(DOT, with_description=False)
    long_metadata_df = corpus.dataset.withColumn(
        "recommendation_info", corpus.dataset["about_the_game"]
    )
    index.build(Corpus(long_metadata_df.filter("appid > 0")), [setting], 2)
    updated_corpus = Corpus(long_metadata_df)
    vectors_df = updated_corpus.vectors(BLOCKS[:1])
    with shuffled(spark) as baseline_stats:
        vectors_df.repartition("id").toArrow()
    with settings(spark, NO_AUTO_BROADCAST), shuffled(spark) as shuffle_stats:
        index.update(updated_corpus, setting)
    assert rows_of(index.lists(setting, 2)) == rows_of(
        find_nearest_neighbors(vectors_df, vectors_df, DOT, 2)
    )
    assert 0 < shuffle_stats["bytes"] < 4 * baseline_stats["bytes"]
