"""Game similarity: neighbour lists ``(appid, rank, neighbor_id, score)``, similar pairs and game families."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.concurrency import map_concurrently
from gamekin.metrics import (
    COSINE,
    EUCLIDEAN,
    JACCARD,
    MIN_POSITIVE_SCORE,
    Metric,
    get_metric,
)
from gamekin.operators.joins import skew_aware_join, size_aware_join
from gamekin.operators.neighbors import find_nearest_neighbors
from gamekin.operators.pairs import similarity_groups
from gamekin.operators.scalar import nearest_values
from gamekin.operators.search import SelfMatchMode
from gamekin.operators.stacking import union_with_label
from gamekin.operators.vectors import pack_vectors
from gamekin.operators.word_lists import WordList
from gamekin.plans import tags
from gamekin.plans.datasets import usable_descriptions
from gamekin.plans.features import (
    META,
    TEXT,
    Corpus,
    get_feature_blocks,
    feature_name,
    term_bags,
    tfidf,
)
from gamekin.sources.workspace import checkpoint, stage

DEFAULT_NUM_NEIGHBORS = 20
# Default thresholds: the minimum dot product for a similar pair and the minimum Jaccard similarity for a family link.
LARGE_DOT, FAMILY_OVERLAP = 8.0, 0.5
RATING_METRICS = ("euclidean", "cosine", "jaccard")


def to_neighbor_lists(neighbors: DataFrame) -> DataFrame:
    """Rename the ``id`` column of an operator's result to the catalog's ``appid``."""
    return neighbors.withColumnRenamed("id", "appid")


def filter_to_games(vectors: DataFrame, game_ids: DataFrame | None) -> DataFrame:
    """Keep the rows whose ``id`` is in the single-column ``game_ids``, or all rows if it is None."""
    return (
        vectors
        if game_ids is None
        else size_aware_join(vectors, game_ids.toDF("id").distinct(), "id", "left_semi")
    )


def content_neighbors(
    corpus: Corpus,
    metric: Metric,
    with_description: bool,
    k: int,
    *,
    of: DataFrame | None = None,
    itself: SelfMatchMode = "exclude",
) -> DataFrame:
    """Find nearest neighbours by content features, for all games or only the ids in the single-column ``of``."""
    vectors = corpus.vectors(get_feature_blocks(with_description))
    return to_neighbor_lists(
        find_nearest_neighbors(
            filter_to_games(vectors, of), vectors, metric, k, itself=itself
        )
    )


def description_neighbors(corpus: Corpus, k: int) -> DataFrame:
    """Find nearest neighbours by cosine similarity of descriptions, keeping only positive scores."""
    vectors = corpus.vectors((TEXT,))
    return to_neighbor_lists(
        find_nearest_neighbors(vectors, vectors, COSINE, k, floor=MIN_POSITIVE_SCORE)
    )


def unlisted_game_weights(
    corpus: Corpus, games: DataFrame, descriptions: DataFrame, stop_words: WordList
) -> DataFrame:
    """Return TF-IDF ``(appid, term, weight)`` for descriptions of games not in the catalog, using its vocabulary."""
    unlisted = usable_descriptions(descriptions, stop_words, without=games)
    return tfidf(stage(term_bags(unlisted, "clean_text")), corpus.rarities)


def unlisted_game_neighbors(corpus: Corpus, weights: DataFrame, k: int) -> DataFrame:
    """Find the catalog games with the highest positive cosine similarity to each game in ``unlisted_game_weights``."""
    entries = weights.select(
        F.col("appid").alias("id"), feature_name(F.lit(TEXT)), "weight"
    )
    return to_neighbor_lists(
        find_nearest_neighbors(
            pack_vectors(entries),
            corpus.vectors((TEXT,)),
            COSINE,
            k,
            floor=MIN_POSITIVE_SCORE,
            itself="keep",
        )
    )


def vote_neighbors(games: DataFrame, votes: DataFrame, k: int) -> DataFrame:
    """Find nearest neighbours in the catalog by cosine similarity of raw tag votes, keeping only positive scores."""
    tag_votes = tags.unpivot_votes(votes, tags.raw_tags(votes)).join(
        games.select("appid"), "appid"
    )
    vectors = pack_vectors(
        tag_votes.selectExpr("appid AS id", "tag_pos AS feature", "votes AS weight")
    )
    return to_neighbor_lists(
        find_nearest_neighbors(vectors, vectors, COSINE, k, floor=MIN_POSITIVE_SCORE)
    )


def rating_neighbors(
    rated_games: DataFrame,
    k: int,
    *,
    metric: str = "euclidean",
    of: DataFrame | None = None,
    itself: SelfMatchMode = "exclude",
) -> DataFrame:
    """Find nearest neighbours in a rating dataset by the distance between positive vote ratios.

    On a scalar, cosine and Jaccard distances only distinguish zero from non-zero, so most ranks are ties broken by id.
    """
    distance_metric = get_metric(metric, RATING_METRICS)
    ratings = rated_games.selectExpr("appid AS id", "rating_percentage AS value")
    if distance_metric is EUCLIDEAN:
        return to_neighbor_lists(
            nearest_values(filter_to_games(ratings, of), ratings, k, itself=itself)
        )
    entries = ratings.filter("value != 0").selectExpr(
        "id", "'share' AS feature", "sign(value) AS weight"
    )
    sign_vectors = pack_vectors(entries, ratings)
    return to_neighbor_lists(
        find_nearest_neighbors(
            filter_to_games(sign_vectors, of),
            sign_vectors,
            distance_metric,
            k,
            itself=itself,
        )
    ).withColumn("score", 1 - F.col("score"))


def find_pairs_in_both_settings(
    corpus: Corpus, find_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``find_pairs`` without and with description features, and union the ``(appid_a, appid_b)`` pairs."""
    pairs = map_concurrently(
        corpus.spark,
        (False, True),
        lambda with_description: find_pairs(
            corpus.vectors(get_feature_blocks(with_description))
        ),
    )
    return union_with_label("with_description", pairs).withColumnsRenamed(
        {"id_a": "appid_a", "id_b": "appid_b"}
    )


def find_game_families(corpus: Corpus, min_similarity: float) -> DataFrame:
    """Group games into families: connected components by metadata Jaccard similarity, identified by lowest appid."""
    members = checkpoint(
        similarity_groups(corpus.vectors((META,)), JACCARD, min_similarity).toDF(
            "appid", "family_id"
        )
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return skew_aware_join(members, family_sizes, "family_id").select(
        "appid", "family_id", "family_size"
    )
