"""Nearest-neighbour and similar-pair jobs over the whole catalog.

Results are exact unless the job name starts with ``approx``. Scores are rounded to six decimals before ranking, and
ties are broken by lowest id.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gamekin.concurrency import run_concurrently, map_concurrently
from gamekin.jobs.common import ensure_index, build_corpus, resolve_output_dir
from gamekin.metrics import COSINE, DOT, EUCLIDEAN, JACCARD, Metric, get_metric
from gamekin.operators import dense
from gamekin.operators.neighbors import find_approximate_neighbors
from gamekin.operators.pairs import approximately_similar_pairs, similar_pairs
from gamekin.operators.stacking import union_with_label
from gamekin.plans import listings, similarity
from gamekin.plans.datasets import rating_dataset
from gamekin.plans.features import BLOCKS, META, TEXT
from gamekin.plans.index import (
    INDEX_METRICS,
    SimilaritySetting,
    SimilarityIndex,
    mark_changes,
    build_settings,
)
from gamekin.plans.similarity import FAMILY_OVERLAP, LARGE_DOT, DEFAULT_NUM_NEIGHBORS
from gamekin.sources.tables import InputTables


def similarity_index(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
    metrics: Sequence[str] = INDEX_METRICS,
    descriptions: Sequence[bool] = (False, True),
    k: int = DEFAULT_NUM_NEIGHBORS,
    overwrite: bool = False,
    overwrite_features: bool = False,
) -> DataFrame:
    """Build an index of each game's nearest neighbours under each metric, with and without descriptions.

    Writes ``features`` and ``index``. A rerun builds only what is missing or was built from different inputs.
    ``overwrite`` rebuilds only the requested settings; ``overwrite_features`` recomputes the features.
    """
    settings = build_settings(metrics, descriptions)
    out = resolve_output_dir(spark, out_dir)
    corpus = build_corpus(
        InputTables(spark, tables_dir, catalog=catalog),
        out,
        overwrite=overwrite_features,
    )
    return ensure_index(corpus, out, settings, k, overwrite=overwrite).read(settings, k)


def index_incremental_update(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = "dot",
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Apply the listing updates to the stored metadata index incrementally and flag the entries that changed.

    Unless ``index`` is already up to date, it is first built from the catalog as it was before the updates.
    """
    setting = SimilaritySetting(get_metric(metric), with_description=False)
    tables = InputTables(spark, tables_dir, catalog=catalog)
    merged_df = listings.upsert(
        tables.games,
        listings.latest_listings(listings.parse_listings(tables.listing_updates)),
    )
    index = SimilarityIndex(spark, f"{resolve_output_dir(spark, out_dir)}/index")
    updated_corpus = build_corpus(tables, games=merged_df)
    if not index.holds(updated_corpus.version, setting, k):
        run_concurrently(
            spark,
            lambda: index.build(build_corpus(tables), [setting], k),
            lambda: updated_corpus.vectors((META,)),
        )
    previous_df = index.lists(setting, k)
    index.update(updated_corpus, setting)
    return mark_changes(previous_df, index.lists(setting, k))


def top_k_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    metric: str = "cosine",
    with_description: bool = True,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Find each game's nearest neighbours. Defaults to cosine similarity, so repeated words do not inflate scores."""
    resolved_metric = get_metric(metric)
    corpus = build_corpus(InputTables(spark, tables_dir, catalog=catalog))
    return similarity.content_neighbors(corpus, resolved_metric, with_description, k)


def approx_content_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    recall: float = 0.9,
    catalog: str | None = None,
) -> DataFrame:
    """Find approximate cosine neighbours on metadata and descriptions, for when exact scoring is too expensive."""
    vectors_df = build_corpus(InputTables(spark, tables_dir, catalog=catalog)).vectors(
        BLOCKS
    )
    return similarity.to_neighbor_lists(
        find_approximate_neighbors(vectors_df, k, recall)
    )


def description_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Find each game's nearest neighbours by description only, so that metadata cannot dominate the score."""
    return similarity.description_neighbors(
        build_corpus(InputTables(spark, tables_dir, catalog=catalog)), k
    )


def approx_description_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    recall: float = 0.9,
    catalog: str | None = None,
) -> DataFrame:
    """Find approximate nearest neighbours by description only, limiting the search to what the target recall needs."""
    vectors_df = build_corpus(InputTables(spark, tables_dir, catalog=catalog)).vectors(
        (TEXT,)
    )
    return similarity.to_neighbor_lists(
        find_approximate_neighbors(vectors_df, k, recall)
    )


def new_game_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Find similar catalog games for unlisted games that have only a description, without refitting the vocabulary."""
    tables = InputTables(spark, tables_dir, catalog=catalog)
    corpus = build_corpus(tables)
    weights_df = similarity.unlisted_game_weights(
        corpus, tables.games, tables.descriptions, tables.stop_words
    )
    return similarity.unlisted_game_neighbors(corpus, weights_df, k)


def tag_vote_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Find each game's nearest neighbours by its full tag vote vector rather than only its top five tags."""
    tables = InputTables(spark, tables_dir, catalog=catalog)
    return similarity.vote_neighbors(tables.games, tables.tag_votes, k)


def rating_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    catalog: str | None = None,
) -> DataFrame:
    """Find nearest neighbours by positive vote share for each game with enough votes. Distances are not rounded."""
    rated_df = rating_dataset(InputTables(spark, tables_dir, catalog=catalog).games)
    return similarity.rating_neighbors(rated_df, k).withColumnRenamed(
        "score", "distance"
    )


def knn_join(
    spark: SparkSession,
    tables_dir: str,
    *,
    metrics: Sequence[str] = dense.METRICS,
    k: int = DEFAULT_NUM_NEIGHBORS,
) -> DataFrame:
    """Find each embedding's nearest neighbours under Euclidean and cosine distance."""
    metric_names = [get_metric(name, dense.METRICS).name for name in metrics]
    vectors_df = _load_embeddings(InputTables(spark, tables_dir))
    neighbors_by_metric = map_concurrently(
        spark,
        metric_names,
        lambda name: dense.knn_join(vectors_df, vectors_df, name, k),
    )
    return union_with_label("metric", neighbors_by_metric).toDF(
        "metric", "vec_id", "rank", "neighbor_id", "distance"
    )


def approx_knn_join(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    recall: float = 0.9,
) -> DataFrame:
    """Find each embedding's approximate nearest neighbours by probing only nearby cells of the vector space."""
    neighbors_df = dense.approximate_knn_join(
        _load_embeddings(InputTables(spark, tables_dir)), k, recall
    )
    return neighbors_df.toDF("vec_id", "rank", "neighbor_id", "distance")


def pairwise_dot(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = LARGE_DOT,
    catalog: str | None = None,
) -> DataFrame:
    """Find all game pairs whose dot product meets the threshold, with and without descriptions."""
    return _find_pairs(
        InputTables(spark, tables_dir, catalog=catalog), DOT, threshold
    ).drop("features")


def pairwise_cosine(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 0.8,
    catalog: str | None = None,
) -> DataFrame:
    """Find all game pairs whose cosine similarity meets the threshold, with and without descriptions."""
    return _find_pairs(
        InputTables(spark, tables_dir, catalog=catalog), COSINE, threshold
    ).drop("features")


def pairwise_euclidean(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 2.0,
    catalog: str | None = None,
) -> DataFrame:
    """Find all game pairs within a Euclidean distance, with and without descriptions, even if they share no terms."""
    return _find_pairs(
        InputTables(spark, tables_dir, catalog=catalog), EUCLIDEAN, threshold
    ).drop("features")


def pairwise_jaccard(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 0.6,
    catalog: str | None = None,
) -> DataFrame:
    """Find all game pairs whose Jaccard similarity meets the threshold, with and without descriptions."""
    # Recover the intersection size by solving score = shared / (features - shared) for shared.
    shared_features_expr = (
        "bigint(round(score * features / (1 + score))) AS shared_features"
    )
    pairs_df = _find_pairs(
        InputTables(spark, tables_dir, catalog=catalog), JACCARD, threshold
    )
    return pairs_df.selectExpr(
        "with_description", "appid_a", "appid_b", shared_features_expr, "score"
    )


def approx_jaccard_pairs(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 0.6,
    catalog: str | None = None,
) -> DataFrame:
    """Find nearly all ``pairwise_jaccard`` pairs using MinHash, with a fixed number of hash keys per game."""
    find_pairs = partial(approximately_similar_pairs, threshold=threshold)
    corpus = build_corpus(InputTables(spark, tables_dir, catalog=catalog))
    return similarity.find_pairs_in_both_settings(corpus, find_pairs).drop("features")


def game_families(
    spark: SparkSession,
    tables_dir: str,
    *,
    overlap: float = FAMILY_OVERLAP,
    catalog: str | None = None,
) -> DataFrame:
    """Group sequels, reissues and near-duplicates into families: connected components of highly similar metadata."""
    return similarity.find_game_families(
        build_corpus(InputTables(spark, tables_dir, catalog=catalog)), overlap
    )


def _find_pairs(tables: InputTables, metric: Metric, threshold: float) -> DataFrame:
    find_pairs = partial(similar_pairs, metric=metric, threshold=threshold)
    return similarity.find_pairs_in_both_settings(build_corpus(tables), find_pairs)


def _load_embeddings(tables: InputTables) -> DataFrame:
    return tables.embeddings.selectExpr("vec_id AS id", "embedding AS vector")
