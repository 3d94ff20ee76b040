"""Generate ranked game recommendations from user-entered titles.

Each title is first matched to a game. Neighbours are then computed once per distinct requested game and joined back
to the requests, so a frequently requested title costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.concurrency import map_concurrently
from gamekin.functions.ratings import as_percent
from gamekin.functions.text import list_pieces, terms
from gamekin.limits import Limits
from gamekin.metrics import DOT, MIN_POSITIVE_SCORE
from gamekin.operators.fuzzy import best_match, prepare_match_candidates
from gamekin.operators.joins import skew_aware_join, size_aware_join
from gamekin.operators.neighbors import find_nearest_neighbors
from gamekin.operators.ordering import with_row_number
from gamekin.operators.ranking import top_k
from gamekin.operators.search import SelfMatchMode, top_k_neighbors
from gamekin.operators.stacking import union_with_label
from gamekin.operators.vectors import pack_vectors
from gamekin.operators.word_lists import WordList, remove_listed_words
from gamekin.plans.features import BLOCKS, META, Corpus, feature_name
from gamekin.plans.similarity import (
    to_neighbor_lists,
    filter_to_games,
    rating_neighbors,
)
from gamekin.sources.workspace import Staged, checkpoint, stage

_REQUEST_COLUMNS = ("query_no", "title", "query_id", "matched_name")


def title_candidates(games: DataFrame) -> Staged:
    """Prepare game names for fuzzy matching. Ties between matches are broken by lowest appid."""
    return prepare_match_candidates(games.select("appid", "name"), "name")


def match_titles(requests: DataFrame, candidates: Staged) -> DataFrame:
    """Add each request's best-matching game as ``query_id`` and ``matched_name``, both null if unmatched."""
    match_cols = F.col("match.appid").alias("query_id"), F.col("match.name").alias(
        "matched_name"
    )
    return checkpoint(
        best_match(requests, "title", candidates).select(*requests.columns, *match_cols)
    )


def unmatched_requests(matches: DataFrame) -> DataFrame:
    """Return ``(query_no, title)`` for requests that matched no game."""
    return matches.filter(F.col("query_id").isNull()).select("query_no", "title")


def matched_game_ids(matches: DataFrame) -> DataFrame:
    """Return the ``query_id`` of every matched request."""
    return matches.select("query_id").dropna()


def build_recommendations(
    matches: DataFrame, neighbors: DataFrame, games: DataFrame | Staged
) -> DataFrame:
    """Join each matched request to its game's neighbours, enriched with their columns from ``games``."""
    games = games if isinstance(games, Staged) else stage(games)
    query_neighbors = neighbors.selectExpr(
        "appid AS query_id", "rank", "neighbor_id AS item_id", "score"
    )
    query_neighbors = query_neighbors.join(
        matched_game_ids(matches).distinct(), "query_id", "left_semi"
    )
    enriched = skew_aware_join(
        query_neighbors,
        games.derive(games.frame.withColumnRenamed("appid", "item_id")),
        "item_id",
    )
    recommendations = skew_aware_join(
        matches.dropna(subset="query_id"), enriched, "query_id"
    )
    extra_cols = (name for name in games.frame.columns if name not in ("appid", "name"))
    return recommendations.select(
        *_REQUEST_COLUMNS, "rank", "item_id", "name", "score", *extra_cols
    )


def recommend_by_rating(
    matches: DataFrame,
    rated_games: DataFrame,
    metric: str,
    k: int,
    itself: SelfMatchMode = "exclude",
) -> DataFrame:
    """Recommend the games with the closest positive vote ratio, including both games' ratios as percentages."""
    neighbors = rating_neighbors(
        rated_games, k, metric=metric, of=matched_game_ids(matches), itself=itself
    )
    percentages = rated_games.select(
        "appid", "name", as_percent(F.col("rating_percentage")).alias("percent")
    )
    recommendations = build_recommendations(matches, neighbors, percentages)
    query_percentages = percentages.selectExpr(
        "appid AS query_id", "percent AS query_percent"
    )
    return skew_aware_join(recommendations, query_percentages, "query_id").select(
        *recommendations.columns[:-1], "query_percent", "percent"
    )


def recommend_hybrid(
    matches: DataFrame, corpus: Corpus, rated_games: DataFrame, k: int
) -> DataFrame:
    """Recommend the ``rated_games`` most similar in metadata and description, re-ranked by descending rating."""
    vectors = corpus.vectors(BLOCKS)
    neighbors = to_neighbor_lists(
        find_nearest_neighbors(
            filter_to_games(vectors, matched_game_ids(matches)),
            filter_to_games(vectors, rated_games.select("appid")),
            DOT,
            k,
        )
    )
    recommendations = build_recommendations(
        matches, neighbors, rated_games.select("appid", "name", "rating_percentage")
    )
    return top_k(
        recommendations, ["query_no"], [F.desc("rating_percentage"), "item_id"], k
    )


def recommend_from_other_studios(
    matches: DataFrame, corpus: Corpus, games: DataFrame, k: int
) -> DataFrame:
    """Recommend the games most similar in metadata, excluding any that share a studio with the requested game."""
    studio_labels = games.select(
        F.col("appid").alias("id"), _exclusion_labels(list_pieces("developer"))
    )
    vectors = checkpoint(corpus.vectors((META,)).join(studio_labels, "id"))
    return build_recommendations(
        matches,
        to_neighbor_lists(
            find_nearest_neighbors(
                filter_to_games(vectors, matched_game_ids(matches)), vectors, DOT, k
            )
        ),
        corpus.names,
    )


def recommend_for_title_lists(matches: DataFrame, corpus: Corpus, k: int) -> DataFrame:
    """For each ``list_id``, rank games outside the list by their summed metadata dot product with the games in it."""
    term_counts = corpus.counts(META)
    distinct_members = checkpoint(
        matches.dropna(subset="query_id")
        .selectExpr("list_id AS id", "query_id AS appid")
        .distinct()
    )
    list_sizes = stage(
        distinct_members.groupBy("id").agg(F.count("*").alias("chosen_games"))
    )
    members = skew_aware_join(distinct_members, list_sizes, "id")
    # The dot product is linear, so each list can be queried as the single sum of its games' vectors.
    member_terms = skew_aware_join(
        members, term_counts.join(members.select("appid").distinct(), "appid"), "appid"
    )
    profiles = member_terms.groupBy("id", "chosen_games", "term").agg(
        F.sum("term_count").alias("weight")
    )

    is_short = F.col("chosen_games") <= Limits.of(matches.sparkSession).pack_rows
    neighbors = _search_for_lists(
        profiles.filter(is_short), members.filter(is_short), corpus, k
    )
    if not list_sizes.frame.filter(~is_short).isEmpty():
        neighbors = neighbors.unionByName(
            _score_long_lists(
                profiles.filter(~is_short), members.filter(~is_short), corpus, k
            )
        )
    enriched = skew_aware_join(
        neighbors, corpus.names.toDF("neighbor_id", "name"), "neighbor_id"
    ).join(list_sizes.frame, "id")
    return enriched.selectExpr(
        "id AS list_id",
        "chosen_games",
        "rank",
        "neighbor_id AS item_id",
        "name",
        "score",
    )


def keyword_search(
    requests: DataFrame, corpus: Corpus, stop_words: WordList, k: int
) -> DataFrame:
    """For each request, rank games by the summed weight of the title's terms across both feature blocks."""
    keywords = remove_listed_words(
        requests, "keywords", F.array_distinct(terms(F.lower("title"))), stop_words
    )
    query_terms = keywords.select("query_no", F.explode("keywords"), F.lit(1)).toDF(
        "id", "feature", "weight"
    )
    features = corpus.features().selectExpr("appid AS id", "term AS feature", "weight")
    matched_features = skew_aware_join(
        features, query_terms.select("feature").distinct(), "feature"
    )
    queries = pack_vectors(query_terms)
    items = pack_vectors(
        matched_features.groupBy("id", "feature").agg(F.sum("weight").alias("weight"))
    )

    neighbors = find_nearest_neighbors(
        queries, items, DOT, k, floor=MIN_POSITIVE_SCORE, itself="keep"
    ).join(queries.select("id", "features"), "id")
    return skew_aware_join(
        neighbors,
        items.selectExpr("id AS neighbor_id", "features AS held"),
        "neighbor_id",
    ).selectExpr(
        "id AS query_no",
        "rank",
        "neighbor_id AS item_id",
        "bigint(size(array_intersect(features, held))) AS matched_terms",
        "score",
    )


def explain(neighbors: DataFrame, features: DataFrame, count: int) -> DataFrame:
    """Return the shared features that contribute most to the dot product of each pair in ``neighbors``.

    A shared metadata term contributes at least 1 and wins ties, while a description term contributes at most 1. The
    larger description vectors are therefore joined only for pairs that share fewer than ``count`` metadata terms.
    """
    pairs = checkpoint(
        neighbors.selectExpr("appid AS query_id", "neighbor_id AS item_id")
    )
    metadata_contributions = checkpoint(
        _top_term_contributions(pairs, features.filter(F.col("block") == META), count)
    )
    complete_pairs = metadata_contributions.filter(F.col("term_rank") == count).select(
        *pairs.columns
    )
    remaining_contributions = _top_term_contributions(
        checkpoint(pairs.join(complete_pairs, pairs.columns, "left_anti")),
        features,
        count,
    )
    return metadata_contributions.join(
        complete_pairs, pairs.columns, "left_semi"
    ).unionByName(remaining_contributions)


def _top_term_contributions(
    pairs: DataFrame, features: DataFrame, count: int
) -> DataFrame:
    game_ids = pairs.select(
        F.explode(F.array("query_id", "item_id")).alias("appid")
    ).distinct()
    weight_map = F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws(" ", "block", "term"), "weight"))
    )
    game_weights = stage(
        size_aware_join(features, game_ids, "appid").groupBy("appid").agg(weight_map)
    )
    query_weights = pairs.join(game_weights.frame.toDF("query_id", "ours"), "query_id")
    pair_weights = skew_aware_join(
        query_weights,
        game_weights.derive(game_weights.frame.toDF("item_id", "theirs")),
        "item_id",
    )

    def build_contribution(feature: Column) -> Column:
        return F.struct(
            (-F.round(F.col("ours")[feature] * F.col("theirs")[feature], 6)).alias(
                "loss"
            ),
            feature.alias("name"),
        )

    contributions = F.transform(
        F.array_intersect(F.map_keys("ours"), F.map_keys("theirs")), build_contribution
    )
    return pair_weights.select(
        "query_id",
        "item_id",
        F.posexplode(F.slice(F.sort_array(contributions), 1, count)),
    ).selectExpr(
        "query_id",
        "item_id",
        "bigint(pos + 1) AS term_rank",
        "split_part(col.name, ' ', 1) AS block",
        "split_part(col.name, ' ', 2) AS term",
        "abs(col.loss) AS contribution",
    )


def find_diverted_requests(
    requests: DataFrame, games: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """For each ``dataset``, return the requests that cannot be resolved to their best match in the full catalog.

    ``meant`` and ``meant_score`` describe the catalog match, and ``reason`` says why the dataset excludes it. ``match``
    and ``score`` describe the best match within the dataset. Either match may be null. Only these requests are
    matched a second time.
    """
    game_statuses = checkpoint(games.select("appid", "name").join(exclusions, "appid"))
    resolved = best_match(
        requests.select("query_no", "title"),
        "title",
        prepare_match_candidates(game_statuses, "name"),
    )
    catalog_matches = checkpoint(
        resolved.selectExpr(
            "query_no", "title", "match AS meant", "score AS meant_score"
        )
    )

    def match_in_dataset(dataset: str) -> DataFrame:
        diverted = catalog_matches.withColumn(
            "reason", F.col(f"meant.{dataset}_status")
        ).filter("reason IS DISTINCT FROM 'kept'")
        fallback_requests = diverted.withColumn(
            "sought", F.when(F.col("meant").isNotNull(), F.col("title"))
        )
        return best_match(
            fallback_requests,
            "sought",
            title_candidates(game_statuses.filter(f"{dataset}_status = 'kept'")),
        )

    return union_with_label(
        "dataset",
        map_concurrently(games.sparkSession, ("content", "rating"), match_in_dataset),
    )


def _exclusion_labels(values: Column) -> Column:
    return F.sort_array(F.transform(values, lambda value: F.xxhash64(value))).alias(
        "labels"
    )


def _search_for_lists(
    profiles: DataFrame, members: DataFrame, corpus: Corpus, k: int
) -> DataFrame:
    """Find each list's nearest neighbours, using game ids as exclusion labels to filter out its own members."""
    list_labels = members.groupBy("id").agg(_exclusion_labels(F.collect_list("appid")))
    queries = pack_vectors(profiles.select("*", feature_name(F.lit(META)))).join(
        list_labels, "id"
    )
    game_labels = (
        members.select(F.col("appid").alias("id"))
        .distinct()
        .select("id", _exclusion_labels(F.array("id")))
    )
    items = (
        corpus.vectors((META,))
        .join(game_labels, "id", "left")
        .withColumn("labels", F.coalesce("labels", F.array()))
    )
    return find_nearest_neighbors(checkpoint(queries), items, DOT, k, itself="keep")


def _score_long_lists(
    profiles: DataFrame, members: DataFrame, corpus: Corpus, k: int
) -> DataFrame:
    """Score lists that are too long to pack into one row by joining on term.

    Games that share no term with a list score 0, so only the lowest ids among them can rank. The list's size plus
    ``k`` of the lowest ids are added as padding, which leaves enough candidates once its members are excluded.
    """
    shared_terms = skew_aware_join(
        corpus.counts(META), profiles.select("id", "term", "weight"), "term"
    )
    list_sizes = members.select("id", "chosen_games").distinct()
    padding_positions = list_sizes.selectExpr(
        "id", f"explode(sequence(0L, chosen_games + {k - 1})) AS place"
    )
    padding = skew_aware_join(
        padding_positions,
        with_row_number(corpus.games.select("appid"), ["appid"], "place"),
        "place",
    )
    contributions = shared_terms.selectExpr(
        "id", "appid", "double(weight) * term_count AS part"
    )
    contributions = contributions.union(padding.selectExpr("id", "appid", "0D"))
    scores = contributions.groupBy("id", "appid").agg(F.sum("part").alias("score"))
    candidates = scores.join(members, ["id", "appid"], "left_anti")
    return top_k_neighbors(
        candidates.withColumnRenamed("appid", "neighbor_id"), k, DOT.sign
    )
