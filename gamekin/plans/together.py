"""Item-to-item similarity from the co-occurrence of games in request lists.

Short lists are exploded directly into game pairs. Long lists may cover much of the catalog, so their games are instead
encoded as vectors over the long lists, and only each game's top-k neighbours by those vectors are added as candidate
pairs. No other game can reach the top k, since short lists can only increase a score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.limits import Limits
from gamekin.metrics import DOT, MIN_POSITIVE_SCORE
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.neighbors import find_nearest_neighbors
from gamekin.operators.search import top_k_neighbors
from gamekin.operators.vectors import pack_vectors
from gamekin.sources.workspace import checkpoint, stage

# A co-occurring pair's score can round to zero only if one of its games appears in more than this many lists.
FAINT_FROM_LISTS = 2_000_000


def cooccurrence_neighbors(matches: DataFrame, k: int) -> DataFrame:
    """Return ``(appid, rank, neighbor_id, shared_lists, score)`` from matched requests' ``list_id`` and ``query_id``.

    The score is the number of lists containing both games divided by the geometric mean of their individual list
    counts, rounded to six decimals. Ties are broken by lowest id, and games that share no list are not ranked.
    """
    memberships = checkpoint(
        matches.selectExpr("list_id", "query_id AS id").dropna().distinct()
    )
    list_counts = stage(memberships.groupBy("id").agg(F.count("*").alias("lists")))
    entries = checkpoint(
        skew_aware_join(
            memberships,
            memberships.groupBy("list_id").agg(F.count("*").alias("games")),
            "list_id",
        )
    )
    is_short = F.col("games") <= Limits.of(matches.sparkSession).paired_rows

    short_lists = (
        entries.filter(is_short)
        .groupBy("list_id")
        .agg(F.collect_list("id").alias("ids"))
    )
    pairs = short_lists.withColumn("id", F.explode("ids")).selectExpr(
        "id", "explode(ids) AS neighbor_id", "1L AS short"
    )
    long_list_entries = skew_aware_join(entries.filter(~is_short), list_counts, "id")
    vectors = pack_vectors(
        long_list_entries.selectExpr(
            "id", "list_id AS feature", "1 / sqrt(lists) AS weight"
        )
    )
    if not vectors.isEmpty():
        pairs = pairs.union(
            _long_list_candidates(long_list_entries, vectors, k).withColumn(
                "short", F.lit(0)
            )
        )
    grouped_pairs = pairs.filter("id != neighbor_id").groupBy("id", "neighbor_id")
    pair_counts = checkpoint(grouped_pairs.agg(F.sum("short").alias("short")))

    long_list_features = F.coalesce("features", F.array())
    game_stats = stage(
        list_counts.frame.join(vectors, "id", "left").select(
            "id", "lists", long_list_features.alias("ours")
        )
    )
    neighbor_stats = game_stats.derive(
        game_stats.frame.toDF("neighbor_id", "their_lists", "theirs")
    )
    pair_stats = skew_aware_join(
        skew_aware_join(pair_counts, game_stats, "id"), neighbor_stats, "neighbor_id"
    )
    cooccurrences = pair_stats.withColumn(
        "shared_lists", F.col("short") + F.size(F.array_intersect("ours", "theirs"))
    )
    score_expr = "round(shared_lists / sqrt(double(lists) * their_lists), 6) AS score"
    ranked = top_k_neighbors(
        cooccurrences.selectExpr("id", "neighbor_id", "shared_lists", score_expr),
        k,
        DOT.sign,
    )
    return ranked.selectExpr(
        "id AS appid", "rank", "neighbor_id", "shared_lists", "score"
    )


def _long_list_candidates(entries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return ``(id, neighbor_id)`` for each game's top long-list neighbours, plus pairs whose score may round to 0."""
    top_pairs = find_nearest_neighbors(
        vectors, vectors, DOT, k, floor=MIN_POSITIVE_SCORE
    ).select("id", "neighbor_id")
    popular_entries = entries.filter(F.col("lists") > FAINT_FROM_LISTS).selectExpr(
        "list_id", "id AS neighbor_id"
    )
    popular_pairs = skew_aware_join(entries, popular_entries, "list_id").select(
        "id", "neighbor_id"
    )
    return top_pairs.union(popular_pairs).union(
        popular_pairs.select("neighbor_id", "id")
    )
