"""Per-tag rating statistics for games that meet the minimum rating count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.operators.ranking import top_k
from gamekin.plans.datasets import rating_dataset
from gamekin.plans.tags import explode_game_tags

# Accuracy for percentile_approx. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def best_rated_by_tag(games: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` games per tag by positive share, among games with enough ratings."""
    ranked = top_k(
        _ratings_by_tag(games), ["tag"], [F.desc("rating_percentage"), "appid"], count
    )
    return ranked.select(
        "tag", "rank", "appid", "name", "total_ratings", "rating_percentage"
    )


def rating_quantiles(games: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return ``(tag, percent, game_count, share)``, using a mergeable sketch to avoid sorting a tag in one task."""
    shares = F.percentile_approx(
        "rating_percentage",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    per_tag = (
        _ratings_by_tag(games)
        .groupBy("tag")
        .agg(F.count("*").alias("game_count"), shares.alias("share"))
    )
    with_percentiles = per_tag.withColumn(
        "percent", F.lit(list(percentiles)).cast("array<bigint>")
    )
    quantiles = with_percentiles.select(
        "tag", "game_count", F.inline(F.arrays_zip("percent", "share"))
    )
    return quantiles.select("tag", "percent", "game_count", "share")


def _ratings_by_tag(games: DataFrame) -> DataFrame:
    return explode_game_tags(rating_dataset(games, keep=["steamspy_tags"]))
