"""Topic modelling of descriptions with probabilistic latent semantic analysis (Hofmann, 1999).

Every iteration uses all games and all terms. Both model factors, the game-topic and term-topic weights, are stored as
DataFrames. TF-IDF weighting prevents common terms from dominating rare ones.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.functions.names import string_array
from gamekin.operators.linear import (
    as_matrix,
    per_output_array,
    transpose_multiply,
    approximate_kmeans,
    sum_per_output,
)
from gamekin.operators.ranking import top_k
from gamekin.plans.features import TEXT, Corpus
from gamekin.sources.workspace import checkpoint, stage

NUM_ITERATIONS = 6
# Fraction of a game's initial weight spread uniformly over all topics. The rest goes to its k-means cluster.
INITIAL_SMOOTHING = 0.3
# Weight of the catalog-wide topic prior in each game's distribution. A description's total weight is at least 1.
PRIOR_WEIGHT = 0.1
NUM_LABEL_TERMS = 5


def topic_distributions(corpus: Corpus, count: int) -> DataFrame:
    """Return ``(appid, topic_id, share, top_terms)`` for every game and up to ``count`` topics.

    Each game's shares sum to 1. ``top_terms`` labels a topic with its highest-weighted terms. Games without
    description terms get the catalog-wide distribution.
    """
    matrix = as_matrix(corpus.weights(TEXT).toDF("id", "feature", "weight"))
    initial_mixture = per_output_array(
        f"int(cluster = {{0}}) * {1 - INITIAL_SMOOTHING}D + {INITIAL_SMOOTHING / count}D",
        count,
    )
    game_topics = stage(
        approximate_kmeans(matrix, count).select("id", initial_mixture.alias("mix"))
    )
    term_topics = stage(transpose_multiply(matrix, game_topics, count))

    for _ in range(NUM_ITERATIONS):
        topic_totals = np.maximum(
            sum_per_output(term_topics.frame, "loadings[{0}]", count), 1e-300
        )
        entries = matrix.joined(by_own=game_topics, by_other=term_topics)
        entries = entries.withColumn(
            "odds",
            per_output_array("mix[{0}] * loadings[{0}] / {1}", count, topic_totals),
        )
        entries = entries.withColumn(
            "unit",
            F.expr(f"weight / ({' + '.join(f'odds[{i}]' for i in range(count))})"),
        )
        grouped = entries.groupingSets([["id"], ["feature"]], "id", "feature")
        sums = checkpoint(
            grouped.agg(per_output_array("sum(unit * odds[{0}])", count).alias("sums"))
        )
        game_topics = game_topics.derive(
            sums.filter("id IS NOT NULL").selectExpr("id", "sums AS mix")
        )
        term_topics = term_topics.derive(
            sums.filter("id IS NULL").selectExpr("feature", "sums AS loadings")
        )

    topic_totals = sum_per_output(term_topics.frame, "loadings[{0}]", count) + 1e-9
    smoothed = per_output_array(
        "coalesce(mix[{0}], 0D) + {1}",
        count,
        PRIOR_WEIGHT * topic_totals / topic_totals.sum(),
    )
    mixtures = corpus.ids.join(game_topics.frame, "id", "left").select(
        "id", smoothed.alias("mix")
    )
    total = F.aggregate("mix", F.lit(0.0), lambda acc, x: acc + x).alias("total")
    return (
        mixtures.select("*", total)
        .select("id", "total", F.posexplode("mix"))
        .select(
            F.col("id").alias("appid"),
            F.col("pos").cast("long").alias("topic_id"),
            (F.col("col") / F.col("total")).alias("share"),
            string_array(_topic_labels(term_topics.frame, count))[F.col("pos")].alias(
                "top_terms"
            ),
        )
    )


def _topic_labels(term_topics: DataFrame, count: int) -> list[str]:
    exploded = term_topics.select(
        "feature", F.posexplode("loadings").alias("topic", "weight")
    )
    top_terms = top_k(
        exploded, ["topic"], [F.desc("weight"), "feature"], NUM_LABEL_TERMS
    )
    sorted_rows = sorted(top_terms.select("topic", "rank", "feature").collect())
    return [
        " ".join(row.feature for row in sorted_rows if row.topic == topic)
        for topic in range(count)
    ]
