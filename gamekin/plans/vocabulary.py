"""Vocabulary reports for the catalog."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.concurrency import map_concurrently
from gamekin.operators.ranking import top_k
from gamekin.operators.stacking import union_with_label
from gamekin.plans.features import BLOCKS, TEXT, Corpus

# Maximum capacity of Spark's frequent-items sketch. With capacity n, its error is at most 3.5 / n of the input size.
MAX_SKETCH_TERMS = 1_000_000
SKETCH_ERROR_FACTOR = 3.5
# Per-task sketches are merged in two stages so that no single task receives them all.
NUM_PARTIAL_SKETCHES = 256


def term_statistics(corpus: Corpus) -> DataFrame:
    """Return the vocabularies of both feature blocks as ``(block, term, game_count, occurrences, idf)``."""
    return union_with_label(
        "block", map_concurrently(corpus.spark, BLOCKS, corpus.vocabulary)
    )


def extract_keywords(corpus: Corpus, count: int) -> DataFrame:
    """Return the highest-weighted terms in each description as ``(appid, rank, term, weight)``."""
    rounded = corpus.weights(TEXT).withColumn("weight", F.round("weight", 6))
    return top_k(rounded, ["appid"], [F.desc("weight"), "term"], count).select(
        "appid", "rank", "term", "weight"
    )


def frequent_terms(corpus: Corpus, min_support: float, max_error: float) -> DataFrame:
    """Return ``(term, estimated_games)`` for every term in at least a ``min_support`` fraction of the descriptions.

    No term below ``min_support - max_error`` is returned. Counts come from a fixed-size mergeable sketch, so the long
    tail of the vocabulary is never shuffled.
    """
    bags = corpus.description_bags
    term_counts = corpus.counts(TEXT)
    terms_per_game = bags.frame.agg(F.avg(F.size("bag"))).first()[0] or 0
    required_capacity = max(
        math.ceil(SKETCH_ERROR_FACTOR * terms_per_game / (max_error / 2)), 16
    )
    sketch_capacity = min(required_capacity, MAX_SKETCH_TERMS)
    # Hash-partition the terms across several sketches if one is too small to meet the error bound.
    sketch_group = F.pmod(
        F.xxhash64("term"), F.lit(math.ceil(required_capacity / sketch_capacity))
    ).alias("group")
    sketches = term_counts.groupBy(
        sketch_group, F.spark_partition_id() % NUM_PARTIAL_SKETCHES
    ).agg(F.expr(f"approx_top_k_accumulate(term, {sketch_capacity}) AS sketch"))
    merged = sketches.groupBy("group").agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_capacity}) AS sketch")
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {sketch_capacity}))"
    )
    return estimates.toDF("term", "estimated_games").filter(
        F.col("estimated_games") >= (min_support - max_error / 2) * bags.rows
    )
