"""Best-match search for misspelled strings using a positional bigram index.

A string of length n, padded at both ends, has n + 1 bigrams. A deletion destroys at most two bigrams, an insertion
destroys at most one, and each shifts the remaining bigrams by one position (Ukkonen, "Approximate string-matching
with q-grams and maximal matches", 1992). A score threshold bounds both kinds of edit, and therefore the number of
destroyed bigrams. A query only needs to probe one more bigram than that bound. It uses its rarest bigrams, each
within a window around its position.

The threshold is a per-query lower bound: the best score found by first probing the query's few rarest bigrams. The
higher that score, the fewer lengths, bigrams and positions remain to be searched.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekin.functions.alignment import (
    min_lcs_length,
    length_bucket,
    longest_match,
    shortest_match,
)
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.tiles import Kernel, compare_by_key, should_route_by_signature
from gamekin.sources.workspace import Staged, checkpoint, stage

# Number of bigrams probed per length class in the initial pass.
INITIAL_PROBE_BIGRAMS = 5
LENGTH_CLASSES_PER_DOUBLING = 4
# Longer strings have too many common bigrams to benefit from the index.
MAX_INDEXED_LENGTH = 64
# Cost of routing one query and one indexed string, measured in signatures.
PROBE_COST, POSTING_COST = 100, 20


def should_build_index(queries: Staged, candidates: Staged) -> bool:
    """Return whether there are enough queries to justify indexing the candidates."""
    return should_route_by_signature(
        queries, candidates, PROBE_COST * queries.rows + POSTING_COST * candidates.rows
    )


def find_best_matches(
    queries: Staged, candidates: Staged, min_score: int, kernel: Kernel
) -> DataFrame:
    """Return the kernel's output rows, which include either all or none of each query's best matches.

    A query gets none if it is too long or the initial pass finds no match. ``min_score`` must be at least 68, since
    a weaker match may have no intact bigram.
    """
    short_queries = stage(
        queries.frame.filter(F.length("id") <= MAX_INDEXED_LENGTH).withColumn(
            "floor", F.lit(min_score)
        )
    )
    indexed = candidates.frame.filter(
        F.length("id") <= longest_match(F.lit(MAX_INDEXED_LENGTH), F.lit(min_score))
    )
    postings = _explode_bigrams(
        indexed.select(
            "id",
            length_bucket(F.length("id"), LENGTH_CLASSES_PER_DOUBLING).alias("class"),
        )
    )
    postings = postings.select("id", "key", F.col("place").alias("level"))

    posting_counts = postings.groupBy("key").agg(F.count("*").alias("holders"))
    query_bigrams = skew_aware_join(
        _explode_bigrams(_with_edit_bounds(short_queries.frame)),
        posting_counts,
        "key",
        "left",
    )
    rarest_first = Window.partitionBy("id", "class").orderBy("holders", "place")
    probe_rank = F.row_number().over(rarest_first)
    is_initial = F.count("holders").over(rarest_first) <= INITIAL_PROBE_BIGRAMS
    lookups = checkpoint(
        query_bigrams.withColumns({"turn": probe_rank, "is_first": is_initial}).filter(
            "holders > 0"
        )
    )
    compare = partial(
        compare_by_key, right=candidates, postings=postings, kernel=kernel, windows=True
    )
    initial_matches = checkpoint(
        compare(short_queries, probes=_build_probes(lookups.filter("is_first")))
    )

    score_bounds = stage(
        initial_matches.groupBy(F.col("text").alias("id")).agg(
            F.max("score").alias("floor")
        )
    )
    remaining = lookups.filter("NOT is_first").drop("deleted", "inserted", "broken")
    probes = checkpoint(
        _build_probes(
            remaining.join(
                _with_edit_bounds(score_bounds.frame).hint("merge"), ["id", "class"]
            )
        )
    )
    return initial_matches.unionByName(compare(score_bounds, probes=probes)).distinct()


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Return one row per bigram position (``place``), with a ``key`` hashed from the length ``class`` and bigram."""
    positions = texts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("id")))
    )
    return positions.withColumn(
        "key", F.xxhash64("class", F.expr("substr(concat('^', id, '$'), place + 1, 2)"))
    )


def _with_edit_bounds(queries: DataFrame) -> DataFrame:
    """Compute edit bounds per query and length class for candidates that score at least ``floor``.

    ``deleted`` and ``inserted`` bound the character edits, and ``broken`` bounds the destroyed bigrams.
    """
    query_length = F.length("id")
    match_length = F.col("length")
    min_score = F.col("floor")
    with_lengths = queries.withColumn(
        "length",
        F.explode(
            F.sequence(
                shortest_match(query_length, min_score),
                longest_match(query_length, min_score),
            )
        ),
    )
    deleted, inserted = (
        length - min_lcs_length(query_length + match_length, min_score)
        for length in (query_length, match_length)
    )
    return with_lengths.groupBy(
        "id", length_bucket(match_length, LENGTH_CLASSES_PER_DOUBLING).alias("class")
    ).agg(
        F.max(deleted).alias("deleted"),
        F.max(inserted).alias("inserted"),
        F.max(2 * deleted + inserted).alias("broken"),
    )


def _build_probes(lookups: DataFrame) -> DataFrame:
    required = lookups.filter("turn <= broken + 1")
    return required.selectExpr(
        "id", "key", "place - deleted AS low", "place + inserted AS high"
    )
