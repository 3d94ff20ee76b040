"""Fuzzy string joins.

The *fuzzy score* of two strings is 200 times the length of their longest common subsequence divided by their total
length, computed on lower-cased code points and rounded half to even: 100 for equal strings and 0 for strings with no
common character. Null and empty strings never match. Each distinct pair is scored once, regardless of duplicates.

There are three lossless ways to generate candidates. A high-scoring match must contain one of a few segments of the
other string unchanged (Li, Deng, Wang and Feng, "Pass-Join", 2011), which leaves very few candidates. A medium-scoring
match must share a rare bigram at a nearby position (``gamekin.operators.grams``). Any match must have similar
character counts, which prunes whole blocks (``gamekin.operators.envelopes``). When the shuffle would cost more than
pruning saves, the blocks are stored once and compared exhaustively.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gamekin import effort
from gamekin.functions.alignment import (
    longest_match,
    max_indel_distance,
    shortest_match,
)
from gamekin.kernels.subsequence import matches_in_tile
from gamekin.operators import grams, minhash
from gamekin.operators.envelopes import compare_in_envelopes, rows_per_envelope
from gamekin.operators.joins import skew_aware_join, expand_pairs
from gamekin.operators.search import weighted_sample
from gamekin.operators.stacking import union_all
from gamekin.operators.tiles import (
    Kernel,
    compare_by_key,
    compare_directly,
    compare_in_groups,
    should_route_by_signature,
)
from gamekin.sources.workspace import Staged, checkpoint, stage

MIN_SCORE = 60
# At or above this score, segments are long enough to be selective.
HIGH_SCORE_THRESHOLD = 88
# At or above this score, character counts alone prune nearly all pairs.
MEDIUM_SCORE_THRESHOLD = 74
# Longer strings would need too many segment probes, so they are routed by character counts.
MAX_SEGMENTED_LENGTH = 64
# Cost of routing one left and one right string, measured in signatures.
PROBE_COST, POSTING_COST = 8, 1
# Cost of sending a string to one block: one shuffle to fetch its row and another to reach the tile.
VISIT_COST = 2
# Target recall of the approximate search, measured on best matches that score at least RECALL_SCORE.
RECALL, RECALL_SCORE = 0.98, 80


def fuzzy_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Join rows whose strings score at least ``min_score``, returning all columns of both sides and ``score``."""
    left_keyed = _with_join_key(left, left_col, "_ours")
    right_keyed = _with_join_key(right, right_col, "_theirs")
    matches = _find_matches(
        _distinct_keys(left_keyed, "_ours"),
        _distinct_keys(right_keyed, "_theirs"),
        min_score,
    )
    pairs = matches.toDF("_ours", "_theirs", "score")
    return expand_pairs(pairs, left_keyed, "_ours", right_keyed, "_theirs").select(
        *left.columns, *right.columns, "score"
    )


def fuzzy_self_join(
    df: DataFrame, key_col: str, text_col: str, min_score: int
) -> DataFrame:
    """Return row pairs scoring at least ``min_score``. Columns end in ``_a`` for the lower key, else ``_b``."""
    keyed = _with_join_key(df.select(key_col, text_col), text_col, "_text")
    texts = _distinct_keys(keyed, "_text")
    matches = _find_matches(texts, texts, min_score, mirrored=True).filter("text != id")
    fuzzy_pairs = matches.select(
        F.least("text", "id"), F.greatest("text", "id"), "score"
    ).distinct()
    exact_pairs = (
        keyed.groupBy("_text")
        .count()
        .filter("count > 1")
        .selectExpr("_text", "_text", "100L")
    )
    pairs = fuzzy_pairs.union(exact_pairs).toDF("_ours", "_theirs", "score")

    members = keyed.select("_text", F.struct(key_col, text_col))
    expanded = expand_pairs(
        pairs,
        members.toDF("_ours", "one"),
        "_ours",
        members.toDF("_theirs", "other"),
        "_theirs",
    )
    sides = {"a": F.least("one", "other"), "b": F.greatest("one", "other")}
    columns = [
        side[name].alias(f"{name}_{suffix}")
        for name in (key_col, text_col)
        for suffix, side in sides.items()
    ]
    return expanded.filter("_ours != _theirs OR one < other").select(*columns, "score")


def prepare_match_candidates(df: DataFrame, text_col: str) -> Staged:
    """Stage candidates for reuse across ``best_match`` calls. Ties resolve to the row that sorts first."""
    by_text = _with_join_key(df, text_col, "_text").groupBy(F.col("_text").alias("id"))
    return stage(
        by_text.agg(
            F.min(F.struct(*df.columns)).alias("match"), F.count("*").alias("ties")
        )
    )


def best_match(
    df: DataFrame, text_col: str, candidates: Staged, min_score: int = MIN_SCORE
) -> DataFrame:
    """Add each row's best candidate as the struct ``match``, along with its ``score`` and the number of ``ties``.

    If no candidate reaches ``min_score``, ``match`` and ``score`` are null and ``ties`` is 0.
    """
    queries = _distinct_keys(_with_join_key(df, text_col, "_text"), "_text")
    # Try high thresholds first: most queries have a strong match, which is cheap to find and ends their search.
    resolved = []
    for threshold, should_run in (
        (HIGH_SCORE_THRESHOLD, _should_use_segments),
        (MEDIUM_SCORE_THRESHOLD, _should_sort),
    ):
        if threshold > min_score and should_run(queries, candidates):
            resolved.append(
                checkpoint(_find_best_matches(queries, candidates, threshold))
            )
            queries = stage(
                queries.frame.join(
                    resolved[-1].selectExpr("text AS id").distinct(), "id", "left_anti"
                )
            )
    return _with_best_match(
        df,
        text_col,
        union_all(
            [*resolved, _find_matches(queries, candidates, min_score, best_only=True)]
        ),
    )


def approximate_best_match(
    df: DataFrame, text_col: str, candidates: Staged, min_score: int = MIN_SCORE
) -> DataFrame:
    """Approximate ``best_match`` at a lower cost per query. Low-scoring best matches may be missed.

    Each query is compared with nearby candidates in a MinHash LSH forest of trigrams. Exact matches are always found.
    Trees are added until ``RECALL`` is reached on a sample whose best matches are computed exactly. The sample is
    weighted towards frequent strings, where a miss would affect many rows, and its matches are included in the result.
    """
    query_counts = checkpoint(
        _with_join_key(df, text_col, "_text")
        .groupBy(F.col("_text").alias("id"))
        .count()
    )
    exact_matches = candidates.frame.join(query_counts, "id", "left_semi").selectExpr(
        "id AS text", "*", "100L AS score"
    )
    unmatched_counts = stage(query_counts.join(candidates.frame, "id", "left_anti"))
    unmatched = unmatched_counts.derive(unmatched_counts.frame.select("id"))
    sample = weighted_sample(unmatched_counts, "count")
    ground_truth = checkpoint(
        _find_matches(sample, candidates, max(min_score, RECALL_SCORE), best_only=True)
    )

    token_sets = unmatched.frame.unionByName(candidates.frame.select("id")).withColumn(
        "tokens", _trigram_hashes("id")
    )
    true_pairs = (
        ground_truth.groupBy("text")
        .agg(F.max(F.struct("score", "id"))["id"])
        .toDF("id", "neighbor_id")
    )
    forest = minhash.build_lsh_forest_for_recall(
        token_sets, unmatched.rows + candidates.rows, true_pairs, RECALL
    )
    buckets = forest.selectExpr("id", "bucket AS group").hint("merge")
    query_buckets, candidate_buckets = (
        stage(side.frame.join(buckets, "id")) for side in (unmatched, candidates)
    )
    lsh_matches = compare_in_groups(
        unmatched,
        query_buckets,
        candidate_buckets,
        _make_kernel(candidates, min_score, best_only=True),
    )
    return _with_best_match(
        df,
        text_col,
        exact_matches.unionByName(lsh_matches.unionByName(ground_truth).distinct()),
    )


def _trigram_hashes(text_col: str) -> Column:
    padded = F.concat(F.lit("  "), text_col, F.lit("  "))
    return F.transform(
        F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1),
        lambda trigram: F.xxhash64(trigram),
    )


def _with_join_key(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    return df.filter(F.col(text_col) != "").withColumn(key_col, F.lower(text_col))


def _distinct_keys(df: DataFrame, key_col: str) -> Staged:
    return stage(df.select(F.col(key_col).alias("id")).distinct())


def _with_best_match(df: DataFrame, text_col: str, matches: DataFrame) -> DataFrame:
    per_score = matches.groupBy("text", "score").agg(
        F.min("match").alias("match"), F.sum("ties").alias("ties")
    )
    best = per_score.groupBy(F.col("text").alias("_text")).agg(
        F.max(F.struct("score", "match", "ties")).alias("_best")
    )
    joined = skew_aware_join(
        df.withColumn("_text", F.lower(text_col)), best, "_text", "left"
    )
    ties = F.coalesce("_best.ties", F.lit(0)).alias("ties")
    return joined.select(*df.columns, "_best.match", "_best.score", ties)


def _find_best_matches(
    queries: Staged, candidates: Staged, min_score: int
) -> DataFrame:
    """Return matches scoring at least ``min_score``, including either all or none of each query's best matches."""
    if min_score < HIGH_SCORE_THRESHOLD and grams.should_build_index(
        queries, candidates
    ):
        return grams.find_best_matches(
            queries,
            candidates,
            min_score,
            _make_kernel(candidates, min_score, best_only=True),
        )
    return _find_matches(queries, candidates, min_score, best_only=True)


def _find_matches(
    left: Staged, right: Staged, min_score: int, *, best_only=False, mirrored=False
) -> DataFrame:
    """Return each match's left ``text``, right row and ``score``. With ``mirrored``, pairs may be in either order."""
    kernel = _make_kernel(right, min_score, best_only)

    def compare_blocks(left_side: Staged, right_side: Staged) -> DataFrame:
        if _should_use_envelopes(left_side, right_side, min_score):
            return compare_in_envelopes(left_side, right_side, min_score, kernel)
        return compare_directly(
            left_side, right_side, kernel, mirrored=mirrored and left_side is right_side
        )

    if min_score < HIGH_SCORE_THRESHOLD or not _should_use_segments(left, right):
        return compare_blocks(left, right)
    segments = _SegmentKeys(min_score)
    length = F.length("id")
    probes = checkpoint(segments.probes(left.frame, mirrored))
    postings = segments.postings(right.frame)
    short_matches = compare_by_key(
        left, right, probes, postings, kernel, others_only=mirrored
    ).distinct()
    long_candidates = right.frame.filter(
        longest_match(length, segments.score) > MAX_SEGMENTED_LENGTH
    )
    return short_matches.unionByName(
        compare_blocks(
            stage(left.frame.filter(length > MAX_SEGMENTED_LENGTH)),
            stage(long_candidates),
        )
    )


def _should_use_segments(left: Staged, right: Staged) -> bool:
    return should_route_by_signature(
        left, right, PROBE_COST * left.rows + POSTING_COST * right.rows
    )


def _should_sort(left: Staged, right: Staged) -> bool:
    return should_route_by_signature(left, right, (left.rows + right.rows) / 2)


def _should_use_envelopes(left: Staged, right: Staged, min_score: int) -> bool:
    """Return whether envelope pruning is worth its shuffle cost.

    Below ``HIGH_SCORE_THRESHOLD``, each string is sent to most blocks, so the shuffled data exceeds the input.
    """
    block_visits = (
        0
        if min_score >= HIGH_SCORE_THRESHOLD
        else left.rows * right.rows / rows_per_envelope(right)
    )
    return should_route_by_signature(
        left, right, (left.rows + right.rows) / 2 + VISIT_COST * block_visits
    )


def _make_kernel(right: Staged, min_score: int, best_only: bool) -> Kernel:
    if not 1 <= min_score <= 100:
        raise ValueError(f"min_score must be between 1 and 100, not {min_score}")
    schema = StructType(
        [
            StructField("text", StringType()),
            *right.frame.schema,
            StructField("score", LongType()),
        ]
    )
    return Kernel(
        partial(
            matches_in_tile,
            min_score=min_score,
            best_only=best_only,
            count=effort.make_work_counter(),
        ),
        schema,
    )


class _SegmentKeys:
    """Builds Pass-Join segment keys for short strings at a score threshold. A string's ``level`` is its length."""

    def __init__(self, min_score: int):
        self.score = F.lit(min_score)

    def postings(self, texts: DataFrame) -> DataFrame:
        """Return one index posting for each segment of each string."""
        texts = texts.select("id", F.length("id").alias("length"))
        segments = self._segments(
            texts.filter(
                shortest_match(F.col("length"), self.score) <= MAX_SEGMENTED_LENGTH
            )
        )
        return segments.select(
            "id", self._segment_key(F.col("start")), F.col("length").alias("level")
        )

    def probes(self, texts: DataFrame, mirrored: bool) -> DataFrame:
        """Return a probe for each candidate length and each position where a segment could be intact.

        If two strings differ by ``edits`` insertions or deletions, then for some ``segment`` index up to that number,
        exactly ``segment`` edits occur before it and none inside it. Each of those edits shifts it by one character.
        """
        query_length = F.length("id")
        length = F.col("length")
        segment = F.col("segment")
        shift = F.col("shift")
        lengths = F.sequence(
            shortest_match(query_length, self.score),
            query_length if mirrored else longest_match(query_length, self.score),
        )
        with_lengths = texts.filter(query_length <= MAX_SEGMENTED_LENGTH).withColumn(
            "length", F.explode(lengths)
        )
        start = F.col("start") + shift
        return (
            self._segments(with_lengths)
            .withColumn("shift", F.explode(F.sequence(-segment, segment, F.lit(2))))
            .filter(
                segment + F.abs(query_length - length - shift)
                <= max_indel_distance(query_length + length, self.score)
            )
            .filter((start >= 0) & (start + F.col("width") <= query_length))
            .select(
                "id",
                self._segment_key(start),
                length.alias("low"),
                length.alias("high"),
            )
        )

    def _segments(self, df: DataFrame) -> DataFrame:
        """Split ``length`` characters into one more segment than the maximum number of edits in a match."""
        length = F.col("length")
        segment = F.col("segment")
        num_segments = (
            max_indel_distance(length + longest_match(length, self.score), self.score)
            + 1
        )
        start, end = (
            F.floor(index * length / num_segments).cast("int")
            for index in (segment, segment + 1)
        )
        segments = df.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), num_segments - 1))
        )
        return segments.withColumns({"start": start, "width": end - start})

    @staticmethod
    def _segment_key(start: Column) -> Column:
        return F.xxhash64(
            "length", "segment", F.substr("id", start + 1, "width")
        ).alias("key")
