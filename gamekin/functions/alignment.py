"""Length bounds implied by a fuzzy match score. All bounds use integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_unrounded_score(score: Column) -> Column:
    """Return the lowest unrounded score that rounds to ``score``, in units of 1/200."""
    return 2 * score.cast("long") - 1


def shortest_match(length: Column, score: Column) -> Column:
    """Return the minimum length a string needs to reach ``score`` against a string of the given length."""
    return F.ceil(
        length * min_unrounded_score(score) / (400 - min_unrounded_score(score))
    ).cast("int")


def longest_match(length: Column, score: Column) -> Column:
    """Return the maximum length at which a string can reach ``score`` against a string of the given length."""
    return F.least(
        F.floor(
            length * (400 - min_unrounded_score(score)) / min_unrounded_score(score)
        ),
        F.lit(2**31 - 1),
    ).cast("int")


def min_lcs_length(total_length: Column, score: Column) -> Column:
    """Return the minimum LCS length that two strings of combined length ``total_length`` need to reach ``score``."""
    return F.ceil(total_length * min_unrounded_score(score) / 400).cast("int")


def max_indel_distance(total_length: Column, score: Column) -> Column:
    """Return the maximum indel distance at which two strings of combined length ``total_length`` reach ``score``."""
    return F.floor(total_length * (200 - min_unrounded_score(score)) / 200).cast("int")


def length_bucket(length: Column, buckets_per_doubling: int) -> Column:
    """Map a positive length to a non-decreasing log-scale bucket, with ``buckets_per_doubling`` per power of two."""
    return F.floor(F.log2(length + 0.5) * buckets_per_doubling).cast("int")
