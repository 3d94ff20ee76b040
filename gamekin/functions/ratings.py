"""Column expressions for vote count arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_votes(
    positive: Column | str = "positive_ratings",
    negative: Column | str = "negative_ratings",
) -> Column:
    """Return the total vote count, or null if either count is null."""
    return F.try_add(positive, negative)


def positive_share(
    positive: Column | str = "positive_ratings",
    negative: Column | str = "negative_ratings",
) -> Column:
    """Return the fraction of positive votes, from 0 to 1, or null if there are no votes."""
    return F.try_divide(positive, total_votes(positive, negative))


def as_percent(share: Column) -> Column:
    """Convert a fraction to a percentage, rounded half to even at three decimal places."""
    return F.bround(share * 100, 3)
