"""Column expressions for the wide-format tag vote table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamekin.functions.names import quoted


def vote_array(column_groups: Sequence[Sequence[str]]) -> Column:
    """Return an array with the maximum vote count of each column group, treating null as 0."""

    def build_max_expr(columns: Sequence[str]) -> str:
        counts = ", ".join(f"coalesce({quoted(column)}, 0L)" for column in columns)
        return f"greatest({counts})" if len(columns) > 1 else counts

    # A single SQL expression is much faster to build than hundreds of Column objects.
    return (
        F.expr(f"array({', '.join(map(build_max_expr, column_groups))})")
        if column_groups
        else F.array().cast("array<bigint>")
    )
