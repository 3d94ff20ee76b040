"""Helpers for safely using data-derived names in query plans."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Sequence[str]) -> Column:
    """Return an ``array<string>`` literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")
