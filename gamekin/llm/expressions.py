"""Helpers for building column expressions."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]


def collection_literal(value: list | dict, schema: str) -> Column:
    """Encode a collection as a single literal, so that planning cost is independent of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
