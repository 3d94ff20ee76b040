"""Required schemas of the input tables. Extra columns are allowed and passed through."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

GAMES = (
    "appid bigint, name string, english bigint, developer string, steamspy_tags string, "
    "positive_ratings bigint, negative_ratings bigint"
)
DESCRIPTIONS = "steam_appid bigint, about_the_game string"
TAG_VOTES = "appid bigint"
RESPONSES = "response_id bigint, appid bigint, fetched_at timestamp_ntz, body string"
REQUESTS = "query_no bigint, list_id bigint, requested_at timestamp_ntz, title string"
LISTING_UPDATES = (
    "update_id bigint, appid bigint, changed_at timestamp_ntz, csv_text string"
)
TAG_MAPPING = "raw_tag string, tag string"
PHRASES = "priority bigint, phrase string"
STOP_WORDS = "word string"
EMBEDDINGS = "vec_id bigint, embedding array<double>"
CONTENT_DATASET = (
    "appid bigint, name string, developer string, steamspy_tags string, positive_ratings bigint, "
    "negative_ratings bigint, about_the_game string, recommendation_info string"
)

_TYPE_FAMILIES = (IntegralType, FractionalType, TimestampType | TimestampNTZType)


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def require_columns(source: str, actual: list[str], required: list[str]) -> None:
    """Raise ``SchemaError`` listing any ``required`` columns that are missing from ``actual``."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise SchemaError(f"{source} has no column {', '.join(missing)}")


def require_schema(source: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` unless every expected column is present with a type of the same family."""
    require_columns(source, actual.names, expected.names)
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _is_same_type_family(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(f"In {source}, {'; '.join(mismatches)}")


def _is_same_type_family(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_same_type_family(actual.elementType, expected.elementType)
    return actual == expected or any(
        isinstance(actual, f) and isinstance(expected, f) for f in _TYPE_FAMILIES
    )
