"""Column expressions for parsing vote totals from the review service's JSON responses."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_FIELD = "query_summary"
COUNT_FIELDS = ("num_reviews", "total_positive", "total_negative")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def summary_counts(body: Column) -> Column:
    """Parse the summary's ``COUNT_FIELDS`` into a struct; null unless the body is one valid JSON object with a summary.

    A count is null unless it is a 64-bit integer literal with no quotes, fraction or exponent. A leading byte order
    mark is ignored. For duplicate keys, the last value is used.
    """
    body = F.when(
        body.startswith("\N{BYTE ORDER MARK}"), F.substr(body, F.lit(2))
    ).otherwise(body)

    def extract_counts(summary: Column) -> Column:
        is_integer = {
            name: F.schema_of_variant(summary[name]) == "BIGINT"
            for name in COUNT_FIELDS
        }
        return F.struct(
            *(
                F.when(is_integer[name], summary[name].cast("long")).alias(name)
                for name in COUNT_FIELDS
            )
        )

    # If the last value of a duplicate key has the wrong type, Spark keeps an earlier one. Variants accept any type but
    # are slow to inspect, so use them only for the few bodies that may contain duplicate keys.
    may_have_escaped_key = body.contains("\\u00") & body.rlike(r"\\u00[5-7]")
    duplicate_checks = (
        F.substring_index(body, f'"{name}"', 2) != body
        for name in (SUMMARY_FIELD, *COUNT_FIELDS)
    )
    variants = F.when(
        _parse_summary(body, "string").startswith("{"),
        _parse_summary(body, _counts_schema("variant")),
    )
    variant_counts = F.transform(F.array(variants), extract_counts)[0]
    return F.when(
        reduce(operator.or_, duplicate_checks, may_have_escaped_key), variant_counts
    ).otherwise(_parse_summary(body, _counts_schema("bigint")))


def response_status(reviews: Column, positive: Column, negative: Column) -> Column:
    """Return ``'no_reviews'`` for a delisted game, ``'ok'`` if all three counts are present, else ``'malformed'``."""
    has_all_counts = reviews.isNotNull() & positive.isNotNull() & negative.isNotNull()
    return (
        F.when(reviews == 0, "no_reviews")
        .when(has_all_counts, "ok")
        .otherwise("malformed")
    )


def _parse_summary(body: Column, summary_type: str) -> Column:
    # Spark's parser ignores anything after the first value. Wrapping the body in an array that ends with a sentinel
    # forces it to validate the entire body. The sentinel is the body's hash, which the body itself cannot contain.
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<{SUMMARY_FIELD}: {summary_type}, end: string>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed),
        lambda items: (F.size(items) == 2) & (F.get(items, 1)["end"] == sentinel),
    )
    return F.get(F.get(validated, 0), 0)[SUMMARY_FIELD]


def _counts_schema(data_type: str) -> str:
    return "struct<" + ", ".join(f"{name}: {data_type}" for name in COUNT_FIELDS) + ">"
