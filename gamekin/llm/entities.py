"""Detect PII and credentials in text using native Spark regular expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamekin.llm.expressions import collection_literal, null_to_empty
from gamekin.llm.people import names_pattern

# Access key prefixes of well-known services.
KEY_PREFIX = r"(?:AKIA|AIza|gh[opsu]_|glpat-|xox[abps]-|[ps]k_(?:live|test)_|sk-)"

_ALPHANUMERIC = r"\p{LC}\d"
# Letters of caseless scripts that put spaces between words.
_JOINED_SCRIPT_CHAR = r"[\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}&&[\p{L}\p{M}]]"
# North American and international formats, then national formats, which must not be part of a longer number sequence.
_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+\d(?:\)?[ .-]?\(?\d){7,14}"
    r"|(?<!\d[ .-])(?:(?:\([2-9]\d\d\)|[2-9]\d\d) [2-9]\d\d \d{4}|0[1-9](?:[ .]\d\d){4}"
    r"|(?:\(0[1-9]\d{0,3}\)|0[1-9]\d{0,3})[ /-]\d{3,4}[ -]?\d{3,4})(?![ .-]\d)"
)
_DOMAIN = rf"(?:[{_ALPHANUMERIC}-]++\.){{1,8}}\p{{LC}}{{2,}}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_ASSIGNMENT = r"""(?i:token|secret|password|passwd|api_?key|access_?key)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""


class EntityType(NamedTuple):
    """An entity type, with the regex that matches its mentions and the characters that are only formatting."""

    name: str
    pattern: str
    layout: str = ""


NUMERIC_ENTITY_TYPES = (
    EntityType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    # A mistyped card number is as sensitive as a valid one, so the check digit is not validated.
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        " -",
    ),
    EntityType("ssn", r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)", "-"),
    EntityType("phone", _PHONE, " .-()/"),
)
STRING_ENTITY_TYPES = (
    EntityType("email", rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@{_DOMAIN}"),
    EntityType("iban", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?", " "),
    EntityType(
        "ipv6",
        rf"\p{{XDigit}}{{4}}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}})",
    ),
)
# A secret has a known key prefix, is a long quoted hex string, or is assigned to a credential-like name.
SECRET_PATTERN = (
    rf"{KEY_PREFIX}(?=[A-Za-z_-]{{0,200}}[\dA-Z])[\w-]{{16,256}}+"
    r"""|(?<=["'])\p{XDigit}{32,256}+(?=["'])"""
    rf"|(?=[A-Za-z_+/-]{{0,64}}+\d)(?<={_SECRET_ASSIGNMENT})[\w+/-]{{8,256}}+"
)


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches all entity mentions, including each name token in ``names`` on its own."""
    numeric_regex, string_regex = (
        "|".join(entity.pattern for entity in types)
        for types in (NUMERIC_ENTITY_TYPES, STRING_ENTITY_TYPES)
    )
    static_regex = rf"(?<![{_ALPHANUMERIC}])(?:{string_regex}|{SECRET_PATTERN}|(?=[\d+(])(?:{numeric_regex})"
    prefix = rf"|(?=[\p{{Lu}}\p{{Lo}}])(?<!{_JOINED_SCRIPT_CHAR})(?:"
    suffix = f")(?!{_JOINED_SCRIPT_CHAR})"
    name_regex = F.concat(F.lit(prefix), names_pattern(names), F.lit(suffix))
    return F.concat(
        F.lit(static_regex),
        F.when(F.size(names) > 0, name_regex).otherwise(""),
        F.lit(rf")(?![{_ALPHANUMERIC}])"),
    )


def classify_mention(mention: Column, names: Column) -> Column:
    """Return a mention's entity type. Only secrets depend on the surrounding context, so they are the fallback."""
    entity_type = F.when(F.array_contains(names, mention), "name")
    for candidate in (*STRING_ENTITY_TYPES, *NUMERIC_ENTITY_TYPES):
        entity_type = entity_type.when(
            mention.rlike(f"^(?:{candidate.pattern})$"), candidate.name
        )
    return entity_type.otherwise("secret")


def formatting_chars(entity_type: Column) -> Column:
    """Return the characters to ignore, in addition to case, when comparing mentions of this entity type."""
    chars_by_type = {
        candidate.name: candidate.layout
        for candidate in (*STRING_ENTITY_TYPES, *NUMERIC_ENTITY_TYPES)
    }
    return null_to_empty(
        collection_literal(chars_by_type, "map<string, string>")[entity_type]
    )
