"""Column expressions for cleaning and tokenizing store page HTML and catalog fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single-line HTML tag, or a lowercase named, decimal or hexadecimal entity.
MARKUP_PATTERN = r"<[^>\n]*>|&([a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});"
# A word is a run of letters, numbers and underscores. A term is a word of two or more characters.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Descriptions with at least this many non-ASCII words are treated as non-English.
NON_ASCII_LIMIT = 40


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_markup(html: Column | str) -> Column:
    """Replace tags and entities with spaces. Entities are not decoded, and script contents are kept."""
    return F.regexp_replace(null_to_empty(html), MARKUP_PATTERN, " ")


def words(text: Column | str) -> Column:
    """Extract the words from a text, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """Extract the terms from a text, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def normalize(text: Column | str) -> Column:
    """Normalize a text to lowercase words separated by single spaces."""
    return F.array_join(words(F.lower(text)), " ")


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def tokenize_description(html: Column | str) -> Column:
    """Strip markup from an HTML description and split it into lowercase words."""
    return words(F.lower(strip_markup(html)))


def non_ascii_count(tokens: Column | str) -> Column:
    """Count the tokens that contain a non-ASCII character, including duplicates."""
    return F.size(
        F.filter(tokens, lambda token: F.octet_length(token) > F.length(token))
    ).cast("long")


def tokenize_metadata(*fields: Column | str) -> Column:
    """Split plain-text catalog fields into lowercase words, skipping null fields.

    Tokenization happens before lowercasing, which matters for the few uppercase letters whose lowercase form
    contains a combining mark.
    """
    return F.transform(words(F.concat_ws(" ", *fields)), lambda word: F.lower(word))


def delimited_to_text(packed: Column | str) -> Column:
    """Convert a ``;``-delimited list to space-separated text."""
    return F.replace(null_to_empty(packed), F.lit(";"), F.lit(" "))


def list_pieces(packed: Column | str) -> Column:
    """Split a ``;``-delimited list into its distinct non-empty items, without trimming whitespace."""
    return F.array_distinct(F.array_remove(F.split(null_to_empty(packed), ";"), ""))


def run_lengths(ordered: Column) -> Column:
    """Run-length encode a sorted array as ``(term, term_count)`` structs, to count terms without a shuffle."""
    run_ends = F.transform(
        ordered, lambda term, i: F.when(~term.eqNullSafe(F.get(ordered, i + 1)), i)
    )

    def encode_runs(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, run_index: F.struct(
                F.get(ordered, end).alias("term"),
                (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1)))
                .cast("long")
                .alias("term_count"),
            ),
        )

    # The single-element array binds the run ends to a lambda variable, so they are evaluated only once per row.
    return F.transform(F.array(F.array_compact(run_ends)), encode_runs)[0]
