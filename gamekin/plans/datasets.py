"""Build the two input datasets for the recommenders: cleaned text and rating statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.functions.ratings import positive_share, total_votes
from gamekin.functions.text import (
    NON_ASCII_LIMIT,
    tokenize_description,
    delimited_to_text,
    tokenize_metadata,
    non_ascii_count,
    null_to_empty,
)
from gamekin.operators.repeats import without_repeats
from gamekin.operators.word_lists import WordList, remove_listed_words

# Minimum number of ratings for a game's positive share to be considered reliable.
MIN_RATINGS = 1000
PROFILE_FIELDS = ("name", "developer", "steamspy_tags")


def filter_english_games(games: DataFrame) -> DataFrame:
    """Return the games available in English."""
    return games.filter(F.col("english") == 1)


def filter_by_min_ratings(
    games: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the games with at least ``min_ratings`` ratings. Unrated games are always excluded."""
    return games.filter(total_votes() >= max(min_ratings, 1))


def deduplicate_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return one ``(appid, about_the_game)`` row per game."""
    return without_repeats(
        descriptions.select(F.col("steam_appid").alias("appid"), "about_the_game"),
        "appid",
    )


def with_clean_text(
    df: DataFrame, column: str, tokens: Column, stop_words: WordList
) -> DataFrame:
    """Set ``column`` to the space-separated ``tokens``, with stop words removed."""
    return remove_listed_words(df, column, tokens, stop_words).withColumn(
        column, F.array_join(column, " ")
    )


def clean_descriptions(descriptions: DataFrame, stop_words: WordList) -> DataFrame:
    """Return ``(appid, clean_text, non_ascii_tokens)``. The text is null if it has too many non-ASCII tokens."""
    texts = deduplicate_descriptions(descriptions).toDF("appid", "words")
    tokenized = remove_listed_words(
        texts, "words", tokenize_description("words"), stop_words
    )
    with_counts = tokenized.withColumn("non_ascii_tokens", non_ascii_count("words"))
    text = F.when(
        F.col("non_ascii_tokens") < NON_ASCII_LIMIT, F.array_join("words", " ")
    )
    return with_counts.select("appid", text.alias("clean_text"), "non_ascii_tokens")


def usable_descriptions(
    descriptions: DataFrame, stop_words: WordList, without: DataFrame | None = None
) -> DataFrame:
    """Return ``(appid, clean_text)`` for descriptions that appear to be English, excluding games in ``without``."""
    usable = deduplicate_descriptions(
        _with_usable_flag(descriptions, stop_words).filter("usable")
    )
    if without is not None:
        usable = usable.join(without, "appid", "left_anti")
    texts = usable.toDF("appid", "clean_text")
    return with_clean_text(
        texts, "clean_text", tokenize_description("clean_text"), stop_words
    )


def content_dataset(
    games: DataFrame, descriptions: DataFrame, stop_words: WordList
) -> DataFrame:
    """The English games with a usable description: that text cleaned, and their metadata as ``recommendation_info``."""
    usable = deduplicate_descriptions(
        _with_usable_flag(descriptions, stop_words).filter("usable")
    )
    joined = usable.join(filter_english_games(games), "appid").select(
        "appid",
        "name",
        delimited_to_text("developer").alias("developer"),
        delimited_to_text("steamspy_tags").alias("steamspy_tags"),
        "positive_ratings",
        "negative_ratings",
        "about_the_game",
    )
    cleaned = with_clean_text(
        joined, "about_the_game", tokenize_description("about_the_game"), stop_words
    )
    return with_clean_text(
        cleaned, "recommendation_info", tokenize_metadata(*PROFILE_FIELDS), stop_words
    )


def rating_stats(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each game's name, rating counts, total ratings and positive share (``rating_percentage``, 0 to 1)."""
    counts = games.select(
        "appid", "name", "positive_ratings", "negative_ratings", *keep
    )
    return counts.withColumns(
        {"total_ratings": total_votes(), "rating_percentage": positive_share()}
    )


def rating_dataset(
    games: DataFrame, min_ratings: int = MIN_RATINGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``rating_stats`` for English games with enough ratings, including the extra columns in ``keep``."""
    return rating_stats(
        filter_by_min_ratings(filter_english_games(games), min_ratings), keep
    )


def dataset_exclusions(
    games: DataFrame, descriptions: DataFrame, stop_words: WordList
) -> DataFrame:
    """Return each game's status in both datasets: ``'kept'`` or the first exclusion rule that applies."""
    usable_flags = _with_usable_flag(descriptions, stop_words).selectExpr(
        "steam_appid AS appid", "usable"
    )
    language_rule = F.when(~F.col("english").eqNullSafe(1), "not_english")
    content_rules = language_rule.when(F.col("usable").isNull(), "no_description").when(
        ~F.col("usable"), "non_ascii"
    )
    rating_rules = language_rule.when(total_votes().isNull(), "no_counts").when(
        total_votes() < MIN_RATINGS, "few_votes"
    )
    return games.join(usable_flags.distinct(), "appid", "left").select(
        "appid",
        content_rules.otherwise("kept").alias("content_status"),
        rating_rules.otherwise("kept").alias("rating_status"),
    )


def _with_usable_flag(descriptions: DataFrame, stop_words: WordList) -> DataFrame:
    """Flag descriptions under the non-ASCII token limit as ``usable``. A byte count lets most skip tokenization."""
    text = null_to_empty("about_the_game")
    mostly_ascii = F.octet_length(text) - F.length(text) < NON_ASCII_LIMIT
    tokens_to_check = F.when(mostly_ascii, F.array().cast("array<string>")).otherwise(
        tokenize_description(text)
    )
    tokenized = remove_listed_words(
        descriptions.select("steam_appid", "about_the_game"),
        "words",
        tokens_to_check,
        stop_words,
    )
    return tokenized.withColumn(
        "usable", non_ascii_count("words") < NON_ASCII_LIMIT
    ).drop("words")
