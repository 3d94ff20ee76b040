"""Individual steps of the larger jobs, exposed for inspecting intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.functions import ratings, text
from gamekin.jobs.common import build_corpus, resolve_output_dir
from gamekin.jobs.tags import MAPPING_FILE, map_tags
from gamekin.operators.joins import skew_aware_join
from gamekin.plans import datasets, editions, tags
from gamekin.plans.similarity import DEFAULT_NUM_NEIGHBORS, rating_neighbors
from gamekin.sources import schemas, store
from gamekin.sources.csv_files import read_csv, write_csv
from gamekin.sources.lists import read_mapping, read_phrases, write_phrases
from gamekin.sources.tables import InputTables


def csv_scan(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    columns: str = schemas.DESCRIPTIONS,
) -> DataFrame:
    """Export the descriptions as ``game_descriptions.csv`` and read the named ``columns`` back, as from any tool."""
    path = f"{resolve_output_dir(spark, out_dir)}/game_descriptions.csv"
    write_csv(InputTables(spark, tables_dir).descriptions, path)
    return read_csv(
        spark, store.require_current_version(spark, path).path, columns, keep_empty=True
    )


def csv_sink(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog to ``games.csv`` and read it back, keeping empty strings distinct from nulls."""
    games_df = InputTables(spark, tables_dir).games
    path = f"{resolve_output_dir(spark, out_dir)}/games.csv"
    write_csv(games_df, path)
    return read_csv(spark, path, games_df.schema.toDDL(), keep_empty=True)


def mapping_json_io(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the tag mapping as ``tag_mapping.json`` and return what a later job will load from it."""
    out = resolve_output_dir(spark, out_dir)
    map_tags(spark, tables_dir, out)
    return read_mapping(spark, f"{out}/{MAPPING_FILE}")


def phrase_list_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the phrase list to ``edition_phrases.txt`` and return the phrase that would be stripped from each title."""
    tables = InputTables(spark, tables_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/edition_phrases.txt"
    write_phrases(tables.edition_phrases, path)
    return editions.winning_phrases(tables.games, read_phrases(spark, path))


def materialize(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    version: str = "",
    overwrite: bool = False,
) -> DataFrame:
    """Materialize ``content_dataset`` as Parquet, or reuse the existing output for the same input ``version``."""
    tables = InputTables(spark, tables_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/content_dataset"
    return store.materialize(
        spark,
        path,
        lambda: build_corpus(tables).dataset,
        label=version,
        overwrite=overwrite,
    )


def filter_english(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the games available in English. Both recommenders use only these games."""
    return datasets.filter_english_games(InputTables(spark, tables_dir).games)


def join_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join the games to their deduplicated HTML descriptions."""
    tables = InputTables(spark, tables_dir)
    return tables.games.join(
        datasets.deduplicate_descriptions(tables.descriptions), "appid"
    )


def fill_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the descriptions before cleaning, with nulls replaced by empty strings."""
    return _select_description_text(
        InputTables(spark, tables_dir), text.null_to_empty("about_the_game")
    )


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the descriptions with HTML tags and entities replaced by spaces."""
    return _select_description_text(
        InputTables(spark, tables_dir), text.strip_markup("about_the_game")
    )


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the descriptions stripped of markup and normalized to lowercase words."""
    return _select_description_text(
        InputTables(spark, tables_dir),
        text.normalize(text.strip_markup("about_the_game")),
    )


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the descriptions with stop words removed, without filtering by language."""
    tables = InputTables(spark, tables_dir)
    descriptions_df = _select_description_text(tables, F.col("about_the_game"))
    return datasets.with_clean_text(
        descriptions_df, "text", text.tokenize_description("text"), tables.stop_words
    )


def non_ascii_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each description's non-ASCII token count and whether it is low enough to pass the English filter."""
    tables = InputTables(spark, tables_dir)
    cleaned_df = datasets.clean_descriptions(tables.descriptions, tables.stop_words)
    return cleaned_df.selectExpr(
        "appid", "non_ascii_tokens", "clean_text IS NOT NULL AS passes"
    )


def drop_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned descriptions that pass the English filter, including empty ones."""
    tables = InputTables(spark, tables_dir)
    return datasets.usable_descriptions(tables.descriptions, tables.stop_words)


def flatten_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's developers and tags as space-separated text."""
    text_cols = (
        text.delimited_to_text(col_name).alias(col_name)
        for col_name in ("developer", "steamspy_tags")
    )
    return InputTables(spark, tables_dir).games.select("appid", *text_cols)


def clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's cleaned name, developer and tags as separate columns."""
    tables = InputTables(spark, tables_dir)
    games_df = tables.games.select("appid", *datasets.PROFILE_FIELDS)
    for col_name in datasets.PROFILE_FIELDS:
        games_df = datasets.with_clean_text(
            games_df, col_name, text.tokenize_metadata(col_name), tables.stop_words
        )
    return games_df


def profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine each game's name, developer and tags into the cleaned text used for term counts."""
    tables = InputTables(spark, tables_dir)
    tokens = text.tokenize_metadata(*datasets.PROFILE_FIELDS)
    profiles_df = datasets.with_clean_text(
        tables.games, "recommendation_info", tokens, tables.stop_words
    )
    return profiles_df.select("appid", "recommendation_info")


def combine_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the combined metadata term counts and description weights without storing them."""
    return build_corpus(InputTables(spark, tables_dir)).features()


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's total votes and positive share, with no minimum vote count."""
    return datasets.rating_stats(InputTables(spark, tables_dir).games)


def as_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's positive share as the percentage displayed in recommendations."""
    percent = ratings.as_percent(ratings.positive_share())
    return InputTables(spark, tables_dir).games.select(
        "appid", percent.alias("percent")
    )


def filter_min_ratings(
    spark: SparkSession, tables_dir: str, *, min_ratings: int = datasets.MIN_RATINGS
) -> DataFrame:
    """Return the games, in any language, with enough votes for a reliable positive share."""
    return datasets.filter_by_min_ratings(
        InputTables(spark, tables_dir).games, min_ratings
    )


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ids and names that the rating recommender uses for title lookup."""
    return datasets.rating_dataset(InputTables(spark, tables_dir).games).select(
        "appid", "name"
    )


def attach_attributes(
    spark: SparkSession, tables_dir: str, *, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return the rating neighbours of each game with enough votes, joined to their names and positive shares."""
    rated_df = datasets.rating_dataset(InputTables(spark, tables_dir).games)
    neighbors_df = rating_neighbors(rated_df, k).withColumnRenamed("score", "distance")
    attributes_df = rated_df.selectExpr(
        "appid AS neighbor_id", "name", "rating_percentage"
    )
    return skew_aware_join(neighbors_df, attributes_df, "neighbor_id").select(
        *neighbors_df.columns, "name", "rating_percentage"
    )


def unpivot_tag_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the nonzero votes to long format, keeping the raw tag names."""
    votes_df = InputTables(spark, tables_dir).tag_votes
    return tags.unpivot_votes(votes_df, tags.raw_tags(votes_df)).withColumnRenamed(
        "tag", "raw_tag"
    )


def rename_by_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the nonzero votes with tags renamed and merged using only the curator's fixes."""
    tables = InputTables(spark, tables_dir)
    return tags.unpivot_votes(
        tables.tag_votes, tags.display_tags(tables.tag_votes, tables.tag_fixes)
    )


def _select_description_text(tables: InputTables, text_col: Column) -> DataFrame:
    return datasets.deduplicate_descriptions(tables.descriptions).select(
        "appid", text_col.alias("text")
    )
