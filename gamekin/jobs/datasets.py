"""Jobs that build the content and rating datasets, and the features and vocabularies derived from them."""

from pyspark.sql import DataFrame, SparkSession

from gamekin.jobs.common import build_corpus, resolve_output_dir
from gamekin.plans import datasets, vocabulary
from gamekin.plans.features import META, TEXT, load_features
from gamekin.sources import raw_files, store
from gamekin.sources.tables import InputTables


def clean_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each HTML description to lowercase words without markup or stop words, or to null if not English."""
    tables = InputTables(spark, tables_dir)
    return datasets.clean_descriptions(tables.descriptions, tables.stop_words)


def content_dataset(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
) -> DataFrame:
    """Build the cleaned text dataset of English games, the input to all content similarity.

    Writes ``content_dataset.csv`` and returns the data read back from it.
    """
    corpus = build_corpus(InputTables(spark, tables_dir, catalog=catalog))
    output_dir = resolve_output_dir(spark, out_dir)
    raw_files.store_content_dataset(corpus.dataset, output_dir, corpus.version)
    return raw_files.read_content_dataset(
        spark, f"{output_dir}/{raw_files.CONTENT_FILE}"
    )


def rating_dataset(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
    min_ratings: int = datasets.MIN_RATINGS,
) -> DataFrame:
    """Build the dataset of English games that have enough votes, with their share of positive votes.

    Writes the numeric columns to ``rating_dataset.csv`` and the names to ``rating_names.csv``.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    output_dir = resolve_output_dir(spark, out_dir)
    ratings_df = datasets.rating_dataset(tables.games, min_ratings)
    raw_files.store_rating_dataset(ratings_df, output_dir)
    return ratings_df


def dataset_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each game is eligible for each recommender and, if not, which rule excludes it."""
    tables = InputTables(spark, tables_dir)
    return datasets.dataset_exclusions(
        tables.games, tables.descriptions, tables.stop_words
    )


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the terms in each game's name, developer and tags."""
    return build_corpus(InputTables(spark, tables_dir)).counts(META)


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF vector of each description."""
    return build_corpus(InputTables(spark, tables_dir)).weights(TEXT)


def feature_store(
    spark: SparkSession,
    tables_dir: str | None,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write metadata term counts and description weights to ``features``, reusing them if the inputs are unchanged.

    If ``tables_dir`` is None, returns the saved features and raises an error if there are none.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    if tables_dir is None:
        return load_features(spark, f"{output_dir}/features")
    return build_corpus(
        InputTables(spark, tables_dir, catalog=catalog), output_dir, overwrite=overwrite
    ).features()


def term_statistics(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the metadata and description vocabularies with their frequencies. Writes ``vocabulary``."""
    stats_df = vocabulary.term_statistics(build_corpus(InputTables(spark, tables_dir)))
    return store.write_table(
        stats_df, f"{resolve_output_dir(spark, out_dir)}/vocabulary"
    )


def description_keywords(
    spark: SparkSession, tables_dir: str, *, k: int = 10
) -> DataFrame:
    """Extract the top ``k`` keywords from each description."""
    return vocabulary.extract_keywords(build_corpus(InputTables(spark, tables_dir)), k)


def approx_frequent_terms(
    spark: SparkSession, tables_dir: str, *, share: float = 0.05, error: float = 0.01
) -> DataFrame:
    """Find terms with high document frequency, which are the most expensive to score and are stop word candidates."""
    return vocabulary.frequent_terms(
        build_corpus(InputTables(spark, tables_dir)), share, error
    )
