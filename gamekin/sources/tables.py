"""The store's input tables, resolved by name and validated on first access.

A table is ``NAME.parquet`` or ``NAME.csv``, either a file or a directory. The tag fixes may also be
``tag_fixes.json``, and the edition phrases ``edition_phrases.txt``.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from gamekin.operators.word_lists import WordList, build_word_list
from gamekin.sources import schemas, store
from gamekin.sources.csv_files import read_csv
from gamekin.sources.lists import english_stop_words, read_mapping, read_phrases


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found in any input directory."""


class InputTables:
    """Lazily loads each input table from the first directory that contains it.

    Args:
        catalog: The path of a catalog, such as a refreshed one, that overrides the ``games`` table.

    Attributes:
        paths: The resolved path of each table accessed so far.
    """

    def __init__(self, spark: SparkSession, *folders: str, catalog: str | None = None):
        self.spark = spark
        self.folders = [str(folder).rstrip("/") for folder in folders]
        self.catalog = catalog and str(catalog).rstrip("/")
        self.paths = {"games": self.catalog} if self.catalog else {}

    @cached_property
    def games(self) -> DataFrame:
        """The catalog, one row per game."""
        if not self.catalog:
            return self._find("games", schemas.GAMES)
        reader = _read_csv if self.catalog.endswith(".csv") else _read_parquet
        return reader(self.spark, self.catalog, schemas.GAMES)

    @cached_property
    def descriptions(self) -> DataFrame:
        """Store page descriptions in HTML. May contain duplicates."""
        return self._find("game_descriptions", schemas.DESCRIPTIONS)

    @cached_property
    def tag_votes(self) -> DataFrame:
        """Vote counts in wide format, with one row per game and one column per raw tag."""
        return self._find("tag_votes", schemas.TAG_VOTES, others="bigint")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw responses from the review service. May contain duplicates."""
        return self._find("review_responses", schemas.RESPONSES)

    @cached_property
    def requests(self) -> DataFrame:
        """Titles that users entered to find similar games."""
        return self._find("title_requests", schemas.REQUESTS)

    @cached_property
    def listing_updates(self) -> DataFrame:
        """New and changed catalog entries as raw CSV records. May contain duplicates."""
        return self._find("listing_updates", schemas.LISTING_UPDATES)

    @cached_property
    def tag_fixes(self) -> DataFrame:
        """Manual overrides for the automatic tag mapping."""
        return self._find("tag_fixes", schemas.TAG_MAPPING, json=read_mapping)

    @cached_property
    def edition_phrases(self) -> DataFrame:
        """Phrases to strip from titles. The lowest priority value takes precedence."""
        return self._find("edition_phrases", schemas.PHRASES, txt=read_phrases)

    @cached_property
    def embeddings(self) -> DataFrame:
        """Dense embedding vectors."""
        return self._find("embeddings", schemas.EMBEDDINGS)

    @cached_property
    def stop_words(self) -> WordList:
        """Stop words to remove during text cleaning. Falls back to the default English list if the table is missing."""
        try:
            words = self._find("stop_words", schemas.STOP_WORDS)
        except MissingTableError:
            return english_stop_words()
        return build_word_list(words)

    def _find(
        self,
        name: str,
        schema: str,
        others: str | None = None,
        **extra_readers: Callable,
    ) -> DataFrame:
        readers = {
            "parquet": partial(_read_parquet, schema=schema, others=others),
            "csv": partial(_read_csv, schema=schema, others=others),
            **extra_readers,
        }
        for folder in self.folders:
            for extension, reader in readers.items():
                if store.exists(self.spark, path := f"{folder}/{name}.{extension}"):
                    self.paths[name] = path
                    return reader(self.spark, path)
        raise MissingTableError(f"Found no table {name} in {' or '.join(self.folders)}")


def _read_parquet(
    spark: SparkSession, path: str, schema: str, others: str | None = None
) -> DataFrame:
    """Read Parquet with the declared types. If ``others`` is given, all undeclared columns must have that type."""
    location = store.resolve_read_path(spark, path)
    df, declared_schema = spark.read.parquet(location), StructType.fromDDL(schema)
    if others:
        other_type = DataType.fromDDL(others)
        extra_fields = [
            StructField(name, other_type)
            for name in df.columns
            if name not in declared_schema.names
        ]
        declared_schema = StructType([*declared_schema, *extra_fields])
    schemas.require_schema(path, df.schema, declared_schema)
    declared_fields = {field.name: field for field in declared_schema}
    read_schema = StructType(
        [declared_fields.get(field.name, field) for field in df.schema]
    )
    return (
        df
        if read_schema == df.schema
        else spark.read.schema(read_schema).parquet(location)
    )


def _read_csv(
    spark: SparkSession, path: str, schema: str, others: str | None = None
) -> DataFrame:
    """Read CSV, distinguishing empty strings from nulls only in our own exports, since other tools may quote nulls."""
    is_export = store.get_current_version(spark, path) is not None
    return read_csv(
        spark, path, schema, others=others or "string", keep_empty=is_export
    )
