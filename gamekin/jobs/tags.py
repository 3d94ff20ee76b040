"""Jobs that map the vote table's raw column names to display tags and select each game's top five."""

from pyspark.sql import DataFrame, SparkSession

from gamekin.jobs.common import resolve_output_dir, resolve_tag_mapping
from gamekin.plans import tags
from gamekin.sources import store
from gamekin.sources.csv_files import read_wide_csv, write_csv
from gamekin.sources.lists import read_mapping, write_mapping
from gamekin.sources.tables import InputTables
from gamekin.sources.workspace import checkpoint

MAPPING_FILE = "tag_mapping.json"


def distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the catalog's distinct display tags with the number of games per tag."""
    return tags.distinct_tags(InputTables(spark, tables_dir).games)


def map_tags(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each raw tag to the closest display tag, apply the curator's fixes, and store ``tag_mapping.json``."""
    mapping_df = checkpoint(
        resolve_tag_mapping(InputTables(spark, tables_dir)).drop("tied_candidates")
    )
    write_mapping(mapping_df, f"{resolve_output_dir(spark, out_dir)}/{MAPPING_FILE}")
    return mapping_df


def tag_mapping_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the automatic tag matches that need manual review because they are missing, tied or colliding."""
    tables = InputTables(spark, tables_dir)
    return tags.find_mappings_to_review(
        resolve_tag_mapping(tables), tables.tag_votes, tables.tag_fixes
    )


def rename_tag_columns(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    mapping_file: str | None = None,
) -> DataFrame:
    """Rename the vote columns to their display names, merging columns with the same name by maximum vote count.

    ``mapping_file`` is a JSON mapping that may be manually edited; if omitted, ``map_tags`` runs first. Writes the
    wide table to ``renamed_tag_votes.csv`` and returns its nonzero votes in long format.
    """
    votes_df = InputTables(spark, tables_dir).tag_votes
    out = resolve_output_dir(spark, out_dir)
    if not mapping_file:
        map_tags(spark, tables_dir, out)
    display_tags = tags.display_tags(
        votes_df, read_mapping(spark, mapping_file or f"{out}/{MAPPING_FILE}")
    )
    write_csv(
        tags.rename_vote_columns(votes_df, display_tags), f"{out}/renamed_tag_votes.csv"
    )
    return tags.unpivot_votes(votes_df, display_tags)


def top_tags(
    spark: SparkSession, tables_dir: str, *, k: int = tags.TAGS_PER_GAME
) -> DataFrame:
    """List each game's top ``k`` raw tags by votes, padding short lists with zero-vote tags in column order."""
    votes_df = InputTables(spark, tables_dir).tag_votes
    return tags.top_tags(votes_df, tags.raw_tags(votes_df), k).withColumnRenamed(
        "tag", "raw_tag"
    )


def replace_tags(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    catalog: str | None = None,
    k: int = tags.TAGS_PER_GAME,
    mapping_file: str | None = None,
) -> DataFrame:
    """Replace each game's tag list with the display names of its top ``k`` tags by votes. Writes ``catalog``.

    ``mapping_file`` is a JSON mapping, possibly edited manually, that overrides the automatic one.
    """
    tables = InputTables(spark, tables_dir, catalog=catalog)
    display_tags = tags.display_tags(
        tables.tag_votes, resolve_tag_mapping(tables, mapping_file)
    )
    retagged_df = tags.replace_tags(tables.games, tables.tag_votes, display_tags, k)
    return store.write_table(
        retagged_df, f"{resolve_output_dir(spark, out_dir)}/catalog"
    )


def retag_from_edited_mapping(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retag the catalog from the saved mapping before and after the curator's edits, and flag the changed games.

    Writes ``tag_mapping.json``, ``renamed_tag_votes.csv`` and ``catalog`` twice: without the edits, then with them.
    """
    tables = InputTables(spark, tables_dir)
    out = resolve_output_dir(spark, out_dir)
    votes_df = tables.tag_votes
    mapping_path = f"{out}/{MAPPING_FILE}"
    votes_path = f"{out}/renamed_tag_votes.csv"

    def retag_catalog() -> DataFrame:
        write_csv(
            tags.rename_vote_columns(
                votes_df, tags.display_tags(votes_df, read_mapping(spark, mapping_path))
            ),
            votes_path,
        )
        header, renamed_df = read_wide_csv(spark, votes_path, "bigint")
        display_tags = [
            tags.Tag(header[i], i, [renamed_df.columns[i]])
            for i in range(1, len(header))
        ]
        catalog_df = tags.replace_tags(
            tables.games,
            renamed_df.withColumnRenamed(renamed_df.columns[0], "appid"),
            display_tags,
        )
        return store.write_table(catalog_df, f"{out}/catalog").select(
            "appid", "steamspy_tags"
        )

    write_mapping(
        resolve_tag_mapping(tables).selectExpr("raw_tag", "matched_tag AS tag"),
        mapping_path,
    )
    automatic_tags_df = retag_catalog().toDF("appid", "automatic_tags")
    write_mapping(
        tags.apply_mapping_fixes(read_mapping(spark, mapping_path), tables.tag_fixes),
        mapping_path,
    )
    return automatic_tags_df.join(retag_catalog(), "appid").selectExpr(
        "*", "NOT automatic_tags <=> steamspy_tags AS changed"
    )


def related_tags(spark: SparkSession, tables_dir: str, *, k: int = 5) -> DataFrame:
    """Find the tags that most often co-occur with each raw tag, as candidates for merging."""
    return tags.related_tags(InputTables(spark, tables_dir).tag_votes, k)
