"""Map the vote table's raw tag names to the catalog's display tags, and select each game's top tags.

The vote table has one column per raw tag, so the tag list is small enough to embed in a query plan.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin.functions.names import string_array
from gamekin.functions.text import list_pieces
from gamekin.functions.votes import vote_array
from gamekin.kernels.arrays import flatten_lists, nonzero_cells
from gamekin.operators.fuzzy import best_match, prepare_match_candidates
from gamekin.operators.ranking import top_k
from gamekin.sources.workspace import checkpoint, create_local_table

TAGS_PER_GAME = 5


class Tag(NamedTuple):
    """A tag's current name, its source vote columns, and the 1-based position of the first of those columns."""

    name: str
    position: int
    columns: list[str]


def raw_tags(votes: DataFrame) -> list[Tag]:
    """Return one tag per vote column, named after that column."""
    names = (name for name in votes.columns if name != "appid")
    return [Tag(name, position, [name]) for position, name in enumerate(names, start=1)]


def display_tags(votes: DataFrame, mapping: DataFrame) -> list[Tag]:
    """Apply the ``(raw_tag, tag)`` mapping once, merging tags with the same name. Unmapped tags keep their raw name."""
    is_vote_column = F.array_contains(
        _tag_name_array(raw_tags(votes)), F.col("raw_tag")
    )
    display_names = dict(
        mapping.filter(is_vote_column).groupBy("raw_tag").agg(F.max("tag")).collect()
    )
    merged: dict[str, Tag] = {}
    for raw_tag in raw_tags(votes):
        name = display_names.get(raw_tag.name) or raw_tag.name
        merged.setdefault(name, Tag(name, raw_tag.position, [])).columns.append(
            raw_tag.name
        )
    return list(merged.values())


def explode_game_tags(games: DataFrame) -> DataFrame:
    """Explode each game's tag list into one row per distinct ``tag``."""
    return games.withColumn("tag", F.explode(list_pieces("steamspy_tags")))


def distinct_tags(games: DataFrame) -> DataFrame:
    """Return the catalog's distinct display tags with their game counts."""
    return explode_game_tags(games).groupBy("tag").agg(F.count("*").alias("game_count"))


def map_tags(games: DataFrame, votes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fuzzy-match each raw tag to a display tag (``matched_tag``). A fix overrides the match in the final ``tag``."""
    raw_tags_df = create_local_table(
        votes.sparkSession,
        (tag[:2] for tag in raw_tags(votes)),
        "raw_tag string, tag_pos long",
    )
    matched = best_match(
        raw_tags_df,
        "raw_tag",
        prepare_match_candidates(distinct_tags(games).select("tag"), "tag"),
    )
    with_fixes = matched.join(
        fixes.select("raw_tag", F.struct("tag").alias("fix")), "raw_tag", "left"
    )
    return with_fixes.select(
        "raw_tag",
        "tag_pos",
        F.col("match.tag").alias("matched_tag"),
        "score",
        F.coalesce("fix", "match")["tag"].alias("tag"),
        F.col("ties").alias("tied_candidates"),
    )


def apply_mapping_fixes(mapping: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return ``(raw_tag, tag)`` with each fix overriding the mapped tag, even if the fix is null."""
    with_fixes = mapping.join(
        fixes.select("raw_tag", F.struct("tag").alias("fix")), "raw_tag", "left"
    )
    return with_fixes.selectExpr("raw_tag", "if(fix IS NULL, tag, fix.tag) AS tag")


def find_mappings_to_review(
    mapping: DataFrame, votes: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return the ``map_tags`` rows with no fix whose match is missing, tied, or shared with another raw tag."""
    game_counts = (
        unpivot_votes(votes, raw_tags(votes))
        .filter("votes > 0")
        .groupBy(F.col("tag").alias("raw_tag"))
        .count()
    )
    return (
        mapping.withColumn(
            "sharing_raw_tags",
            F.count("matched_tag").over(Window.partitionBy("matched_tag")),
        )
        .join(fixes, "raw_tag", "left_anti")
        .filter("matched_tag IS NULL OR tied_candidates > 1 OR sharing_raw_tags > 1")
        .join(game_counts, "raw_tag", "left")
        .withColumn("voted_games", F.coalesce("count", F.lit(0)))
        .select(
            "raw_tag",
            "matched_tag",
            "score",
            "tied_candidates",
            "sharing_raw_tags",
            "voted_games",
        )
    )


def rename_vote_columns(votes: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    """Return the votes in wide format, with one column per tag and nulls filled with 0."""
    wide_df = _vote_arrays(votes, tags).selectExpr(
        "appid", *(f"votes[{i}]" for i in range(len(tags)))
    )
    return wide_df.toDF("appid", *(tag.name for tag in tags))


def unpivot_votes(votes: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    """Unpivot the non-zero votes to long format: ``(appid, tag, tag_pos, votes)``."""
    tag_index = F.col("place")
    positions = F.lit(np.array([tag.position for tag in tags], dtype=np.int64))
    exploded = _vote_arrays(votes, tags).select(
        "appid", F.posexplode_outer("votes").alias("place", "votes")
    )
    nonzero_votes = exploded.filter("votes != 0")
    return nonzero_votes.select(
        "appid",
        _tag_name_array(tags)[tag_index].alias("tag"),
        positions[tag_index].alias("tag_pos"),
        "votes",
    )


def top_tags(
    votes: DataFrame, tags: Sequence[Tag], count: int = TAGS_PER_GAME
) -> DataFrame:
    """Return each row's most-voted tags as ``(appid, rank, tag, votes)``. Tag order breaks ties, even at 0 votes."""
    ranked = (
        _top_tag_arrays(votes, tags, count)
        .select("appid", F.posexplode_outer("leaders"))
        .filter("pos IS NOT NULL")
    )
    return ranked.selectExpr("appid", "bigint(pos + 1) AS rank", "col.tag", "col.votes")


def replace_tags(
    games: DataFrame, votes: DataFrame, tags: Sequence[Tag], count: int = TAGS_PER_GAME
) -> DataFrame:
    """Replace each game's tag list with its ``top_tags``. Games without a vote row keep their existing list."""
    tag_lists = _top_tag_arrays(votes, tags, count).select(
        "appid", F.array_join("leaders.tag", ";").alias("voted")
    )
    tag_lists = tag_lists.filter(F.lit(bool(tags) and count > 0))
    updated_games = games.join(tag_lists, "appid", "left").withColumn(
        "steamspy_tags", F.coalesce("voted", "steamspy_tags")
    )
    return updated_games.select(*games.columns)


def related_tags(votes: DataFrame, count: int) -> DataFrame:
    """Return each raw tag's top co-occurring tags, ranked by the Jaccard similarity of their sets of games."""
    tags = raw_tags(votes)
    partial_counts = (
        _vote_arrays(votes, tags)
        .select("votes")
        .mapInArrow(_count_cooccurrences, "a long, b long, games long")
    )
    cooccurrences = checkpoint(
        partial_counts.groupBy("a", "b").agg(F.sum("games").alias("shared_games"))
    )
    totals = cooccurrences.filter("a = b").select("a", "shared_games")
    pairs = (
        cooccurrences.filter("a != b")
        .join(totals.toDF("a", "with_a"), "a")
        .join(totals.toDF("b", "with_b"), "b")
    )
    scored = pairs.select(
        _tag_name_array(tags)[F.col("a")].alias("raw_tag"),
        _tag_name_array(tags)[F.col("b")].alias("related_tag"),
        "shared_games",
        F.expr("shared_games / (with_a + with_b - shared_games)").alias("score"),
    )
    ranked = top_k(scored, ["raw_tag"], [F.desc("score"), "related_tag"], count)
    return ranked.select("raw_tag", "rank", "related_tag", "shared_games", "score")


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count games per tag pair within a partition, using a matrix product to avoid enumerating each game's pairs."""
    cooccurrences = np.zeros((1, 1), np.int64)
    for batch in batches:
        has_tag = (
            (flatten_lists(batch["votes"])[0] > 0)
            .reshape(len(batch), -1)
            .astype(np.float32)
        )
        cooccurrences = cooccurrences + (has_tag.T @ has_tag).astype(np.int64)
    a, b = nonzero_cells(cooccurrences > 0)
    yield pa.record_batch({"a": a, "b": b, "games": cooccurrences[a, b]})


def _vote_arrays(votes: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    return votes.select(
        "appid", vote_array([tag.columns for tag in tags]).alias("votes")
    )


def _tag_name_array(tags: Sequence[Tag]) -> Column:
    return string_array([tag.name for tag in tags])


def _top_tag_arrays(votes: DataFrame, tags: Sequence[Tag], count: int) -> DataFrame:
    """Return ``(appid, leaders)``: a sorted array of each row's top ``(tag, votes)``, computed without a shuffle."""
    # Negate the indices so that a single descending sort breaks ties in favour of the earlier tag.
    negated_indices = F.slice(
        F.sequence(F.lit(0), F.lit(-len(tags))), 1, len(tags)
    ).alias("countdown")
    top_entries = F.slice(
        F.sort_array(F.arrays_zip("votes", negated_indices), asc=False), 1, count
    )
    names = _tag_name_array(tags)

    def to_tag_struct(entry: Column) -> Column:
        return F.struct(
            names[-entry["countdown"]].alias("tag"), entry["votes"].alias("votes")
        )

    return _vote_arrays(votes, tags).select(
        "appid", F.transform(top_entries, to_tag_struct).alias("leaders")
    )
