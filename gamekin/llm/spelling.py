"""Map spelling variants to a canonical form, using pairs of trie node IDs as the grouping key.

Words are inserted into a prefix trie and, reversed, into a suffix trie, and the nodes of both are assigned IDs. An edit
position in a word is then a pair of integers: the node IDs of the prefix before it and the suffix after it. It is
either a skipped character or an insertion gap. Two words differ by one substitution if and only if both skip a
character at the same node pair, and by one insertion if and only if one skips a character where the other has a gap
(Brodal and Gasieniec, "Approximate dictionary queries", 1996).

Equal IDs imply equal strings, so no hashing or verification is needed. A node pair has at most one word per character
of the alphabet, plus one, and neighbors are counted per node pair without a self-join.
"""

from collections.abc import Iterator
from itertools import count, islice, pairwise
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekin.limits import parallelism
from gamekin.llm.ranges import compute_range_boundaries, range_partition_id
from gamekin.operators.stacking import union_all
from gamekin.sources.workspace import checkpoint_to_parquet

# Matches a sequence of ASCII letters and characters from the upper range of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Trie slice boundaries are embedded in the query plan, so cap their number and length to limit its size.
MAX_SLICES, MAX_CUT_LETTERS = 1 << 14, 256


def word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``(doc_id, word)`` for each match of ``pattern``, lowercasing only A-Z. Null texts produce no rows."""
    matches = documents.select(
        "doc_id",
        F.explode_outer(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return matches.filter("run IS NOT NULL").select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    slice_letters: int = 1 << 20,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per distinct word meeting ``min_length`` and ``min_count``.

    Two words are neighbors if they differ by the insertion, deletion or substitution of one code point. A word's
    ``form`` is its most frequent neighbor, with ties going to the first in code-point order, provided that neighbor is
    at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is the word at the
    end of the chain of ``form`` links.

    Every input row counts as an occurrence, including duplicates. Null and empty words are ignored, as are other
    columns. The cost per word is linear in its length. Empty input returns no rows.

    Args:
        slice_letters: Approximate number of characters per trie slice. A task processes one slice at a time.
    """
    if dominance < 2:
        raise ValueError(
            f"A form must be at least twice as frequent as its variant, not {dominance} times"
        )
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = checkpoint_to_parquet(
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    paths = checkpoint_to_parquet(_build_trie_paths(word_counts, slice_letters))
    words = paths.filter("forward").selectExpr(
        "word", "n", "position AS id", "path AS prefixes"
    )
    suffixes = paths.filter("NOT forward").selectExpr("word", "path AS suffixes")
    neighbor_stats = _aggregate_neighbors(
        _edit_positions(words.join(suffixes.hint("merge"), "word")), dominance
    )
    return _propagate_roots(
        checkpoint_to_parquet(
            words.drop("prefixes")
            .join(neighbor_stats.hint("merge"), "id", "left")
            .fillna(0, "n_near")
        )
    )


class _SliceBoundary(NamedTuple):
    """A boundary between two slices of the sorted keys, with the node IDs along its trie path."""

    key: str = ""
    path: tuple[int, ...] = ()


def _build_trie_paths(word_counts: DataFrame, slice_letters: int) -> DataFrame:
    """Return ``(word, n, forward, position, path)`` per word and trie, with each path truncated to its shared nodes.

    The two tries are stored as the ``>`` and ``<`` branches of a single trie, whose keys are range-partitioned into
    slices. Any node shared by two slices lies on the path to a boundary between them, so boundary nodes are assigned
    IDs first and every slice reuses those IDs. ``position`` increases in key order.
    """
    trie_keys = F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word"))
    )
    keyed = word_counts.select(F.explode(trie_keys).alias("key"), "n")
    total_chars = keyed.agg(F.sum(F.length("key"))).first()[0] or 0
    num_slices = min(total_chars // slice_letters + 1, MAX_SLICES)
    truncated_keys = keyed.select(
        F.left("key", F.lit(MAX_CUT_LETTERS)).alias("start"),
        F.length("key").alias("letters"),
    )
    boundary_keys = compute_range_boundaries(
        truncated_keys, "start", F.col("letters"), total_chars, num_slices
    )
    # Duplicate each boundary key so that every node on its path counts as shared.
    boundary_paths = islice(
        _iter_shared_node_ids(
            sorted(boundary_keys * 2), count(), _SliceBoundary(), _SliceBoundary()
        ),
        0,
        None,
        2,
    )
    boundaries = word_counts.sparkSession.sparkContext.broadcast(
        [
            _SliceBoundary(),
            *map(_SliceBoundary, boundary_keys, boundary_paths),
            _SliceBoundary(),
        ]
    )

    def assign_node_ids(table: pa.Table) -> pa.Table:
        table, slice_id = table.sort_by("key"), table["slice"][0].as_py()
        keys = table["key"].to_pylist()
        first_id = (slice_id + 1) << 40
        paths = _iter_shared_node_ids(
            keys, count(first_id), *boundaries.value[slice_id : slice_id + 2]
        )
        return pa.table(
            {
                "word": [key[1:] if key[0] == ">" else key[:0:-1] for key in keys],
                "n": table["n"],
                "forward": [key[0] == ">" for key in keys],
                "position": range(first_id, first_id + len(keys)),
                "path": pa.array(paths, pa.list_(pa.int64())),
            }
        )

    sliced = keyed.withColumn("slice", range_partition_id(keyed, "key", boundary_keys))
    grouped = sliced.repartition(
        max(num_slices, parallelism(word_counts.sparkSession)), "slice"
    ).groupBy("slice")
    return grouped.applyInArrow(
        assign_node_ids,
        "word string, n long, forward boolean, position long, path array<long>",
    )


def _iter_shared_node_ids(
    keys: list[str],
    node_ids: Iterator[int],
    lower: _SliceBoundary,
    upper: _SliceBoundary,
) -> Iterator[tuple[int, ...]]:
    """For each sorted key between two boundaries, yield the node IDs it shares with the previous or next key."""
    lcp_lengths = (
        len(commonprefix(pair)) for pair in pairwise([lower.key, *keys, upper.key])
    )
    path = lower.path
    for key, (prev_lcp, next_lcp) in zip(keys, pairwise(lcp_lengths), strict=True):
        path = (
            path[:prev_lcp] + upper.path[prev_lcp : len(commonprefix([key, upper.key]))]
        )
        path += tuple(islice(node_ids, max(next_lcp - len(path), 0)))
        yield path


def _edit_positions(words: DataFrame) -> DataFrame:
    """Return ``(prefix, suffix, id, n, skipped, deletable)`` for each character and gap between two shared nodes.

    Deleting any character in a run of identical ones gives the same word, so only the first is marked ``deletable``.
    """
    with_letters = words.selectExpr(
        "*", "split(word, '') AS letters", "length(word) AS length"
    )
    edit_ranges = with_letters.selectExpr(
        "*", "explode(array(0, 1)) AS skipped"
    ).selectExpr(
        "*",
        "greatest(length - skipped - size(suffixes) + 1, 0) AS first",
        "least(length - skipped, size(prefixes) - 1) AS last",
    )
    return (
        edit_ranges.filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS place")
        .selectExpr(
            "prefixes[place] AS prefix",
            "suffixes[length - skipped - place] AS suffix",
            "id",
            "n",
            "skipped",
            "int(skipped = 1 AND NOT get(letters, place) <=> get(letters, place - 1)) AS deletable",
        )
    )


def _aggregate_neighbors(edit_positions: DataFrame, dominance: int) -> DataFrame:
    """Return ``(id, n_near, form_id)`` for words that have neighbors. All words sharing a node pair are neighbors."""
    node_pair_window = Window.partitionBy("prefix", "suffix")
    with_pair_stats = edit_positions.select(
        "*",
        F.sum("skipped").over(node_pair_window).alias("skips"),
        F.sum(1 - F.col("skipped")).over(node_pair_window).alias("gaps"),
        F.sum("deletable").over(node_pair_window).alias("deletions"),
        F.max(F.struct("n", (-F.col("id")).alias("earliness")))
        .over(node_pair_window)
        .alias("best"),
    )
    neighbor_count = F.expr(
        "sum(if(skipped = 1, skips - 1 + deletable * gaps, deletions))"
    )
    totals = (
        with_pair_stats.filter("skips + gaps > 1")
        .groupBy("id", "n")
        .agg(neighbor_count.alias("n_near"), F.max("best").alias("best"))
    )
    form_id = F.when(
        F.col("best.n") >= dominance * F.col("n"), -F.col("best.earliness")
    )
    return totals.select("id", "n_near", form_id.alias("form_id"))


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate each root from forms to their variants, one tree level per iteration.

    Counts at least halve at each level, so few iterations are needed. A root may cover any fraction of the words, but
    a form has at most one variant per possible edit, so these joins have no hot keys.
    """
    variants = words.filter("form_id IS NOT NULL")
    levels = []
    root_columns = {
        "form": F.lit(None).cast("string"),
        "root": F.col("word"),
        "form_n": F.lit(None).cast("long"),
    }
    frontier = words.filter("form_id IS NULL").withColumns(root_columns)
    while not levels or not frontier.isEmpty():
        levels.append(frontier.select("word", "form", "root", "n", "n_near", "form_n"))
        forms = frontier.filter("n_near > 0").selectExpr(
            "id AS form_id", "word AS form", "root", "n AS form_n"
        )
        frontier = checkpoint_to_parquet(variants.join(forms.hint("merge"), "form_id"))
    return union_all(levels)
