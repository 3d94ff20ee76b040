"""Remove listed words from token arrays, preserving order and duplicates, for word lists of any size.

A small list is inlined in the query plan. A large list is kept as a table with a Bloom filter. Only tokens that pass
the filter are joined to the table, once per distinct array, and only the matching positions are joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.functions.names import quoted
from gamekin.functions.text import remove_stop_words
from gamekin.limits import Limits
from gamekin.operators.joins import skew_aware_join
from gamekin.sources import store
from gamekin.sources.workspace import checkpoint, stage

# Bloom filter sizing: the approximate number of words per 64-bit mask, and the number of bits each word sets.
WORDS_PER_MASK, BITS_PER_WORD = 4, 5
# Caps the broadcast size of the filter. Larger lists only increase the false positives that reach the join.
MAX_MASKS = 1 << 21


class WordTable:
    """A table of distinct ``word`` values that is too large to inline in a query plan."""

    def __init__(self, words: DataFrame):
        self.words = stage(words)
        self.slots = min(self.words.rows // WORDS_PER_MASK + 1, MAX_MASKS)
        self.masks = checkpoint(
            self.words.frame.groupBy(self._slot())
            .agg(F.bit_or(_bloom_filter_mask()))
            .toDF("slot", "mask")
        )
        self.label = store.fingerprint_tables(self.words.frame)

    def __repr__(self) -> str:
        return f"WordTable({self.label})"

    def dropped_from(self, df: DataFrame, column: str) -> DataFrame:
        """Remove this table's words from an array column. Identical arrays are looked up only once."""
        tokens = F.col(quoted(column))
        digest = F.struct(
            F.xxhash64(tokens).alias("high"),
            F.xxhash64(F.size(tokens), tokens).alias("low"),
        )
        hashed = checkpoint(df.withColumn("_digest", digest))
        exploded = hashed.select(
            "_digest", F.posexplode(tokens).alias("place", "word")
        ).withColumn("slot", self._slot())
        candidates = exploded.join(F.broadcast(self.masks), "slot").filter(
            _bloom_filter_mask().bitwiseAND(F.bitwise_not("mask")) == 0
        )
        positions = checkpoint(
            candidates.groupBy("_digest", "word").agg(
                F.collect_set("place").alias("places")
            )
        )
        matches = skew_aware_join(positions, self.words, "word").groupBy("_digest")
        joined = skew_aware_join(
            hashed,
            matches.agg(F.flatten(F.collect_list("places")).alias("_gone")),
            "_digest",
            "left",
        )

        remaining_positions = F.array_except(
            F.transform(tokens, lambda _, pos: pos), F.coalesce("_gone", F.array())
        )
        return joined.withColumn(
            column, F.transform(remaining_positions, lambda pos: tokens[pos])
        ).drop("_digest", "_gone")

    def _slot(self) -> Column:
        return F.pmod(
            F.shiftright(F.xxhash64("word"), 6 * BITS_PER_WORD), F.lit(self.slots)
        )


WordList = Sequence[str] | WordTable


def build_word_list(words: DataFrame) -> WordList:
    """Return the ``word`` column as a sorted list if it is small enough to inline, otherwise as a ``WordTable``."""
    words, max_rows = (
        words.select("word").dropna(),
        Limits.of(words.sparkSession).list_rows,
    )
    head_rows = words.take(max_rows + 1)
    return (
        sorted(row.word for row in head_rows)
        if len(head_rows) <= max_rows
        else WordTable(words.distinct())
    )


def remove_listed_words(
    df: DataFrame, column: str, tokens: Column, word_list: WordList
) -> DataFrame:
    """Set ``column`` to ``tokens`` with the listed words removed. Streaming requires a list small enough to inline."""
    if isinstance(word_list, WordTable):
        return word_list.dropped_from(df.withColumn(column, tokens), column)
    return df.withColumn(column, remove_stop_words(tokens, word_list))


def _bloom_filter_mask() -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64(word), {6 * i}) & 63)" for i in range(BITS_PER_WORD)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions))
