"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.sources.workspace import checkpoint, create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "!!! 123",
    "naïve café\u00a0😀 日本語\x00 İẞ\u2028end",
    "a  b\n\nc ",
]
# Column names that the operators output or use internally.
CONFLICTING_COLUMNS = """rank count size text_1 row key place term terms words names found mention kind entity score lang_pred
notices license dice n_words n_hit hit_spans item_ids n_entities entity_kinds offset sequence_id digest shard bucket id
component kept rows positions part said piece whole carried first_rank original payload n_overlong role"""


def words(seed: object, count: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_text(seed: object, count: int, vocab_size: int = 100_000) -> str:
    return " ".join(words(seed, count, vocab_size))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame, checkpointed so that its rows are opaque to the optimizer."""
    return checkpoint(create_local_table(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's, each set to the literal ``extra``."""
    names = [
        name
        for name in [*CONFLICTING_COLUMNS.split(), "a.b c"]
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def has_python_stage(df: DataFrame) -> bool:
    """Return whether any step of the physical plan runs in Python rather than the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
