"""Manually maintained reference data: stop words, the tag mapping (a JSON object) and phrases (one per line)."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.operators.ordering import with_row_number
from gamekin.sources import schemas, store
from gamekin.sources.workspace import checkpoint

# Tokens produced by splitting English contractions at apostrophes.
CONTRACTION_FRAGMENTS = (
    "ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan shouldn ve wasn weren won "
    "wouldn y"
).split()
# Modal verbs that Spark treats as stop words, but that text cleaning keeps.
MODAL_STOP_WORDS = ("cannot", "could", "ought", "would")


def english_stop_words() -> list[str]:
    """Return Spark's English stop words, adapted to text that is tokenized at apostrophes."""
    base_words = {
        word
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if "'" not in word
    }
    return sorted(base_words.union(CONTRACTION_FRAGMENTS).difference(MODAL_STOP_WORDS))


def write_mapping(mapping: DataFrame, path: str, label: str = "") -> None:
    """Write a new version of the ``raw_tag`` to ``tag`` JSON object, one entry per line. Null values are kept."""
    entry = F.regexp_extract(
        F.to_json(F.create_map("raw_tag", "tag")), r"(?s)^.(.*).$", 1
    )
    entries = F.array_join(F.sort_array(F.collect_list(entry)), ",\n  ")
    document = mapping.agg(F.concat(F.lit("{\n  "), entries, F.lit("\n}")))
    store.publish_version(
        mapping.sparkSession, document.write.format("text"), path, label
    )


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object as ``(raw_tag, tag)`` rows, keeping the last value for duplicate keys."""
    json_text = F.regexp_replace("value", "^\N{BYTE ORDER MARK}", "")
    files = spark.read.text(store.resolve_read_path(spark, path), wholetext=True)
    parsed = checkpoint(
        files.select(F.from_json(json_text, "map<string, variant>").alias("members"))
    )
    is_valid = "forall(map_values(members), tag -> tag IS NULL OR schema_of_variant(tag) IN ('STRING', 'VOID'))"
    if parsed.selectExpr(is_valid).take(2) != [(True,)]:
        raise schemas.SchemaError(
            f"{path} must hold one JSON object whose values are strings or null"
        )
    entries = parsed.select(F.posexplode("members").alias("place", "raw_tag", "tag"))
    return entries.groupBy("raw_tag").agg(
        F.max_by(F.col("tag").cast("string"), "place").alias("tag")
    )


def write_phrases(phrases: DataFrame, path: str, label: str = "") -> None:
    """Write a new version of the phrases, one per line in priority order. A long list may span multiple files."""
    if not phrases.filter(F.col("phrase").rlike(r"\n|\r\z")).isEmpty():
        raise ValueError("A phrase with a line break cannot be written as one line")
    lines = phrases.orderBy("priority", "phrase").select("phrase")
    store.publish_version(phrases.sparkSession, lines.write.format("text"), path, label)


def read_phrases(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``(priority, phrase)`` rows. Priority is the line number across all files, ordered by file name.

    Empty lines are skipped.
    """
    lines = spark.read.text(store.resolve_read_path(spark, path), lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("phrase"),
    )
    numbered_lines = with_row_number(
        lines, ["file_path", "file_block_start", "place"], "line"
    )
    return numbered_lines.filter("phrase != ''").selectExpr(
        "line + 1 AS priority", "phrase"
    )
