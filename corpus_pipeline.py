"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage and the input table directory. All stages but the last
preserve the input schema, so each can be rerun or skipped independently.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.functions.names import quoted
from gamekin.llm.decontamination import find_contamination
from gamekin.llm.language import UNDETERMINED, fit_language_model, identify_languages
from gamekin.llm.near_duplicates import group_near_duplicates
from gamekin.llm.packing import pack_pieces
from gamekin.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_LENGTH,
    SMALL_BATCH_CONF,
    read_table,
    surrogate_key,
)
from gamekin.llm.surrogates import replace_entities
from gamekin.llm.tokens import default_tokenizer_file, tokenize
from gamekin.operators.joins import skew_aware_join
from gamekin.session import with_session_config
from gamekin.sources.workspace import stage, checkpoint_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no majority language known to the model.

    The model is trained on documents with a ``lang`` label. If there are none, every text containing a letter is kept.
    """
    docs = with_session_config(docs, SMALL_BATCH_CONF)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_pack_rows(docs), model)
        .filter(is_known_language)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate group.

    Among rows that share an id, the one whose text sorts last is kept. Rows with no id or no words are not grouped
    and are kept.
    """
    docs = with_session_config(docs, SMALL_BATCH_CONF)
    grouped_by_id = (
        group_near_duplicates(docs).filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    id_stats = grouped_by_id.agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = stage(id_stats.filter("NOT kept OR rows > 1"))
    unflagged_df = (
        skew_aware_join(_pack_rows(docs), flagged_ids, "doc_id", "left")
        .filter("kept IS NULL")
        .select("row")
    )
    duplicate_ids = stage(flagged_ids.frame.filter("kept"))
    if not duplicate_ids.rows:
        return unflagged_df.select("row.*")
    duplicates_by_id = skew_aware_join(
        _pack_rows(docs), duplicate_ids, "doc_id"
    ).groupBy("doc_id")
    deduplicated_df = duplicates_by_id.agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return unflagged_df.union(deduplicated_df.select("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Rows are checked independently, so duplicate rows get the same result. Null and empty texts are kept.
    """
    docs = with_session_config(docs, SMALL_BATCH_CONF)
    contamination_df = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows get the same surrogates.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_entities") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return (
        replace_entities(_pack_rows(docs), surrogate_key(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2048-token sequence.

    A null or empty text yields one chunk containing only the end-of-document token. Duplicate rows are packed too.
    Use ``gamekin.llm.packing.assemble_sequences`` to combine the chunks into one padded row per sequence.
    """
    docs = with_session_config(docs, SMALL_BATCH_CONF)
    chunks = tokenize(
        docs, default_tokenizer_file(), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH, derived={"ids_crc32": F.crc32("ids")})


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so columns added by operators cannot overwrite inputs."""
    return docs.select(
        "doc_id", "text", F.struct(*map(quoted, docs.columns)).alias("row")
    )
