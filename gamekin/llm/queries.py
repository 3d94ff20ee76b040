"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

When an operator produces texts, ids or files, the query returns their digests so that runs are easy to compare.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekin.llm import sentence_pieces
from gamekin.llm.centroids import cluster_vectors, quantize
from gamekin.llm.decontamination import find_contamination
from gamekin.llm.expressions import null_to_empty
from gamekin.llm.language import fit_language_model, identify_languages
from gamekin.llm.licenses import scan_licenses
from gamekin.llm.near_duplicates import group_near_duplicates
from gamekin.llm.packing import pack_pieces
from gamekin.llm.substrings import remove_duplicate_substrings
from gamekin.llm.surrogates import replace_entities
from gamekin.llm.tokens import default_tokenizer_file, tokenize
from gamekin.llm.warc import read_archives, write_archives
from gamekin.session import with_session_config
from gamekin.sources.store import fingerprint_tables
from gamekin.sources.workspace import new_scratch_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
SURROGATE_KEY_SETTING = "spark.gamekin.surrogate_secret"
# Keep Arrow batches small: each Python worker holds several copies of a text batch outside the executor heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``conversations``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def surrogate_key(documents: DataFrame) -> str:
    """Return the session's secret key for surrogates. The setting is named so that Spark redacts it from logs.

    If it is unset, fall back to a digest of all original texts, which cannot be guessed without access to them.
    """
    if key := documents.sparkSession.conf.get(SURROGATE_KEY_SETTING, ""):
        return key
    log.warning(
        "%s is not set, so all surrogates change whenever any text does",
        SURROGATE_KEY_SETTING,
    )
    return fingerprint_tables(documents.select("text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents. Return the removed word count and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, tables_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's primary licence with its Dice coefficient, and all licences found in its notices."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    licenses = F.array_join(
        F.sort_array(F.array_distinct("notices.license")), ","
    ).alias("licenses")
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.size("notices").cast("long").alias("n_notices"),
        licenses,
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched benchmark items."""
    documents, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences, with a checksum of its ids."""
    documents = with_session_config(
        read_table(spark, tables_dir, "documents"), SMALL_BATCH_CONF
    )
    pieces = tokenize(
        documents,
        tokenizer_file or default_tokenizer_file(),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    packed = pack_pieces(pieces, SEQUENCE_LENGTH, derived={"ids_crc32": F.crc32("ids")})
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the mention count and entity kinds."""
    documents = read_table(spark, tables_dir, "documents")
    pseudonymized = replace_entities(documents, surrogate_key(documents))
    kinds = F.array_join(F.sort_array(F.array_distinct("entity_kinds")), ",").alias(
        "kinds"
    )
    return pseudonymized.select("doc_id", "text", "n_entities", kinds, "n_overlong")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicates at 0.75 Jaccard similarity on five-word shingles, and flag the documents to keep."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_table(spark, tables_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives and return the record metadata read back from them."""
    archive_dir = out_dir or new_scratch_path(spark)
    write_archives(
        read_table(spark, tables_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_archives(spark, archive_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentence_piece_round_trip(
    spark: SparkSession, tables_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and of the decoded text."""
    model_file = model_file or sentence_pieces.default_model_file()
    documents = with_session_config(
        read_table(spark, tables_dir, "documents"), SMALL_BATCH_CONF
    )
    return sentence_pieces.decode(
        sentence_pieces.encode(documents, model_file), model_file
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's cluster and the inertia metrics after ten k-means iterations with eight centroids."""
    vectors = quantize(
        read_table(spark, tables_dir, "embeddings"), dimensions=64, scale=1024
    )
    assignments, clusters = cluster_vectors(vectors, k=8, rounds=10, seed=3)
    return assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "n_measured",
    )
