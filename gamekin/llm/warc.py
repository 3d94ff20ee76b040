"""Write web pages to sharded WARC archives (ISO 28500) and read them back.

Output is deterministic: the same pages produce the same bytes on any cluster. Records are sorted by reversed host
and path, and range-partitioned into shards whose boundaries depend only on the input. Each record is a separate
gzip member, with headers, identifier and digests derived from its content.

Each task writes to a temporary file and renames it on completion. The final name includes the file's digest, so
concurrent or retried attempts are idempotent. The manifest is committed last, and readers only open files listed
in a complete manifest.
"""

import gzip
import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamekin.limits import parallelism
from gamekin.llm import warc_records
from gamekin.llm.batches import SLICE_BYTES, slice_by_size
from gamekin.llm.expressions import null_to_empty
from gamekin.llm.ranges import compute_range_boundaries, range_partition_id
from gamekin.operators.joins import skew_aware_join
from gamekin.sources import store
from gamekin.sources.workspace import checkpoint_to_parquet

MANIFEST_SCHEMA = "file string, shard int, part int, records long, bytes long, sha256 string, first_key string, last_key string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)
# Approximate size of a record's headers.
HEADER_BYTES = 512
# A single task sorts and writes each shard, and must redo all of it if its executor is lost.
MAX_SHARD_BYTES = 2 << 30
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = EPOCH,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 0,
    shards: int | None = None,
    compression: int = 4,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row and return the file manifest.

    Payloads are deduplicated: the page with the highest ``page_id`` gets a response record and the rest get revisits.
    A null ``html`` is an empty payload, and a null or empty ``url`` is written as ``about:blank``. A null ``page_id``
    is omitted from its record and sorts lowest. Duplicate rows produce records of the same type with different
    identifiers. Empty input produces an empty manifest. Other columns are ignored.

    Args:
        folder: Output directory, which every executor must be able to access through PyArrow. A rerun adds a new
            manifest that supersedes the old one, and deletes nothing.
        max_file_bytes: Maximum compressed file size. Only a file containing a single page may exceed it.
        min_revisit_bytes: Payloads smaller than this are always written in full.
        shards: Target number of shards. Defaults to ``shard_count`` of the total bytes to write.
        compression: The gzip compression level.
    """
    spark = pages.sparkSession
    folder = store.qualify_path(pages.sparkSession, folder)
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    digest = F.unhex(F.sha1("payload"))
    size = F.octet_length("payload").cast("long")
    payloads_df = payloads_df.withColumns(
        {"key": _sort_key(), "digest": digest, "size": size}
    )
    # A regular checkpoint would keep the attribute IDs of ``payloads_df``, and Spark would fail to plan their union.
    index_df = checkpoint_to_parquet(payloads_df.drop("payload"))

    record_bytes = F.col("size") + HEADER_BYTES
    total_bytes = index_df.agg(F.sum(record_bytes)).first()[0] or 0
    boundaries = compute_range_boundaries(
        index_df, "key", record_bytes, total_bytes, shards or shard_count(total_bytes)
    )
    # Shuffle payloads only once: union in the revisit markers, which land in the same partition as their pages.
    combined_df = payloads_df.unionByName(
        _find_revisits(index_df, min_revisit_bytes), allowMissingColumns=True
    )
    sharded_df = combined_df.withColumn(
        "shard", range_partition_id(combined_df, "key", boundaries)
    ).repartitionById(len(boundaries) + 1, "shard")
    sort_cols = ["shard", "key", "page_id", "digest"]
    annotated_df = sharded_df.withColumn(
        "original", F.max("original").over(Window.partitionBy(*sort_cols))
    )
    records_df = annotated_df.where("payload IS NOT NULL").sortWithinPartitions(
        *sort_cols, "url"
    )

    date = (
        captured_at.replace(tzinfo=captured_at.tzinfo or UTC)
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_shards,
        folder=folder,
        date=date,
        max_bytes=max_file_bytes,
        level=compression,
    )
    manifest_df = records_df.mapInArrow(
        partial(write_partition, schema=_arrow_schema(MANIFEST_SCHEMA)), MANIFEST_SCHEMA
    )
    return store.write_table(manifest_df, f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the latest completed ``write_archives`` output in a folder, returning one row per page.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit, ``payload`` is null and
    ``refers_to`` identifies the original page. Digests and record counts are verified, and corruption raises an error.
    """
    folder = store.qualify_path(spark, folder)
    manifest_df = store.read_table(spark, f"{folder}/manifest").select(
        "file", "records"
    )
    read_partition = partial(
        _read_files,
        folder=folder,
        with_payload=with_payload,
        schema=_arrow_schema(RECORD_SCHEMA),
    )
    return manifest_df.repartition(parallelism(spark), "file").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def shard_count(total_bytes: int) -> int:
    """Return about sqrt(size in MiB), so shard count and size both grow slowly, up to ``MAX_SHARD_BYTES`` each."""
    return max(math.isqrt(total_bytes >> 20), total_bytes // MAX_SHARD_BYTES) + 1


def _sort_key() -> Column:
    """Build a sort key from the reversed host, path and page id. The id lets a single URL span multiple shards."""
    url_pattern = r"(?s)^(?:[^:/?#]+://)?([^/?#]*)(.*)"
    host, path = (
        F.regexp_extract(F.make_valid_utf8(null_to_empty("url")), url_pattern, group)
        for group in (1, 2)
    )
    url_key = F.concat(
        F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), path
    )
    return F.concat_ws(" ", url_key, F.lpad(F.col("page_id").cast("string"), 20, "0"))


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(key, page_id, digest, original)`` for pages that duplicate the payload of a higher ``page_id``."""
    eligible_df = index_df.where(F.col("size") >= min_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    digest_groups_df = eligible_df.groupBy("digest").agg(
        original, F.count("*").alias("pages")
    )
    duplicates_df = skew_aware_join(
        eligible_df, digest_groups_df.where("pages > 1").drop("pages"), "digest"
    )
    return duplicates_df.where("page_id IS DISTINCT FROM original.page_id").select(
        "key", "page_id", "digest", "original"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    max_bytes: int,
    level: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def compress_record(record: bytes) -> bytes:
        return gzip.compress(record, level, mtime=0)

    pages = (
        page
        for batch in batches
        for row_slice in slice_by_size(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        members = (
            (
                page["key"],
                compress_record(
                    warc_records.build_page_record(page, duplicate_index, date)
                ),
            )
            for _, duplicates in groupby(
                shard_pages, itemgetter("page_id", "url", "digest")
            )
            for duplicate_index, page in enumerate(duplicates)
        )
        next_member = next(members)
        for part in count():
            if not next_member:
                break
            stem = f"pages-{shard:05d}-{part:05d}"
            first_key = next_member[0]
            record_count = 0
            with _ArchiveFile(folder, stem) as file:
                file.write(
                    compress_record(
                        warc_records.build_info_record(f"{stem} {first_key}", date)
                    )
                )
                while next_member and (
                    not record_count or file.size + len(next_member[1]) <= max_bytes
                ):
                    last_key, data = next_member
                    file.write(data)
                    record_count, next_member = record_count + 1, next(members, None)
            entry = (
                file.name,
                shard,
                part,
                record_count,
                file.size,
                file.digest.hexdigest(),
                first_key,
                last_key,
            )
            yield pa.record_batch([[value] for value in entry], schema=schema)


def _read_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    with_payload: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, root = _resolve_file_system(folder)
        pages, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression="gzip"
        ) as stream:
            for page in warc_records.read_pages(io.BufferedReader(stream, 1 << 20)):
                pages.append(
                    page
                    | {
                        "file": entry["file"],
                        "payload": page["payload"] if with_payload else None,
                    }
                )
                buffered_bytes, record_count = (
                    buffered_bytes + HEADER_BYTES + len(pages[-1]["payload"] or b""),
                    record_count + 1,
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise warc_records.DamagedArchiveError(
                f"{entry['file']} holds {record_count} of {entry['records']} pages"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)


class _ArchiveFile:
    """Context manager that writes to a temporary file and renames it to its final name on success."""

    def __init__(self, folder: str, stem: str):
        self.files, self.root = _resolve_file_system(folder)
        self.stem = stem
        self.size = 0
        self.digest = hashlib.sha256()
        self.temporary = f"{self.root}/.{stem}.{uuid.uuid4().hex}.open"

    @property
    def name(self) -> str:
        return f"{self.stem}-{self.digest.hexdigest()[:16]}.warc.gz"

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.size += len(data)

    def __enter__(self) -> "_ArchiveFile":
        self.files.create_dir(self.root)
        self.stream = self.files.open_output_stream(
            self.temporary, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self.stream.close()
        target = f"{self.root}/{self.name}"
        if exc_type or self.files.get_file_info(target).type != FileType.NotFound:
            self.files.delete_file(self.temporary)
        else:
            self.files.move(self.temporary, target)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
