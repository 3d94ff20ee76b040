"""Change detection based on file metadata, so that unchanged inputs do not have to be scanned."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gamekin.concurrency import run_concurrently
from gamekin.sources import store


def fingerprint_files(
    spark: SparkSession, locations: Sequence[str], settings: object = ""
) -> str:
    """Return a fingerprint that changes when a file is added, removed, resized or rewritten. Reads metadata only."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    manifest = files.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return store.fingerprint_tables(manifest, settings=(list(locations), settings))


def remembered_label(
    spark: SparkSession,
    path: str,
    by_files: Callable[[], str],
    by_content: Callable[[], str],
) -> str:
    """Return the content fingerprint cached at ``path``, recomputing and caching it if ``fingerprint_files`` differs.

    Files that were only copied or touched cost one scan, after which their stored outputs are reused. A change that
    preserves both the size and the modification time of a file is not detected.
    """
    if (cached := store.get_current_version(spark, path)) is None:
        metadata_hash, content_hash = run_concurrently(spark, by_files, by_content)
    elif cached.label.startswith(f"{(metadata_hash := by_files())}-"):
        return cached.label.removeprefix(f"{metadata_hash}-")
    else:
        content_hash = by_content()
    with store.publishing(spark, path, f"{metadata_hash}-{content_hash}"):
        return content_hash
