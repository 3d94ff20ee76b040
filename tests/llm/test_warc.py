import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from gamekin.llm.warc import (
    MAX_SHARD_BYTES,
    _ArchiveFile,
    read_archives,
    shard_count,
    write_archives,
)
from gamekin.sources.store import NotBuiltError
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, override_limits, rows_of, settings

PAGES_SCHEMA = "page_id long, url string, html string"
# A third of these synthetic pages share the same URL and payload.
CRAWL = [
    (
        (key, f"http://h{key % 7}.example.org/{key}", make_text(key, 80))
        if key % 3
        else (key, "http://example.com/", "gone")
    )
    for key in range(600)
]


def assert_round_trip(spark, rows, folder, min_revisit_bytes=0):
    expected = []
    for key, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            page_id
            for page_id, _, body in rows
            if (body or "") == (html or "") and page_id is not None
        ]
        response_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else key
        )
        record_fields = (
            ("response", None, payload)
            if key == response_id
            else ("revisit", response_id, None)
        )
        expected.append(
            (
                key,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "record_id",
    )
    actual = rows_of(read_archives(spark, str(folder)), *columns)
    assert [row[:-1] for row in actual] == sort_rows(expected) and len(
        {row[-1] for row in actual}
    ) == len(rows)


def read_archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_archives_are_sorted_balanced_rolled_over_and_listed_in_manifest(
    spark, tmp_path
):
    pages_df = table(spark, CRAWL, PAGES_SCHEMA)
    manifest = sorted(
        write_archives(
            pages_df, str(tmp_path), shards=6, max_file_bytes=20_000
        ).collect()
    )
    assert_round_trip(spark, CRAWL, tmp_path)
    files = read_archive_bytes(tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == {*files, "manifest"}
    manifest_entries = [(row.file, row.bytes, row.sha256) for row in manifest]
    assert manifest_entries == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert len(files) > 12 and 19_000 < max(map(len, files.values())) <= 20_000
    keys = [key for row in manifest for key in (row.first_key, row.last_key)]
    assert (
        keys == sorted(keys)
        and max(
            sum(row.records for row in manifest if row.shard == n) for n in range(6)
        )
        < 200
    )

    text = b"".join(map(gzip.decompress, files.values())).decode()
    assert text.count("WARC/1.1\r\nWARC-Type: warcinfo") == len(files)
    response_ids = re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    assert (
        len(response_ids) == 401
        and len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(response_ids))
        == 1
    )


def test_output_is_deterministic_across_row_order_and_partitioning(spark, tmp_path):
    write_archives(table(spark, CRAWL, PAGES_SCHEMA), str(tmp_path / "a"), shards=4)
    with override_limits(spark, broadcast_bytes=0, join_task_rows=40), settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        write_archives(
            table(spark, reversed(CRAWL), PAGES_SCHEMA).repartition(5),
            (tmp_path / "b").as_uri(),
            shards=4,
        )
    assert (
        read_archive_bytes(tmp_path / "a") == read_archive_bytes(tmp_path / "b") != {}
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 2])
def test_edge_case_rows_round_trip(spark, tmp_path, min_revisit_bytes):
    # Crafted to look like a record terminator followed by another record's headers.
    forged = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    rows = [(key, text, text) for key, text in enumerate([*EDGE_CASE_TEXTS, forged])]
    rows += [(-5, "u", "x"), (20, "u", "x" * 5_000_000)]
    rows += [
        (None, None, "x"),
        (None, "u", "only without id"),
        *[(30, "u", "twice")] * 2,
        *[(29, "u", "twice")] * 2,
    ]
    folder = tmp_path / "a b%20é"
    write_archives(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        str(folder),
        min_revisit_bytes=min_revisit_bytes,
    )
    assert_round_trip(spark, rows, folder, min_revisit_bytes)


def test_reads_only_latest_completed_run(spark, tmp_path):
    with pytest.raises(NotBuiltError):
        read_archives(spark, str(tmp_path))
    for rows in (CRAWL[:9], CRAWL[:9], CRAWL[9:12], []):
        write_archives(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
        assert_round_trip(spark, rows, tmp_path)
    assert len(read_archive_bytes(tmp_path)) == 2


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(TimeoutError), _ArchiveFile(tmp_path.as_uri(), "pages") as file:
        file.write(b"half")
        raise TimeoutError
    assert list(tmp_path.iterdir()) == []


def test_corrupt_payload_fails_digest_check(spark, tmp_path):
    write_archives(table(spark, CRAWL[:1], PAGES_SCHEMA), str(tmp_path))
    ((name, data),) = read_archive_bytes(tmp_path).items()
    # Corrupt the payload so it no longer matches its digest.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"gone", b"here"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("total", [0, 10**6, 10**10, 10**14, 10**15])
def test_shard_size_is_bounded_for_any_total_size(total):
    assert total / shard_count(total) <= MAX_SHARD_BYTES
