"""Check that short and long phrase lists are handled consistently."""

import random

import pytest

from gamekin.jobs import catalog
from gamekin.sources import lists
from gamekin.sources.schemas import PHRASES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    expected_rows,
    override_limits,
    rows_of,
    settings,
)


@pytest.mark.parametrize(
    "name", ["strip_editions", "edition_phrase_usage", "title_collisions"]
)
def test_jobs_join_phrase_list_too_large_to_inline(spark, awkward, name):
    with override_limits(spark, list_rows=1):
        assert_same_rows(
            getattr(catalog, name)(spark, awkward).toArrow(),
            expected_rows(connect_duckdb(awkward), name),
        )


def test_line_numbers_are_preserved_across_partitions_and_files(spark, tmp_path):
    lines = [f"Pack {i * 7919 % 1000}" for i in range(1000)]
    (tmp_path / "phrases.txt").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partition_conf):
        lists.write_phrases(
            lists.read_phrases(spark, f"{tmp_path}/phrases.txt"), f"{tmp_path}/again"
        )
        assert rows_of(lists.read_phrases(spark, f"{tmp_path}/again")) == list(
            enumerate(lines, start=1)
        )
