import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gamekin.session import build_session
from tests.catalogs import make_skewed_tables, make_example_tables, write_tables
from tests.support import LARGE_SCALE_LIMITS, override_limits


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Thousands of tiny tasks run faster with a small, reused young generation and the optimizing JIT compiler off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:+UseTransparentHugePages "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset of a few hundred games."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(folder) / "sf0.01")


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    """Return the path to a seven-game dataset whose results can be verified by hand."""
    return write_tables(tmp_path_factory.mktemp("worked"), **make_example_tables())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to an edge-case dataset with nulls, duplicates, ties and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_skewed_tables())


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request, spark) -> Iterator[None]:
    """Run a test with default limits, then with low limits that disable broadcasts and force routing and splitting."""
    with override_limits(
        spark, **(LARGE_SCALE_LIMITS if request.param == "as_if_huge" else {})
    ):
        yield
