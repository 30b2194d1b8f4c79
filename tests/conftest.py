"""Shared Spark session and data folder fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from marketlake.session import build_session
from marketlake.sources.files import Folder
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone
from tests.awkward import generate_edge_case_tables
from tests.support import capture_write_plans, write_snapshot

# The tests run thousands of tiny jobs, for which the optimizing JIT costs more than it saves.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session configured to expose bugs that small UTC tests would miss.

    It uses a time zone with daylight saving and keeps small shuffles in multiple partitions.
    """
    session = build_session(
        "marketlake-tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table write."""
    plans = []
    with capture_write_plans(plans.append):
        yield plans


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data folders by name: two sample sizes, an edge-case dataset and an empty dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    sample_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(sample_root / "sf0.001"),
        "sample": str(sample_root / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def responses(folder) -> ResponseZone:
    return ResponseZone(folder / "responses")


@pytest.fixture
def raw(folder) -> RawZone:
    return RawZone.under(folder / "raw")


@pytest.fixture
def lake(folder) -> Lake:
    return Lake(folder / "lake")
