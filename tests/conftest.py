"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from skyledger.queries.inputs import new_catalog
from skyledger.session import get_spark
from skyledger.sources import filesystem
from skyledger.sources.lake import Lake
from tests import awkward
from tests.building import write_inputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs; these settings reduce per-job startup overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Without Hadoop's native library, every file write spawns a subprocess; checksum files double that cost.
    filesystem.get_filesystem_and_path(session, "file:///")[0].setWriteChecksum(False)
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward.make_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def catalog(spark):
    return new_catalog(spark)
