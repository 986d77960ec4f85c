import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shoptrail.plans.layout import Layout
from shoptrail.session import build_session
from shoptrail.settings import Settings
from tests.awkward import write_edge_case_snapshot
from tests.support import parse_utc


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST, since results must not depend on the zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(folder / "scratch"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
            "spark.driver.memory": "1500m",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return _get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def layout(spark: SparkSession, tmp_path) -> Layout:
    return Layout(spark, str(tmp_path / "root"))


@pytest.fixture
def exports(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a helper that writes CSV files to a new temporary directory and returns its path."""

    def write_csv_files(**files: str) -> str:
        folder = tmp_path_factory.mktemp("exports")
        for name, content in files.items():
            (folder / f"{name}.csv").write_bytes(content.encode())
        return str(folder)

    return write_csv_files


@pytest.fixture
def settings() -> Settings:
    return Settings(clock=parse_utc("2024-05-15 02:00:00"))


@pytest.fixture
def conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a helper that overrides the shared session's config for the duration of one test."""
    original_values = {}

    def set_option(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.set(name, value)
