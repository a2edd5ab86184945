"""Shared Spark session and sample shop fixtures."""

import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_shop import write_edge_case_shop
from tillhouse.operators.sequences import HOT_KEY_SETTING
from tillhouse.runtime.session import build_session
from tillhouse.sources.shop import Shop

_MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_KEY_SETTING: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session with the JVM tuned for many short jobs."""
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS",
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """A session that forces multi-partition shuffles on small tables, in a time zone with DST."""
    return _create_session(spark, _MULTI_PARTITION_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample shops", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(spark: SparkSession, sample_dir: Path) -> Shop:
    """A shop dataset with about 6,000 orders."""
    return Shop(spark, str(sample_dir / "sf0.01"))


@pytest.fixture(scope="session")
def large_shop(spark: SparkSession, sample_dir: Path) -> Shop:
    """A shop dataset with enough orders to evaluate a model or a sketch."""
    return Shop(spark, str(sample_dir / "sf0.1"))


@pytest.fixture(scope="session")
def awkward_shop(
    spread_spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Shop:
    """A small shop dataset with many nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_shop(data_dir)
    return Shop(spread_spark, str(data_dir))


@pytest.fixture
def root(tmp_path: Path) -> str:
    """An empty temporary directory for a test's tables."""
    return str(tmp_path)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_has_whole_job_marker)


def _has_whole_job_marker(item: pytest.Item) -> bool:
    return item.get_closest_marker("whole_job") is not None


def _create_session(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        if value is not None:
            session.conf.set(key, value)
    return session
