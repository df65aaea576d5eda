"""Fixtures shared by all tests."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cinelake.operators import joins
from cinelake.operators.graph import network
from cinelake.session import STARTUP_SETTINGS
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import append_parquet_file

# The tests run thousands of short jobs, which exhaust the JVM's default code cache.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
        )
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables, each split across three Parquet files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in generate_edge_case_tables():
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM (no server needed)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        overridden_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs: trigger skew handling and disable auto-broadcast and AQE coalescing."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(network, "ENTRIES_PER_PART", 25)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
