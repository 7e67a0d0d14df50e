"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from riskloom.operators import joins
from riskloom.session import get_session
from riskloom.sources import workspace
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("riskloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def job_results(spark, request) -> dict[tuple, Future]:
    """Run the module's ``job_result`` cases concurrently, as small jobs spend most time waiting."""
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "job_result" in item.fixturenames
    ]

    def run_job(job: Callable, data_dir: str) -> pa.Table:
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
            for job, tables in cases
        }


@pytest.fixture
def job_result(job_results, job, tables) -> pa.Table:
    """Return the output of ``job`` for the data directory fixture named by ``tables``."""
    return job_results[job, tables].result()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for a single test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcasts so small tables stay distributed."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def limit_broadcasts(monkeypatch) -> Callable[[int], None]:
    """Return a function that lowers the broadcast and small-table thresholds to a size in bytes."""

    def set_threshold(max_bytes: int) -> None:
        monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", max_bytes // 200)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", max_bytes)

    return set_threshold


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        small_dir, tmp_path_factory.mktemp("odd"), datasets.with_odd_rows
    )


@pytest.fixture(scope="session")
def blank_dir(small_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        small_dir, tmp_path_factory.mktemp("blank"), datasets.without_values
    )
