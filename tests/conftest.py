"""Fixtures for the shared Spark session, temporary workspaces and sample snapshots."""

import os
from pathlib import Path

import pytest

from hazeline import build_session
from hazeline.sources.workspace import Workspace
from tests.builders import DataFrameFactory
from tests.hostile import AdversarialSnapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        # On local disk, listing a month of partitions on the driver is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def make(spark):
    return DataFrameFactory(spark)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)


@pytest.fixture(scope="session")
def snapshots():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample snapshots", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(snapshots):
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return AdversarialSnapshot(seed=1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(params=["sample", "hostile"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark_conf(spark):
    """Yield a setter for Spark config options and restore the original values after the test."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)
