"""Shared fixtures."""

import pytest

from featloom.operators.joins import BROADCAST_SETTING
from featloom.session import build_session
from featloom.sources.workspace import Workspace
from tests.awkward_tables import make_edge_case_rows
from tests.support import write_tables

SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check job results on the tables in this folder instead of the built ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "featloom tests", "local[4]", {**SETTINGS, **checkpoint_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(spark, request, tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, gaps, skewed keys and edge-case text."""
    return request.config.getoption("--tables", None) or write_tables(
        tmp_path_factory.mktemp("tables"), **make_edge_case_rows()
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths by disabling size-based broadcasts and shuffle partition coalescing."""
    configure(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
