import os
from pathlib import Path

import pytest

from ledgermill import build_session
from ledgermill.session import configure_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_landing_tables

# Mimic query planning for very large tables: no automatic broadcast joins and no partition coalescing.
# The non-UTC time zone exposes results that depend on the session time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _create_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return configure_session(session)


@pytest.fixture(scope="session")
def cluster_like(spark):
    return _create_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def touchy_about_skew(spark):
    return _create_session(spark, CLUSTER_LIKE_CONF | SKEW_JOIN_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).build()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    return write_landing_tables(str(tmp_path_factory.mktemp("odd")), **odd_rows)


@pytest.fixture
def landing(spark, tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
