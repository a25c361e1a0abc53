import os

import pytest

from gaugeworks.operators.joins import BROADCAST_THRESHOLD_CONF_KEY
from gaugeworks.session import build_session
from tests.helpers import settings
from tests.rough_tables import write_edge_case_tables

# Tuned for many tiny plans. A plan too large for codegen fails instead of running slowly.
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.fallback": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session("tests", "local[*,2]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    with settings(
        spark,
        {BROADCAST_THRESHOLD_CONF_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
