import os

import pytest

from playmart.session import CHECKPOINT_DIR_CONF, build_session
from playmart.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables

# Disable the optimizing JIT compiler, whose overhead is not worthwhile for thousands of tiny jobs.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to catch results that depend on the zone."""
    session = build_session(
        "playmart-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql-warehouse")),
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the test tables at scale factors 0.001, 0.01 and 0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to exercise the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["typical", "odd"])
def data_dir(request, data_root):
    """Parametrize tests over typical data with broadcast joins and edge-case data without them."""
    if request.param == "typical":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
