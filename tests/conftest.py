from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from chattermap.session import build_session
from chattermap.sources.tables import scratch_database
from tests.support import LARGE_SCALE_CONF, settings


def pytest_collection_modifyitems(items):
    """Run the query tests first, as they concurrently compute results that other tests reuse."""
    items.sort(key=lambda item: item.path.name != "test_queries.py")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chattermap-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Performance tests read the metrics of completed stages.
            "spark.ui.retainedStages": "5000",
            "spark.ui.retainedTasks": "1",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small_data(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def realistic(spark, small_data):
    """Return a memoized function that runs a predefined query on the small dataset."""
    return cache(lambda query: query(spark, small_data))


@pytest.fixture
def database(spark) -> str:
    return scratch_database(spark)


@pytest.fixture
def large_scale(spark):
    """Force the large-scale code paths on small inputs: disable broadcasts and salt keys."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_scale(request, spark):
    with settings(spark, LARGE_SCALE_CONF if request.param == "salted" else {}):
        yield
