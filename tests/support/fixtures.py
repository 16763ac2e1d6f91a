"""Shared pytest fixtures.

TEST_DATA_DIR is the directory containing the sample tables. SHOAL_TEST_TABLES selects a different
subdirectory for end-to-end job tests, and SHOAL_TEST_SETTINGS adds Spark config as space-separated `name=value` pairs.
"""

import os
from pathlib import Path

import pytest

from shoal.session import BROADCAST_BYTES, MAX_TASK_ROWS, MIN_TASK_ROWS, build_session
from tests.support.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    extra_conf = dict(
        pair.split("=", 1) for pair in os.environ.get("SHOAL_TEST_SETTINGS", "").split()
    )
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("shoal-tests", {**local_conf, **extra_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def spread_out(settings):
    """Lower the limits so a few hundred rows use the large-table code paths: many tiles, salting, no broadcast."""
    settings({MIN_TASK_ROWS: 20, MAX_TASK_ROWS: 60, BROADCAST_BYTES: 0})


@pytest.fixture(scope="session")
def folder():
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("SHOAL_TEST_TABLES", "sf0.01"))
    )


@pytest.fixture(scope="session")
def expected(folder):
    return ExpectedResults(folder)
