"""Shared fixtures for the Spark session and test datasets.

``TEST_DATA_DIR`` is the root directory of the sample datasets. End-to-end query tests run on
``sf0.01``, or on the comma-separated datasets listed in ``TEST_DATA_SETS``.
"""

import os
from pathlib import Path

import pytest

from shelfwise.session import build_session
from tests.expected import ExpectedResults
from tests.helpers import collect_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def expected(spark, data_dir):
    return ExpectedResults(data_dir)


@pytest.fixture
def run(spark, data_dir):
    """Run a predefined query on the test dataset and return its rows."""
    return lambda query: collect_rows(query(spark, data_dir))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
