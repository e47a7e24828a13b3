import os
from pathlib import Path

import pytest

from regatlas.operators.lanes import SKEW_THRESHOLD_CONF
from regatlas.session import build_session
from tests.support.odd_workbooks import generate_edge_case_workbooks
from tests.support.workbooks import write_store


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # A large UTC offset exposes date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[8, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_store() -> str:
    """Return the path to the smallest sample store."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_books():
    return generate_edge_case_workbooks(seed=7)


@pytest.fixture(scope="session")
def odd_store(tmp_path_factory, odd_books) -> str:
    """Write the edge-case workbooks to a store, both as loaded tables and as files."""
    return write_store(tmp_path_factory.mktemp("odd"), odd_books)


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with a very low skew threshold, to exercise both the skewed and non-skewed paths."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_CONF, "6")
    return session
