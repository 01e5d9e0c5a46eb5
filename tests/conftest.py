from __future__ import annotations

import os
from pathlib import Path

import pytest

from platemart.session import build_session
from tests.support import settings

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The suite runs thousands of tiny jobs that finish too quickly to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small inputs use the same execution paths as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
