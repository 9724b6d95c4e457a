"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from tallymill.session import build_session, overridden

pytest.register_assert_rewrite("tests.support")

# The suite runs thousands of tiny queries that finish before the optimising JIT compiler pays off.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a DST time zone; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    derby_log_option = f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
    session = build_session(
        "tallymill-tests",
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{SHORT_RUN_JVM_OPTIONS} {derby_log_option}",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample table directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcasting so that small inputs exercise the large-input code paths."""
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
