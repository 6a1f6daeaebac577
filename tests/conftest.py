import os
from pathlib import Path

import pytest

from nightporter import Detection, build_session
from nightporter.queries.index import all_queries
from tests.support import write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone whose DST gap on 2025-03-09 must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Fail on codegen compile errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "6g",
        # Above this limit Spark evicts stages, even recent ones whose metrics a test still needs.
        "spark.ui.retainedStages": "1000000",
        # The optimizing JIT and state file checksums aren't worth it for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def fleet(spark, tmp_path):
    """Return a factory that writes the given input tables (others empty) and builds a Detection."""

    def build_detection(**tables):
        return Detection.over(spark, write_fleet(tmp_path / "input", **tables))

    return build_detection


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a built-in query on the given tables, with all others empty."""
    return lambda name, **tables: all_queries()[name](
        spark, write_fleet(tmp_path, **tables)
    )
