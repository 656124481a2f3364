"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.session import build_session
from tests.books import write_book
from tests.odd_book import generate_edge_case_book

pytest.register_assert_rewrite("tests.compare")

# The test tables are too small to justify the overhead of the JVM's optimising (C2) compiler.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            # Use a large UTC offset with daylight saving to catch time zone dependence in results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 1,800 contracts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with a high rate of edge cases and return its path."""
    return write_book(tmp_path_factory.mktemp("odd"), **generate_edge_case_book())
