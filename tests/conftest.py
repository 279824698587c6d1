from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import build_session
from orderloom.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.building import INPUT_TABLES, write_export

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Jobs on tiny tables finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
            " -XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse with a unique name to isolate each test's catalog namespaces."""
    return Warehouse(spark, str(tmp_path / f"erp_{uuid.uuid4().hex[:8]}"))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a realistic export of a few thousand orders."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows_by_table = {name: generate_edge_case_rows(name) for name in INPUT_TABLES}
    return write_export(tmp_path_factory.mktemp("awkward"), **rows_by_table)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))
