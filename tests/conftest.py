from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from modelyard.runtime import BROADCAST_BYTES_CONF, TASK_ROWS_CONF, build_session
from modelyard.sources.workspace import Workspace
from tests.support import data_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The optimising JIT compiler and per-session class loaders aren't worth the overhead for many tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.scratch(spark, "test")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request: pytest.FixtureRequest) -> str:
    """Return the path to each dataset: the standard one and, if available, one with more nulls and duplicates."""
    path = data_folder(request.param)
    if request.param == "odd" and not Path(path).is_dir():
        pytest.skip("no tables with odd rows")
    return path


@pytest.fixture
def small_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture
def nothing_fits(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast and task size thresholds so that even small inputs use the query plans for large data."""
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONF: 0,
            TASK_ROWS_CONF: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default thresholds, and with :func:`nothing_fits`."""
    if request.param == "large plans":
        request.getfixturevalue("nothing_fits")
