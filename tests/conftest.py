from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from packlane.session import build_session
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "6g",
    # The test data is too small to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # This zone has a DST transition in the test data's date range, which must not affect results.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", TEST_SPARK_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> RawFolder:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=1)
    return RawFolder(spark, str(folder))
