"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.plans.models import Models
from monthwise.session import build_session
from monthwise.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.messy import messy_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many code paths briefly, which favours the C1 JIT compiler and a small young generation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn400m",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small portfolio in which nearly every row has a data quality issue."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables(seed=1))


@pytest.fixture(scope="session")
def models_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Models]:
    """Return a factory that builds `Models` from the given rows. Omitted tables are empty."""

    def build_models(
        config: ReportingConfig = DEFAULT_CONFIG, **tables: list[dict]
    ) -> Models:
        return Models.from_folder(
            spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables), config
        )

    return build_models


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
