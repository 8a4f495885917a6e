"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.session import build_session
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_arrow_table, write_inputs

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",  # Retry failed tasks, as on a cluster
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tables are tiny, so the JVM's optimising compiler would only slow the tests down.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize over realistic tables and edge-case tables with nulls, ties and duplicates."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dictionary(spark, small_dir):
    return Inputs(spark, small_dir).dictionary


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from dicts; missing columns are null."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), INPUT_SCHEMAS[name]
    )


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that builds ``Inputs`` from dicts; omitted tables are empty."""
    return lambda **rows: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
