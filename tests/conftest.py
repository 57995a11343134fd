"""Shared test fixtures."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests.hostile_tables import write_edge_case_tables
from tests.support import make_table
from tiltbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"}
    session = build_session("tiltbook-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def table(spark):
    """Build an input table from a string of column names and rows; other columns get defaults."""
    return partial(make_table, spark)
