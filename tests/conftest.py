"""Shared fixtures. TEST_DATA_DIR must point to the directory with the sample raw zones sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from starloom.operators.conform import literal_frame
from starloom.session import build_session
from starloom.sources.lake import Lake
from starloom.sources.mart import Mart
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: literal_frame(spark, rows, schema)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, tmp_path / "mart")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def raw_zone(tmp_path_factory, tiny_dir):
    """Return a factory that writes a raw zone containing only the given rows and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("raw"), tiny_dir, rows_by_table
    )


@pytest.fixture(scope="session")
def awkward_dir(raw_zone) -> str:
    return raw_zone(**generate_edge_case_rows())
