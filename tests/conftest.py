from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_inputs import write_edge_case_inputs
from tierhouse import Warehouse, build_session
from tierhouse.session import create_local_df
from tierhouse.sources.table import Table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample dataset with edge-case rows added."""
    return write_edge_case_inputs(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Simulate a crash by failing the next attempt to publish the named table."""
    tables_to_fail = set()
    original_publish = Table.publish

    def publish_or_fail(table, *args, **kwargs):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise RuntimeError("stopped")
        original_publish(table, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", publish_or_fail)
    return tables_to_fail.add
