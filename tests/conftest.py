"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sample data for each scale factor."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pollhouse.session import build_session
from pollhouse.storage.warehouse import Warehouse
from tests.odd_tables import INPUT_TABLES, write_edge_case_tables
from tests.support import settings, write_table


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in INPUT_TABLES:
        write_table(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run the test with automatic broadcast joins enabled, then disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": (
                "10MB" if request.param == "broadcast" else "-1"
            )
        },
    ):
        yield
