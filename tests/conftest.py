"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from uuid import uuid4

import pytest

from tallyard.session import local_session
from tallyard.sources.warehouse import Warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = local_session(
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    """Return a directory of input tables, parametrized over sample and synthetic edge-case data."""
    if request.param == "sample":
        return f"{request.getfixturevalue('sample_root')}/sf0.01"
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "back office"))
