"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session("local[4]", "ledgerlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{work}/shared",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse",
                                   "spark.sql.maxMetadataStringLength": "10000"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-case-")
