"""Shared fixtures: one local Spark session and the test data folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerstream.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerstream-tests-")
    session = build_session("local[8]", app_name="ledgerstream-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": work,
                                        "spark.sql.streaming.stateStore.providerClass":
                                        "org.apache.spark.sql.execution.streaming.state."
                                        "RocksDBStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
