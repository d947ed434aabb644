"""Shared fixtures: one local Spark session per test run and the test-data location.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    # A fresh scratch folder per run stands in for the cluster's shared checkpoint folder.
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("tessera-tests", cores=4, shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "shared"))
    yield session
    session.stop()
