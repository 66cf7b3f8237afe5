"""Shared fixtures: one local Spark session for the whole test run, and the folder
holding the sf0.001, sf0.01 and sf0.1 tables (environment variable TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pubrank.session import local_session

    scratch = tempfile.mkdtemp(prefix="pubrank-tests-", dir="/tmp")
    s = local_session(cores="*", shuffle_partitions=8, extra={"spark.checkpoint.dir": scratch})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
