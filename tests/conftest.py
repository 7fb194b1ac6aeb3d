from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

import pytest

from millrace import get_session
from tests.odd_tables import write_edge_case_tables
from tests.support import ParquetTables

# Use UTC because collected timestamps are converted to the system time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    """A local Spark session that retries failed tasks once, to mimic a cluster."""
    session = get_session("local[*,2]")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["given", "odd"])
def tables(request, data_root, tmp_path_factory) -> ParquetTables:
    """The standard test tables, or a small copy with malformed, duplicate and hand-written edge-case rows."""
    if request.param == "given":
        return ParquetTables(data_root / "sf0.01")
    return ParquetTables(
        write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))
    )
