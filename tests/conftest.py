"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` snapshots; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from contentlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 snapshots")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contentlake-test-")
    s = build_session("local[8]", 8, extra={"spark.checkpoint.dir": f"{scratch}/ckpt"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def scratch_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("out"))
