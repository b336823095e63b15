"""Shared fixtures: one local Spark session and a folder for outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from matchday.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchday-tests-")
    session = get_session("matchday-tests", master="local[4]", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                 "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="matchday-out-")
