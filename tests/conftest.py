from __future__ import annotations

import os
import tempfile

import pytest

from tallyloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tallyloom-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A new, empty folder for one test's output."""
    return tempfile.mkdtemp(prefix="tallyloom-test-")


def lines_df(spark, rows, name="t"):
    """A line table from ``(file, line_no, line)`` tuples."""
    return spark.createDataFrame(
        [(f, n, line, None) for f, n, line in rows],
        "file string, line_no long, line string, loaded_at timestamp")


def numbered(spark, lines, file="in/part-000.txt"):
    """A line table holding ``lines`` in one file, numbered from 1."""
    return lines_df(spark, [(file, i + 1, line) for i, line in enumerate(lines)])
