"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from plantwatch.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantwatch-tests-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.plantwatch.warehouse": os.path.join(scratch, "warehouse")})
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="plantwatch-case-", dir="/tmp")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of text, floats to 9 significant digits, lists sorted."""
    out = []
    for r in rows:
        cells = []
        for x in r:
            if isinstance(x, float):
                cells.append(f"{x:.9g}")
            elif isinstance(x, list):
                cells.append(str(sorted(x)))
            else:
                cells.append(str(x))
        out.append(tuple(cells))
    return sorted(out)
