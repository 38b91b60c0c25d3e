"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from perivox.session import build_session
from perivox.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="perivox-test-ckpt-"))
    yield session
    session.stop()


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(sf)
    for t in TABLES:
        path = os.path.join(d, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck("sf0.01")
