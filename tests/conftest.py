"""Shared fixtures: one local Spark session, the test data folder, and a
DuckDB connection over the same tables for reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="punctual-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("punctual-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("flights", "ontime_lines", "ontime_archives", "aircraft_legs"):
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    return con


def normalise(rows) -> list[tuple]:
    out = []
    for row in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row))
    return out


def assert_same_rows(got, expected, ordered: bool = False) -> None:
    g, e = normalise(got), normalise(expected)
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
