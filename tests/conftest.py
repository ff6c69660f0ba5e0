"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import glob
import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package by name, so they need it on their path too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="pricelens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


def data_sets(names=("sf0.01", "odd")):
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/{n}" for n in names if os.path.isdir(f"{root}/{n}")]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of `folder`."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(x):
    if isinstance(x, float):
        return "nan" if math.isnan(x) else round(x, 6)
    if isinstance(x, (list, tuple)):
        return tuple(norm(y) for y in x)
    if isinstance(x, dict):
        return tuple(sorted((k, norm(v)) for k, v in x.items()))
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    return x


def as_multiset(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected_rows)
    assert len(got) == len(want)
    assert got == want
