"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders (sf0.001, sf0.01, sf0.1) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["transactions", "test_transactions", "products", "stores", "forecast_submissions"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.001") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="shelfcast-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(v):
    if isinstance(v, float):
        return (False, "nan" if math.isnan(v) else f"{round(v, 4):.4f}")
    return (v is None, str(v))


def rows_of(records) -> list[tuple]:
    """Rows as tuples in a canonical order (floats ordered by their rounded value)."""
    return sorted((tuple(r) for r in records), key=lambda t: tuple(_sort_key(x) for x in t))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(x, y) -> bool:
    return len(x) == len(y) and all(same_value(a, b) for a, b in zip(x, y))


def assert_same_rows(spark_df, duck_rel_or_rows, columns=None):
    """Equal multisets of rows; doubles equal within 1e-9 (relative or absolute), NaN equals NaN."""
    got = spark_df.collect()
    if hasattr(duck_rel_or_rows, "fetchall"):
        expected = duck_rel_or_rows.fetchall()
    else:
        expected = duck_rel_or_rows
    if columns is not None:
        assert spark_df.columns == columns
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not same_rows(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


@pytest.fixture(scope="session")
def only():
    """Optional comma-separated job names to restrict the reference SQL checks."""
    return os.environ.get("SHELFCAST_ONLY", "")
