"""Shared fixtures: one local SparkSession, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("web_sessions", "funnel_pages", "session_feed")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("funnelworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck(data_dir: str, sql: str):
    """Run reference SQL in DuckDB over views of the Parquet tables; returns (columns, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_df, data_dir: str, sql: str):
    """Compare a Spark result with reference SQL as unordered bags of rows, column by column."""
    cols, expected = duck(data_dir, sql)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = bag([tuple(r) for r in actual]), bag(expected)
    assert len(a) == len(e), (len(a), len(e))
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, diffs[:5]
