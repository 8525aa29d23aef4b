"""Shared fixtures: one local Spark session, the data folders, DuckDB comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("retail_orders", "order_items", "order_status_updates", "order_feed_lines", "order_tracking")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The smallest scale's tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]").appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxMetadataStringLength", "10000")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
    session.stop()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize())
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def assert_same_bag(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(folder, sql)
    got = rows_of(df)
    assert df.columns == cols
    assert collections.Counter(got) == collections.Counter(expected)
    if ordered:
        assert got == expected


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)
