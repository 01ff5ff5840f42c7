"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of a query's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from zonestream.session import build_session

PROJECT_TABLES = ["device_positions", "ingest_messages", "zone_commands", "session_log",
                  "zone_requests", "channel_events"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="zonestream-tests-")
    session = build_session("local[4]", "zonestream-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{work}/shared",
        "spark.driver.memory": "4g",
    })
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
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def norm_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def duck_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_same_rows(df, sql: str, data_dir: str, columns=None):
    """The query's rows equal the statement's rows (as multisets)."""
    columns = columns or df.columns
    got = norm_rows([r.asDict() for r in df.collect()], columns)
    want = norm_rows(duck_rows(sql, data_dir), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
