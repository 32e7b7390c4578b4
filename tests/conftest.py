"""Shared fixtures: one local Spark session, test-data folders, and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
if hasattr(time, "tzset"):
    time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v)))
    if isinstance(v, float):
        return ("num", repr(v))
    return ("v", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]
    for n in names:
        path = os.path.join(folder, n + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str):
    cols, want = duckdb_rows(folder, sql)
    assert spark_df.columns == cols
    got = [tuple(r) for r in spark_df.collect()]
    g, w = normalized(got), normalized(want)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} vs {len(w)} rows; only spark: {sorted(gs - ws, key=repr)[:5]}; "
            f"only duckdb: {sorted(ws - gs, key=repr)[:5]}"
        )
