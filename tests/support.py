"""Helpers shared by the test suites: a Spark session and row comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("demand_data", "inventory_data", "feed_messages", "erp_extracts", "loaded_orders", "forecast_requests")


def scale_folder(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def make_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockpulse-test-"))
    return session


def normalise(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (bool, int, str)):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    rows = [tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(rows, key=_sort_key)


def duck_rows(sql: str, folder: str, columns=None, tables=TABLES):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    columns = columns or names
    index = [names.index(c) for c in columns]
    return sorted((tuple(normalise(r[i]) for i in index) for r in rows), key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows_equal(got, want):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(same_value(a, b) for a, b in zip(g, w)), (g, w)


def assert_same(df, sql: str, folder: str):
    assert_rows_equal(spark_rows(df), duck_rows(sql, folder, df.columns))
