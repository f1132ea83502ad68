"""Shared fixtures: a local Spark session, the test-data folders and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

from cabstream.schemas import TABLES
from cabstream.session import build_session

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="cabstream-tests")
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


def folder(name: str) -> str:
    """``sf0.01`` and friends live under TEST_DATA_DIR; ``odd`` is their sibling with dirty rows."""
    base = data_root()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


def duck(folder_path: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        p = os.path.join(folder_path, f"{name}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return ("ts", (d.days * 86400 + d.seconds) * 1000000 + d.microseconds)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark {only_a}; only in expected {only_b}")
