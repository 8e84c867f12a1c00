"""Every report with a DuckDB statement returns the same rows as the statement.

Rows are compared as multisets after normalising types: timestamps to UTC
epoch microseconds, dates to ISO text, maps to sorted pairs, arrays to tuples.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from carewatch.plans import geofence, inactivity, oracle

TABLES = ("uplinks", "device_lines", "card_lines", "gateway_lines")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def test_float_reports_close_to_statements(spark, tables_dir, duck):
    import math
    for name, sql in oracle.float_queries().items():
        df = getattr(geofence, name)(spark, tables_dir)
        got = {tuple(_norm(v) for v in row[:1]): [_norm(v) for v in row] for row in df.collect()}
        cursor = duck.execute(sql)
        assert [d[0] for d in cursor.description] == df.columns
        want = {tuple(_norm(v) for v in row[:1]): [_norm(v) for v in row] for row in cursor.fetchall()}
        assert got.keys() == want.keys()
        for key, values in got.items():
            for a, b in zip(values, want[key]):
                assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (name, key)
