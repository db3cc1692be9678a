"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["deal_reviews", "review_exports", "score_requests", "score_replies", "feature_manifest"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, 0)
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, v)


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    expected_rows = duck(data_dir).execute(sql).fetchall()
    actual_rows = [tuple(r) for r in spark_df.collect()]
    exp, act = normalise(expected_rows), normalise(actual_rows)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    for a, e in zip(act, exp):
        assert a == e, f"first difference: spark {a} vs duckdb {e}"
