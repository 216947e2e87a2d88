"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["organizations", "users", "training_modules", "lessons", "quizzes", "quiz_questions",
          "org_module_assignments", "user_module_progress", "quiz_results", "simulations", "simulation_events",
          "api_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.ndarray):
        return [_cell(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_cell(x) for x in v]
    if isinstance(v, dict):
        return {k: _cell(x) for k, x in v.items()}
    if v is pd.NaT:
        return None
    return v


def rows(records) -> list[tuple]:
    return [tuple(json.dumps(_cell(x), sort_keys=True, default=str) for x in rec) for rec in records]


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return list(sdf.columns), rows([[_plain(x) for x in r] for r in sdf.collect()])


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows([[_plain(x) for x in r] for r in cur.fetchall()])


def assert_same(sdf, folder: str, sql: str, ordered: bool = False) -> None:
    cols_s, got = spark_rows(sdf)
    cols_d, want = sql_rows(folder, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
