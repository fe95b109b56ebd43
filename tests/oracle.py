"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("messages", "topic_log", "lake_commands", "retrain_rows", "batch_log", "model_scores",
          "candidate_models", "label_map", "token_vocab", "model_versions")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, source_dir: str, sql: str) -> None:
    """Assert equal columns and equal multisets of rows (doubles rounded to 6 places)."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(source_dir, sql)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    if s_sorted != d_sorted:
        s_set, d_set = pd.Series(s_sorted).value_counts(), pd.Series(d_sorted).value_counts()
        only_s = [r for r in s_set.index if s_set[r] != d_set.get(r, 0)][:5]
        only_d = [r for r in d_set.index if d_set[r] != s_set.get(r, 0)][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark-only {only_s}; duckdb-only {only_d}")
