"""Comparison helpers for tests."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):  # sessions under test use UTC, without naming it
        return value.tz_convert("UTC").tz_localize(None).to_pydatetime() if value.tz else value.to_pydatetime()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(f"{tables}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).fetchdf()
    return list(df.columns), [tuple(r) for r in df.itertuples(index=False)]


def same_rows(spark_df, columns, expected, digits: int = 9) -> tuple[bool, str]:
    got = sorted((tuple(normalise(r[c], digits) for c in columns) for r in spark_df.collect()), key=repr)
    exp = sorted((tuple(normalise(v, digits) for v in r) for r in expected), key=repr)
    if got == exp:
        return True, ""
    a, b = set(exp) - set(got), set(got) - set(exp)
    return False, f"{len(exp)} expected vs {len(got)} rows; only expected: {list(a)[:3]}; only got: {list(b)[:3]}"
