"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if hasattr(value, "item"):
        return _cell(value.item())
    return value


def rows(df: pd.DataFrame, columns, date_columns=()) -> Counter:
    df = df[list(columns)].copy()
    for c in date_columns:
        df[c] = pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d")
    df = df.astype(object).where(df.notna(), None)
    return Counter(tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None))


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, root: str, sql: str) -> None:
    """Same columns and the same multiset of rows (floats compared with a tolerance)."""
    dates = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows(got, got.columns, dates).elements(), key=_key)
    w = sorted(rows(want, got.columns, dates).elements(), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. got/expected {bad[:2]}"
