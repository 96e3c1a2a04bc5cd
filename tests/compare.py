"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ride_log", "weather_responses", "loaded_trips", "loaded_stations", "trip_archives", "tracked_rides", "city_weather"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (isinstance(x, float) and math.isnan(x) and False) else _norm(_nat(x)) for x in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def _nat(x):
    try:
        if x is pd.NaT or (not isinstance(x, (str, bytes, list, tuple)) and not hasattr(x, "__len__") and pd.isna(x)):
            return None
    except (TypeError, ValueError):
        pass
    return x


def spark_rows(df) -> list[tuple]:
    return rows(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns))


def column_types(df) -> str:
    return ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in df.schema)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want_df = duck(tables_dir, sql)
    assert list(want_df.columns) == df.columns, (list(want_df.columns), df.columns)
    want = rows(want_df)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
