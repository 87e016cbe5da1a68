"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "series_obs", "pop_snapshots", "api_responses", "index_pages",
    "file_fetches", "mirror_objects", "sync_states",
]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return f"{v.year:04d}-{v.month:02d}-{v.day:02d} {v.hour:02d}:{v.minute:02d}:{v.second:02d}.{v.microsecond:06d}"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(df: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9, columns: list[str] | None = None):
    """Same rows (as a multiset) and same column names; floats compared with a tolerance."""
    dcols, drows = duck(tables_dir, sql)
    if columns is not None:
        df = df.select(*columns)
        idx = [dcols.index(c) for c in columns]
        drows = [tuple(r[i] for i in idx) for r in drows]
        dcols = columns
    assert df.columns == dcols, f"columns {df.columns} != {dcols}"
    s = sorted((tuple(_norm(v) for v in r) for r in _spark_rows(df)), key=_sort_key)
    d = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    assert len(s) == len(d), f"{len(s)} Spark rows != {len(d)} DuckDB rows"
    for a, b in zip(s, d):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duck  {b}"
