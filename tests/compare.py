"""Compare a Spark result with a DuckDB result as multisets of rows.

Values are put in one canonical form first: dates and timestamps as ISO text
(timestamps in UTC), nested values as sorted-key text, doubles compared with
a relative tolerance of 1e-9 (NaN equals NaN).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "vitals_events", "report_responses", "lcp_report", "inp_report", "cls_report", "rating_bounds",
)


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_text(_canon(x))}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _canon(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_text(_canon(x)) for x in v) + "]"
    return v


def _text(v) -> str:
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    return repr(v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_of_spark(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_canon(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_canon(v) for v in r) for r in cur.fetchall()]


def diff(spark_rows: tuple[list[str], list[tuple]], duck_rows: tuple[list[str], list[tuple]], limit: int = 5) -> list[str]:
    """Differences between two results (empty when they agree)."""
    s_cols, s = spark_rows
    d_cols, d = duck_rows
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(d)}")
    s_sorted = sorted(s, key=_sort_key)
    d_sorted = sorted(d, key=_sort_key)
    shown = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   duckdb {b}")
            shown += 1
            if shown >= limit:
                break
    return problems
