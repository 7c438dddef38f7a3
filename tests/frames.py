"""Order-insensitive comparison of a Spark result with a DuckDB query of the expected result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("stores", "products", "shoppers", "shopper_updates", "receipts", "upload_lines")


def duckdb_over(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records):
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5):
    """Return a list of differences (empty when the results agree as multisets)."""
    got_cols = spark_df.columns
    pdf = spark_df.toPandas()
    got = _rows(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None))
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        problems.append(f"columns {got_cols} != {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g} != duckdb {w}")
            if len(problems) >= max_report:
                break
    return problems
