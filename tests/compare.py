"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["raw_listings", "search_results", "model_replies", "interest_fetches", "products",
          "listing_observations", "gazetteer", "spec_terms", "search_keywords"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def multiset(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def _coarse(v):
    """Sort key: floats coarsened so that rows equal up to float noise sort together."""
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0, "") if v is None else (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def tolerant_equal(a: Counter, b: Counter) -> bool:
    """Multisets equal up to float rounding (relative 1e-9)."""
    left = sorted(a.elements(), key=lambda r: tuple(_coarse(x) for x in r))
    right = sorted(b.elements(), key=lambda r: tuple(_coarse(x) for x in r))
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def compare(spark_df, tables_dir: str, sql: str):
    """Return (matches, message) comparing a Spark frame with a DuckDB query."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    exp_cols, exp = duck_rows(tables_dir, sql)
    if sorted(got_cols) != sorted(exp_cols):
        return False, f"columns differ: {got_cols} vs {exp_cols}"
    order = sorted(got_cols)
    a, b = multiset(got_cols, got, order), multiset(exp_cols, exp, order)
    if a == b or tolerant_equal(a, b):
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return False, (f"rows {len(got)} vs {len(exp)}; columns {order}\n"
                   f"only spark: {only_spark}\nonly duckdb: {only_duck}")
