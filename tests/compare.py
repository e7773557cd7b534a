"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["reviews", "product_meta", "ranking_requests", "category_stems", "sentiment_lexicon"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def _pair_leftovers(only_a: Counter, only_b: Counter, tol: float) -> tuple[Counter, Counter]:
    """Match rows that differ only by float rounding (summation order)."""
    rest_b = list(only_b.elements())
    unmatched_a = Counter()
    for row in only_a.elements():
        for i, other in enumerate(rest_b):
            if _close(row, other, tol):
                del rest_b[i]
                break
        else:
            unmatched_a[row] += 1
    return unmatched_a, Counter(rest_b)


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5, tol: float = 1e-8) -> str:
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = _pair_leftovers(a - b, b - a, tol)
    if not only_a and not only_b:
        return ""
    lines = [f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}"]
    lines += [f"  spark only: {r}" for r in list(only_a)[:show]]
    lines += [f"  duckdb only: {r}" for r in list(only_b)[:show]]
    return "\n".join(lines)
