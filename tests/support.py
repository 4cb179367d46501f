"""Helpers for tests: DuckDB reference runs and multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("purchases", "product_docs", "order_feed", "member_purchases")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def normalize_rows(rows, digits: int = 4) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float, unit: float) -> bool:
    """Equal within ``rel``, or one rounding unit apart (a value near a rounding tie)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1.5 * unit)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, unit) for x, y in zip(a, b))
    return a == b


def _signature(row) -> tuple:
    """The row without its float values, for pairing rows that differ only in floats."""
    return tuple(None if isinstance(v, float) else v for v in row)


def _pair_within_tolerance(missing: Counter, extra: Counter, rel: float, unit: float) -> tuple[Counter, Counter]:
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, cand in enumerate(right):
            if _signature(cand) == _signature(row) and _close(row, cand, rel, unit):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_rows(spark_df, expected_rows, digits: int = 4, expected_cols=None, rel: float = 1e-9):
    """Multiset equality; floats equal after rounding, or else within a relative tolerance.

    NaN equals NaN and None equals None.
    """
    got_cols = spark_df.columns
    if expected_cols is not None:
        assert list(got_cols) == list(expected_cols), (got_cols, expected_cols)
    got = normalize_rows(spark_df.collect(), digits)
    want = normalize_rows(expected_rows, digits)
    missing = want - got
    extra = got - want
    if missing or extra:
        missing, extra = _pair_within_tolerance(missing, extra, rel, 10.0**-digits)
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(spark_df, sql: str, folder: str, digits: int = 4):
    cols, rows = duckdb_rows(sql, folder)
    assert_same_rows(spark_df, rows, digits, expected_cols=cols)
