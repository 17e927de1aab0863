"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``data_dir``, named by the table."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (datetime.date, datetime.datetime, str, int, bool)):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, ordered: bool = False) -> None:
    got = [tuple(_norm(x) for x in r) for r in spark_rows]
    want = [tuple(_norm(x) for x in r) for r in expected_rows]
    if ordered:
        assert got == want, f"ordered mismatch:\n got {got[:5]}\nwant {want[:5]}"
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    assert_same_rows(df.collect(), duck_rows(data_dir, sql), ordered=ordered)
