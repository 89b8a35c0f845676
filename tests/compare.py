"""Helpers that compare a Spark result with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    g, e = as_multiset(got), as_multiset(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(expected)}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
