"""Exact and approximate discrete quantiles without gathering a column in one task.

``exact_quantiles`` returns, for each share p, the smallest value v such that at least
p of the non-NULL values are <= v (the discrete definition). It works in three
distributed steps: count rows per distinct value (map-side combined, so a value held
by a third of the rows is one row), cut the value range into at most ``buckets`` ranges
with approximate quantiles, and turn per-range counts (a table of ``buckets`` rows) into
running counts. The cumulative count of every distinct value is then known exactly
from a window within its range, and the threshold is a global ``min``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, col: str, shares: Sequence[float], buckets: int = 256) -> DataFrame:
    """One row with one column ``q<i>`` per share: the exact discrete quantile of ``col``.

    Only the ``buckets - 1`` approximate split points reach the Spark driver; every count is
    exact and computed on the executors.
    """
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    probs = [i / buckets for i in range(1, buckets)]
    row = vals.agg(F.percentile_approx(F.col("v").cast("double"), probs, 10000).alias("s")).first()
    splits = sorted(set(row["s"] or [])) if row is not None else []
    split_arr = F.array(*[F.lit(float(x)) for x in splits]) if splits else F.array().cast("array<double>")
    # Range index of every distinct value: how many split points lie strictly below it.
    with_range = counts.select(
        "v", "n", F.size(F.filter(split_arr, lambda x: x < F.col("v").cast("double"))).alias("r")
    )
    per_range = with_range.groupBy("r").agg(F.sum("n").alias("rn"))
    w_prefix = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix = per_range.select(
        "r",
        F.coalesce(F.sum("rn").over(w_prefix), F.lit(0)).alias("before"),
        F.sum("rn").over(w_all).alias("total"),
    )
    w_in = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = with_range.join(prefix, "r").select(
        "v", "total", (F.col("before") + F.sum("n").over(w_in)).alias("cum")
    )
    aggs = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(Decimal(str(p)))), F.col("v"))).alias(f"q{i}")
        for i, p in enumerate(shares)
    ]
    return cum.agg(*aggs)


def approx_quantiles(df: DataFrame, col: str, shares: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row with ``q<i>`` per share from Spark's approximate percentile (rank error 1/accuracy)."""
    return df.agg(
        *[F.percentile_approx(F.col(col), float(p), accuracy).alias(f"q{i}") for i, p in enumerate(shares)]
    )


def exact_quantiles_many(df: DataFrame, shares_by_col: dict[str, Sequence[float]], buckets: int = 256) -> dict[str, list]:
    """Exact discrete quantiles of several columns in two Spark jobs.

    One job computes every column's approximate split points; one more job counts
    values per (column, value), places them in ranges and picks each threshold. Returns
    {column: [quantile per share]}.
    """
    cols = list(shares_by_col)
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c) for c in cols]).first()
    parts = []
    for i, c in enumerate(cols):
        splits = sorted(set((row[c] if row is not None else None) or []))
        arr = F.array(*[F.lit(float(x)) for x in splits]) if splits else F.array().cast("array<double>")
        vals = df.select(F.col(c).cast("decimal(38,6)").alias("v")).filter(F.col("v").isNotNull())
        counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select(
            F.lit(i).alias("c"), "v", "n", F.size(F.filter(arr, lambda x: x < F.col("v").cast("double"))).alias("r")
        ))
    with_range = parts[0]
    for p_ in parts[1:]:
        with_range = with_range.unionByName(p_)
    per_range = with_range.groupBy("c", "r").agg(F.sum("n").alias("rn"))
    w_prefix = Window.partitionBy("c").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("c")
    prefix = per_range.select(
        "c", "r", F.coalesce(F.sum("rn").over(w_prefix), F.lit(0)).alias("before"), F.sum("rn").over(w_all).alias("total")
    )
    w_in = Window.partitionBy("c", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = with_range.join(prefix, ["c", "r"]).select("c", "v", "total", (F.col("before") + F.sum("n").over(w_in)).alias("cum"))
    aggs = []
    for i, c in enumerate(cols):
        for j, p in enumerate(shares_by_col[c]):
            hit = (F.col("c") == i) & (F.col("cum") >= F.ceil(F.col("total") * F.lit(Decimal(str(p)))))
            aggs.append(F.min(F.when(hit, F.col("v"))).alias(f"q_{i}_{j}"))
    res = cum.agg(*aggs).first()
    out = {}
    types = dict(df.dtypes)
    for i, c in enumerate(cols):
        vals_ = []
        for j in range(len(shares_by_col[c])):
            v = res[f"q_{i}_{j}"] if res is not None else None
            vals_.append(_as_column_type(v, types[c]))
        out[c] = vals_
    return out


def _as_column_type(v, dtype: str):
    """Return a threshold in its column's Python type (integers stay integers)."""
    if v is None:
        return None
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return int(v)
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        return v.quantize(Decimal(1).scaleb(-scale))
    if dtype in ("double", "float"):
        return float(v)
    return v
