"""Data checks that return the violating rows, and a report of their failure counts.

A predicate that evaluates to NULL is not a violation. Each check is one filter, an
aggregation or an anti join, so it runs at the scale of the table it checks; the report
counts every check's rows in one small job per check and unions the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal
from tillroll.functions.ids import moved_short, short_id


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_col: str = "n_records") -> DataFrame:
    """Each non-NULL value of ``col`` that occurs more than once, with its number of rows."""
    return check_unique_combination(df, [col], count_col)


def check_unique_combination(df: DataFrame, cols: Sequence[str], count_col: str = "n_records") -> DataFrame:
    """Each combination of non-NULL ``cols`` that occurs more than once, with its number of rows."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return moved_short(
        df.filter(cond),
        lambda rows: rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1),
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field`` (an anti join)."""
    is_text = dict(child.dtypes)[col] == dict(parent.dtypes)[field] == "string"
    key = short_id if is_text else lambda c: c
    keys = parent.select(key(F.col(field)).alias("_parent_key")).distinct()
    rows = child.filter(F.col(col).isNotNull()).withColumn("_key", key(F.col(col)))
    return rows.join(keys, F.col("_key") == F.col("_parent_key"), "left_anti").drop("_key")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values`` (exact comparison)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL is not a violation)."""
    return df.filter(~predicate)


def check_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the inclusive bounds."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return df.filter(c.isNotNull() & bad)


@dataclass(frozen=True)
class CheckResult:
    name: str
    severity: str
    rows: DataFrame


def check_report(checks: Sequence[CheckResult]) -> DataFrame:
    """One row per check: failure count and pass, warn or fail by severity."""
    parts = [
        c.rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"), "failures"
        )
        for c in checks
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_name", "severity", "failures",
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
        .alias("status"),
    )


def source_freshness(sources: Sequence[tuple[str, DataFrame, str]], as_of) -> DataFrame:
    """Newest load time of each source and its age in whole seconds at ``as_of``.

    ``sources`` lists (name, table, load-time column); each contributes one ``max``.
    """
    parts = [
        df.agg(F.max(col).alias("max_loaded_at")).select(F.lit(name).alias("source_name"), "max_loaded_at")
        for name, df, col in sources
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "source_name", "max_loaded_at",
        F.timestamp_diff("SECOND", F.col("max_loaded_at"), ntz_literal(as_of)).alias("age_seconds"),
    )
