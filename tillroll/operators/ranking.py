"""Skew-safe ranking and deduplication.

A plain ``row_number`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a third of the rows then runs as one task. ``sequence_within``
splits each key by a coarse bucket (a day, a month): it counts rows per (key, bucket),
turns those counts into offsets with a window over the few buckets of each key, and
numbers rows only inside (key, bucket). No group is larger than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ids import id_columns, moved_short, with_id_texts, with_short_ids


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    tie_breakers: Sequence[str],
    out: str = "seq",
) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` ordered by ``bucket`` then ``tie_breakers``.

    ``bucket`` is an orderable column (for example a day); rows are ordered by it first.
    NULL keys are numbered among themselves, NULL buckets come first.
    """
    keys = list(keys)
    ids = [c for c in id_columns(df) if c not in (bucket, *tie_breakers)]
    df = with_short_ids(df, *ids) if ids else df
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in tie_breakers])
    numbered = df.withColumn("_rn", F.row_number().over(w_in))
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys + [bucket]]
    # Every (key, bucket) has an offset row, so a left join keeps all rows; being an outer
    # join on the offsets' unique keys, the optimizer can drop it when the number is unused.
    joined = numbered.join(offsets, cond, "left")
    found = joined.select(
        *[numbered[c] for c in df.columns],
        (F.coalesce(offsets["_offset"], F.lit(0)) + numbered["_rn"]).cast("int").alias(out),
    )
    return with_id_texts(found, *ids)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order`` (a top-1 per group that Spark plans as a group limit).

    Use only for keys that are not hot; the whole key's rows meet in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in ``keys`` are exact copies."""
    return moved_short(df, lambda rows: rows.dropDuplicates(list(keys)))
