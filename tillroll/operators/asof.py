"""As-of join with a bounded lookback, without pairing rows and without hot groups.

For each left row at time t, find the right row of the same key with the latest time
in [t - lookback, t] (ties broken by the smallest tie column). Time is cut into buckets
of width lookback / m, so a match lies in t's bucket or one of the m buckets before:

- each bucket's single latest right row is a plain aggregate; the latest of the m
  buckets before a bucket is a range window over that per-(key, bucket) table, whose
  size is bounded by the time span, not by the rows. If that row is older than
  t - lookback, no row of those buckets qualifies, since it is their latest;
- t's own bucket is searched by one window over the union of left and right rows of
  that (key, bucket), carrying the last right row seen forward.

No group is larger than one key's rows in one bucket (an hour by default for a week),
and no pairs are formed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal


_EPOCH = dt.datetime(1970, 1, 1)


def _micros_col(c):
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ value, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), c.cast("timestamp_ntz"))


def _micros(c: str):
    return _micros_col(F.col(c))


def asof_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lookback: dt.timedelta,
    tie: str,
    right_cols: Sequence[str],
    buckets_per_lookback: int = 168,
) -> DataFrame:
    """Left rows that have a match, with the matched right row's ``right_cols`` (and its time).

    ``key`` names the join column on both sides; NULL keys never match. Times are
    TIMESTAMP_NTZ and compared by their wall clock, whatever the session time zone.
    """
    m = max(1, int(buckets_per_lookback))
    span = int(lookback.total_seconds() * 1_000_000)
    width = max(1, span // m)
    m = -(-span // width)  # buckets before t's own that can hold a match
    payload = list(dict.fromkeys([right_time, tie, *right_cols]))
    r = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.floor(_micros(right_time) / width).alias("_b"),
        _micros(right_time).alias("_t"),
        F.struct(*[F.col(c) for c in payload]).alias("_r"),
    )
    left_cols = left.columns
    l_ = left.filter(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.floor(_micros(left_time) / width).alias("_b"),
        _micros(left_time).alias("_t"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )

    # Latest right row per (key, bucket): latest time, then the smallest tie value.
    best = r.groupBy("_k", "_b").agg(
        F.min_by("_r", F.struct((-F.col("_t")).alias("nt"), F.col(f"_r.{tie}").alias("tie"))).alias("_best"),
        F.max("_t").alias("_bt"),
    )
    # Latest of the m buckets before each bucket that holds left rows. Times of different
    # buckets never tie, so the maximum time decides.
    left_buckets = l_.select("_k", "_b").distinct().withColumn("_is_left", F.lit(True))
    grid = best.select("_k", "_b", F.struct("_bt", "_best").alias("_cand")).unionByName(
        left_buckets.select("_k", "_b", F.lit(None).cast(best.select(F.struct("_bt", "_best")).schema[0].dataType).alias("_cand")),
    ).groupBy("_k", "_b").agg(F.max("_cand").alias("_cand"))
    w_prev = Window.partitionBy("_k").orderBy("_b").rangeBetween(-m, -1)
    prev = (
        grid.withColumn("_p", F.max("_cand").over(w_prev))
        .join(left_buckets, ["_k", "_b"], "inner")
        .select("_k", "_b", F.col("_p._best").alias("_prev"))
    )

    # Same bucket: right rows sort before left rows at equal time; among right rows at
    # one time the smallest tie value comes last, so it is the one carried forward.
    tagged = r.select("_k", "_b", "_t", F.lit(0).alias("_side"), F.col(f"_r.{tie}").alias("_tie"), "_r",
                      F.lit(None).cast(l_.schema["_l"].dataType).alias("_l")).unionByName(
        l_.select("_k", "_b", "_t", F.lit(1).alias("_side"), F.lit(None).cast(r.schema["_r"].dataType.fields[1].dataType).alias("_tie"),
                  F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), "_l")
    )
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t"), F.col("_side"), F.col("_tie").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    same = (
        tagged.withColumn("_same", F.last("_r", ignorenulls=True).over(w))
        .filter(F.col("_side") == 1)
        .select("_k", "_b", "_t", "_l", "_same")
    )
    joined = same.join(prev, ["_k", "_b"], "left")
    lo = F.col("_t") - F.lit(span)
    prev_ok = F.col("_prev").isNotNull() & (_micros_of("_prev", right_time) >= lo)
    chosen = F.when(F.col("_same").isNotNull(), F.col("_same")).when(prev_ok, F.col("_prev"))
    out = joined.select("_l", chosen.alias("_m")).filter(F.col("_m").isNotNull())
    return out.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols], *[F.col(f"_m.{c}").alias(c) for c in payload])


def _micros_of(struct_col: str, field: str):
    return _micros_col(F.col(f"{struct_col}.{field}"))
