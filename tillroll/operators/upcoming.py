"""The next time of the same key at or after each row's own, without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(rows: DataFrame, times: DataFrame, key: str, at: str, time: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the earliest ``time`` of their key in ``times`` that is not before ``at``, or NULL.

    Rows without a key or time are left out. The row's own day is searched by one window per key and
    day; later days by their earliest times, of which a key has no more than the data has days.
    """
    wanted = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row")
    )
    marks = times.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.col(time).alias("_time")).dropna().distinct()
    both = wanted.unionByName(marks, allowMissingColumns=True).withColumn("_day", F.col("_at").cast("date"))
    rest_of_day = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later_days = Window.partitionBy("_key").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy("_key", "_day").agg(F.min("_time").alias("_first")).withColumn("_later", F.min("_first").over(later_days))
    found = both.withColumn("_same", F.min("_time").over(rest_of_day)).where("_row IS NOT NULL")
    return found.join(days, ["_key", "_day"]).select("_row.*", F.coalesce("_same", "_later").alias(name))
