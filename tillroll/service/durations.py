"""Time that orders spend in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: In which order changes at the same time follow each other; other statuses come last.
STATUSES = ["placed", "processing", "fulfilled", "delivered", "cancelled"]


def order_status_durations(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order and status: changes to it, the latest one, and the whole seconds spent in it.

    ``changes`` has id, order_id, status and occurred_at. A change lasts until the order's next one;
    the last is still open and adds no time. Replays count once, changes of unknown orders not at all.
    """
    place = F.nullif(F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status")), F.lit(0))
    follow = Window.partitionBy("order_id").orderBy("occurred_at", place.asc_nulls_last(), "id")
    rows = changes.select("id", "order_id", "status", "occurred_at").distinct().join(orders.select("order_id").distinct(), "order_id", "left_semi")
    rows = rows.withColumn("_next", F.lead("occurred_at").over(follow))
    spent = F.sum(F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("_next")))
    return rows.groupBy("order_id", "status").agg(
        F.count("*").alias("status_change_count"),
        F.max("occurred_at").alias("last_entered_at"),
        F.floor(spent / F.lit(1_000_000)).alias("seconds_in_status"),
        F.bool_or(F.col("_next").isNull()).alias("is_current"),
    )
