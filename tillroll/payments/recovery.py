"""Failed payments that are captured on a later try."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal, single_blanks

FAILURES = ["declined", "error"]


def payment_recovery(attempts: DataFrame) -> DataFrame:
    """Per status and reason of failure: failed attempts, those captured later, and the mean seconds to the capture.

    A capture at the same instant is not later. Reasons are compared without case and with single
    blanks, written as ``_``; blank ones are NULL.
    """
    time = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col("attempted_at"))
    later = Window.partitionBy("checkout_id").orderBy("_time").rangeBetween(1, Window.unboundedFollowing)
    rows = attempts.withColumn("_time", time)
    rows = rows.withColumn("_wait", F.min(F.when(F.col("status") == "captured", F.col("_time"))).over(later) - F.col("_time"))
    reason = F.nullif(single_blanks(F.lower("decline_reason"), "_"), F.lit(""))
    found = rows.where(F.col("status").isin(FAILURES)).groupBy("status", reason.alias("decline_reason")).agg(
        F.count("*").alias("failed_count"), F.count("_wait").alias("recovered_count"), (F.avg("_wait") / 1_000_000).alias("avg_seconds_to_capture")
    )
    share = F.col("recovered_count").cast("double") / F.col("failed_count")
    return found.select("status", "decline_reason", "failed_count", "recovered_count", share.alias("recovery_rate"), "avg_seconds_to_capture")
