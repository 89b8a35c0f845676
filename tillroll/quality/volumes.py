"""Days on which a source received unusually many or few rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def volume_anomalies(sources: Sequence[tuple[str, DataFrame, str]], first: dt.date, last: dt.date, days: int = 14) -> DataFrame:
    """Per source and day: distinct ids, the mean of the days before, and whether the day is unusual.

    ``sources`` lists (name, table with an id, time column). A day is unusual when it is further from
    that mean than three sample standard deviations of those days; with equal days, any difference
    counts. The comparison is made in whole numbers. A source's first ``days`` days are not judged.
    """
    counts = [
        table.select("id", F.col(time).cast("date").alias("day")).distinct().groupBy("day").agg(F.count("*").alias("n")).withColumn("source_name", F.lit(name))
        for name, table, time in sources
    ]
    counts = reduce(DataFrame.unionByName, counts)
    spark = counts.sparkSession
    grid = spark.createDataFrame([(name,) for name, _, _ in sources], "source_name string")
    grid = grid.select("source_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    rows = grid.join(counts, ["source_name", "day"], "left").select("source_name", "day", F.coalesce("n", F.lit(0)).alias("row_count"))

    before = Window.partitionBy("source_name").orderBy("day").rowsBetween(-days, -1)
    n = F.col("row_count").cast("decimal(18,0)")
    rows = rows.withColumns({"_days": F.count("*").over(before), "_sum": F.sum(n).over(before), "_squares": F.sum(n * n).over(before)})
    judged = F.col("_days") == days
    # (n - mean)^2 > 9 * variance, both sides times days^2 * (days - 1).
    apart = (n * days - F.col("_sum")).cast("decimal(19,0)")
    spread = F.col("_squares") * days - (F.col("_sum").cast("decimal(19,0)") * F.col("_sum").cast("decimal(19,0)"))
    return rows.select(
        "source_name", "day", "row_count",
        F.when(judged, F.col("_sum").cast("double") / days).alias("usual_count"),
        F.when(judged, apart * apart * (days - 1) > spread * (9 * days)).alias("is_anomaly"),
    )
