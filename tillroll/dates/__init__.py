"""Calendar models: the daily spine and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPINE_START = dt.date(2000, 1, 1)
SPINE_END = dt.date(2030, 1, 1)


def time_spine(spark: SparkSession, start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    """One row per day with start <= day < end."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))).alias("date_day")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar parts of each spine day; weeks start on Sunday and days before the first Sunday are week 0."""
    d = F.col("date_day")
    return spine.select(
        F.md5(F.date_format(d, "yyyy-MM-dd")).alias("date_id"),
        d.alias("date_day"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_number"),
        F.dayofweek(d).alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
