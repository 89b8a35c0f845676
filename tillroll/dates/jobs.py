"""Calendar queries over the fixed daily spine; no table changes their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.dates import dim_date as _dim_date
from tillroll.dates import time_spine as _time_spine


def time_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return _time_spine(spark)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_date(time_spine(spark, base_dir))
