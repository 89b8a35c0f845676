"""Order service queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph
from tillroll.service import durations

DURATION_COLUMNS = (
    "order_id string, status string, status_change_count bigint, last_entered_at timestamp_ntz, "
    "seconds_in_status bigint, is_current boolean"
)


def mart_order_status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return typed(durations.order_status_durations(g.raw("raw_order_status_history"), g.stg("stg_orders")), DURATION_COLUMNS)
