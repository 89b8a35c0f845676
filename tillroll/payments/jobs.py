"""Payment queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import typed
from tillroll.payments import recovery
from tillroll.plans.graph import ModelGraph

RECOVERY_COLUMNS = (
    "status string, decline_reason string, failed_count bigint, recovered_count bigint, recovery_rate double, "
    "avg_seconds_to_capture double"
)


def payment_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(recovery.payment_recovery(ModelGraph(spark, base_dir).stg("stg_payment_attempts")), RECOVERY_COLUMNS)
