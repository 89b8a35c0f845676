"""Marketing queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import marketing
from tillroll.plans.graph import ModelGraph


def fct_campaign_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return marketing.fct_campaign_attribution(g.stg("stg_checkouts"), g.stg("stg_marketing_events"))
