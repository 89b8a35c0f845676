"""Scheduled builds as queries: each takes (spark, base_dir) and builds into a fresh folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import typed
from tillroll.plans import builds
from tillroll.plans.graph import ModelGraph
from tillroll.quality.history import add_test_results, model_assertions
from tillroll.sources import work_dir

#: When these builds take place; a scheduler passes its own time.
RUN_AT = dt.datetime(2026, 1, 1)


def store_sales_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.store_sales_refresh_rows(spark, base_dir, work_dir(spark, "store_sales_build"), RUN_AT)


def web_analytics_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.web_analytics_refresh_rows(spark, base_dir, work_dir(spark, "web_build"))


def account_history_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.account_history_refresh_rows(spark, base_dir, work_dir(spark, "history_build"), RUN_AT)


def nightly_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.nightly_build(spark, base_dir, work_dir(spark, "nightly_build"), RUN_AT)


#: Two nights, of which the second was run again.
NIGHTS = (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2))


def model_test_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored outcomes of the assertions on the models, after each night's build."""
    folder = work_dir(spark, "test_history")
    for run_at in NIGHTS:
        with builds.tested_models(ModelGraph(spark, base_dir)) as models:
            found = add_test_results(model_assertions(models), folder, run_at)
    return typed(found, "run_at timestamp_ntz, check_name string, failures bigint, status string")
