"""Build metadata: data-test outcomes, run health and model build times, from stored run results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import ntz_literal


def mart_data_quality(test_results: DataFrame, models: DataFrame, project: str = "tillroll") -> DataFrame:
    """Latest result per test on the project's own models, with failing and warning flags."""
    own = models.filter(F.col("package_name") == project).select(F.col("unique_id").alias("model_unique_id"))
    r = test_results.join(own, "model_unique_id", "inner")
    cols = [c for c in r.columns if c != "test_unique_id"]
    latest = r.groupBy("test_unique_id").agg(F.max_by(F.struct(*cols), F.struct("created_at", "invocation_id")).alias("_r"))
    out = latest.select("test_unique_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    return out.select(
        "test_unique_id", "model_unique_id", "test_name", F.upper("test_sub_type").alias("test_kind"), "table_name", "column_name",
        "severity", "status", "failures", "created_at", (F.col("status") == "fail").alias("is_failing"),
        (F.col("status") == "warn").alias("is_warning"),
    )


def mart_run_health(run_results: DataFrame, test_results: DataFrame, invocations: DataFrame) -> DataFrame:
    """Per build run: models and tests by status, total seconds; success means no model, snapshot or seed error."""
    built = F.col("resource_type").isin("model", "snapshot", "seed")
    g = run_results.groupBy("invocation_id").agg(
        F.count_if(built).alias("models_run"), F.count_if(built & (F.col("status") == "success")).alias("models_succeeded"),
        F.count_if(built & (F.col("status") == "error")).alias("models_errored"),
        F.count_if(built & (F.col("status") == "skipped")).alias("models_skipped"),
        F.sum("execution_time").alias("total_seconds"),
    )
    tests = test_results.groupBy("invocation_id").agg(
        F.count("*").alias("tests_run"), F.count_if(F.col("status").isin("fail", "error")).alias("tests_failed")
    )
    j = invocations.join(g, "invocation_id", "left").join(tests, "invocation_id", "left")
    return j.select(
        "invocation_id", "command", "target_name", "created_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["models_run", "models_succeeded", "models_errored", "models_skipped", "tests_run", "tests_failed"]],
        F.round(F.coalesce("total_seconds", F.lit(0.0)), 3).alias("total_seconds"),
        (F.coalesce("models_errored", F.lit(0)) == 0).alias("is_success"),
    )


def model_runs(run_results: DataFrame, models: DataFrame, project: str = "tillroll") -> DataFrame:
    """Per model run of the project: seconds, rows affected, success and error flags."""
    own = models.filter(F.col("package_name") == project).select(F.col("unique_id"))
    r = run_results.filter(F.col("resource_type").isin("model", "snapshot", "seed")).join(own, "unique_id", "inner")
    return r.select(
        "model_execution_id", "unique_id", "invocation_id", "name", "resource_type", "materialization",
        F.round("execution_time", 3).alias("execution_seconds"), "rows_affected", "created_at",
        (F.col("status") == "success").alias("is_success"), (F.col("status") == "error").alias("is_error"),
    )


def mart_model_performance(model_runs: DataFrame, recent: int = 5) -> DataFrame:
    """Per model: seconds of its ``recent`` newest runs against those before, and how its status changed last.

    The status trend compares the newest run with the one before: ``stable`` and ``failing`` stayed as
    they were, ``broken`` and ``recovered`` changed. A first run is compared with itself.
    """
    newest_first = Window.partitionBy("unique_id").orderBy(F.desc("created_at"), F.desc("model_execution_id"))
    runs = model_runs.withColumn("_age", F.row_number().over(newest_first))
    new, at = F.col("_age") <= recent, lambda age, c: F.max(F.when(F.col("_age") == age, F.col(c)))
    out = runs.groupBy("unique_id").agg(
        at(1, "name").alias("name"), at(1, "materialization").alias("materialization"), F.count("*").alias("runs"), F.count_if("is_error").alias("errors"),
        F.max("created_at").alias("last_run_at"), F.round(F.avg(F.when(new, F.col("execution_seconds"))), 3).alias("recent_avg_seconds"),
        F.round(F.avg(F.when(~new, F.col("execution_seconds"))), 3).alias("earlier_avg_seconds"),
        at(1, "is_error").alias("_now"), F.coalesce(at(2, "is_error"), at(1, "is_error")).alias("_before"),
    )
    trend = F.when(F.col("_now"), F.when(F.col("_before"), "failing").otherwise("broken")).otherwise(F.when(F.col("_before"), "recovered").otherwise("stable"))
    return out.withColumn("status_trend", trend).drop("_now", "_before")


def slowest_models(model_runs: DataFrame, since: dt.datetime | None = None, n: int = 20) -> DataFrame:
    """Among the runs created from ``since`` on (all by default), the n models with the highest mean seconds."""
    from tillroll.serving import top_k

    latest = model_runs if since is None else model_runs.filter(F.col("created_at") >= ntz_literal(since))
    g = latest.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"), F.round(F.avg("execution_seconds"), 3).alias("avg_seconds"),
        F.round(F.max("execution_seconds"), 3).alias("max_seconds"), F.count_if("is_error").alias("errors"),
    )
    return top_k(g, [F.col("avg_seconds").desc(), F.col("name")], n)
