"""The data checks of the raw commerce tables, and their report."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import quality as C
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph
from tillroll.quality import volumes
from tillroll.sources import materialize, read_raw, work_dir

# Event types a web event may have (exact, case- and blank-sensitive).
WEB_EVENT_TYPES = ["page_view", "product_view", "search", "add_to_cart"]
TAX_RATE_BOUNDS = (0, 0.15)


def check_not_null_order_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.check_not_null(ModelGraph(spark, base_dir).stg("stg_orders"), "customer_id").select("order_id", "ordered_at")


def check_unique_web_event_id(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_raw(spark, base_dir, "raw_web_events").select(F.col("id").alias("event_id"))
    return C.check_unique(ev, "event_id")


def check_relationships_item_order(spark: SparkSession, base_dir: str) -> DataFrame:
    items = read_raw(spark, base_dir, "raw_items").select(F.col("id").alias("order_item_id"), "order_id")
    orders = read_raw(spark, base_dir, "raw_orders").select("id")
    return C.check_relationships(items, "order_id", orders, "id")


def check_accepted_values_web_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_raw(spark, base_dir, "raw_web_events").select(F.col("id").alias("event_id"), "event_type")
    return C.check_accepted_values(ev, "event_type", WEB_EVENT_TYPES)


def check_expression_order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    o = read_raw(spark, base_dir, "raw_orders").select(
        F.col("id").alias("order_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
    )
    return C.check_expression(o, F.col("order_total_cents") == F.col("subtotal_cents") + F.col("tax_paid_cents"))


def check_unique_combination_account_version(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = ModelGraph(spark, base_dir).stg("stg_customer_accounts").select("account_id", "updated_at")
    return C.check_unique_combination(acc, ["account_id", "updated_at"])


def check_range_store_tax_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    st = read_raw(spark, base_dir, "raw_stores").select(F.col("id").alias("location_id"), "tax_rate")
    lo, hi = TAX_RATE_BOUNDS
    return C.check_range(st, "tax_rate", lo, hi)


# Checks of the report and their severity; orphan items are tolerated dirt, so they only warn.
CHECKS = [
    ("check_not_null_order_customer", "error", check_not_null_order_customer),
    ("check_unique_web_event_id", "error", check_unique_web_event_id),
    ("check_relationships_item_order", "warn", check_relationships_item_order),
    ("check_accepted_values_web_event_type", "error", check_accepted_values_web_event_type),
    ("check_expression_order_total", "error", check_expression_order_total),
    ("check_unique_combination_account_version", "error", check_unique_combination_account_version),
    ("check_range_store_tax_rate", "error", check_range_store_tax_rate),
]


def run_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.check_report([C.CheckResult(n, sev, fn(spark, base_dir)) for n, sev, fn in CHECKS])


def store_test_results(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> DataFrame:
    """Run the checks and store their results as a test-results table stamped with the run time."""
    report = run_checks(spark, base_dir).withColumn("created_at", F.lit(run_at).cast("timestamp_ntz"))
    return materialize(report, "test_results", path=os.path.join(out_dir, "test_results"))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = store_test_results(spark, base_dir, work_dir(spark, "test_results"), FRESHNESS_AS_OF)
    return stored.select("check_name", "severity", "failures", "status")


FRESHNESS_AS_OF = dt.datetime(2026, 1, 1)
# Source tables and the column that records when a row was loaded.
FRESHNESS_SOURCES = [
    ("raw_customer_accounts", "updated_at"),
    ("raw_orders", "ordered_at"),
    ("raw_stores", "opened_at"),
    ("raw_sessions", "started_at"),
    ("raw_web_events", "occurred_at"),
    ("raw_checkouts", "started_at"),
]


def source_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    sources = []
    for name, col in FRESHNESS_SOURCES:
        df = g.raw(name)
        if name == "raw_customer_accounts":
            df = df.select(F.col(col).try_cast("timestamp_ntz").alias(col))
        sources.append((name, df, col))
    return C.source_freshness(sources, as_of)


# Growing sources and the time by which their daily volume is judged.
VOLUME_SOURCES = [
    ("raw_orders", "ordered_at"),
    ("raw_sessions", "started_at"),
    ("raw_web_events", "occurred_at"),
    ("raw_checkouts", "started_at"),
    ("raw_payment_attempts", "attempted_at"),
    ("raw_marketing_events", "occurred_at"),
]


def volume_anomalies(
    spark: SparkSession, base_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Daily rows of each growing source, with the unusual days flagged."""
    g = ModelGraph(spark, base_dir)
    found = volumes.volume_anomalies([(name, g.raw(name), time) for name, time in VOLUME_SOURCES], first, last)
    return typed(found, "source_name string, day date, row_count bigint, usual_count double, is_anomaly boolean")
