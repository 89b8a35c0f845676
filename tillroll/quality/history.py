"""Assertions on built models, and the stored history of their outcomes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal
from tillroll.functions.ids import moved_short
from tillroll.quality import CheckResult, check_accepted_values, check_expression, check_range, check_relationships, check_report
from tillroll.sources.partitions import read_partitions, write_partitions

WEB_EVENT_TYPES = ["page_view", "product_view", "search", "add_to_cart"]


def check_key(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or occurs more than once, as one row each."""
    counted = moved_short(df.select(col), lambda rows: rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n")))
    repeated = counted.where(F.col(col).isNull() | (F.col("_n") > 1))
    return repeated.select(F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("row"))


def model_assertions(m: Mapping[str, DataFrame]) -> list[CheckResult]:
    """What must hold for the built models, by name; the two warnings tolerate known dirt of the sources."""
    o, c, i, e, s = (m[n] for n in ("orders", "customers", "order_items", "fct_web_event", "fct_session"))
    return [
        CheckResult("orders_key", "error", check_key(o, "order_id")),
        CheckResult("customers_key", "error", check_key(c, "customer_id")),
        CheckResult("order_items_key", "error", check_key(i, "order_item_id")),
        CheckResult("orders_customer", "error", check_relationships(o, "customer_id", c, "customer_id")),
        CheckResult("orders_subtotal", "warn", check_expression(o, F.col("order_items_subtotal") == F.col("subtotal"))),
        CheckResult("orders_total", "error", check_expression(o, F.col("order_total") == F.col("subtotal") + F.col("tax_paid"))),
        CheckResult("customers_spend", "error", check_expression(c, F.col("lifetime_spend_pretax") + F.col("lifetime_tax_paid") == F.col("lifetime_spend"))),
        CheckResult("order_items_order", "error", check_relationships(i, "order_id", o, "order_id")),
        CheckResult("fct_web_event_session", "warn", check_relationships(e, "session_id", m["stg_sessions"], "session_id")),
        CheckResult("fct_web_event_product", "error", check_relationships(e, "product_id", m["stg_products"], "product_id")),
        CheckResult("fct_web_event_type", "error", check_accepted_values(e, "event_type", WEB_EVENT_TYPES)),
        CheckResult("fct_session_customer", "error", check_relationships(s, "customer_id", c, "customer_id")),
        CheckResult("fct_campaign_attribution_hours", "error", check_range(m["fct_campaign_attribution"], "hours_between_touch_and_checkout", lo=0)),
    ]


def add_test_results(checks: list[CheckResult], history: str, run_at: dt.datetime) -> DataFrame:
    """Run the checks and keep their outcomes under the time of the run; returns the whole history.

    A run that is repeated replaces its own outcomes and no others.
    """
    report = check_report(checks).select(
        ntz_literal(run_at).alias("run_at"), "check_name", "failures", "status", F.lit(f"run {run_at.isoformat()}").alias("run")
    )
    write_partitions(report, history, "run", "check_name")
    return stored_results(report.sparkSession, history)


def stored_results(spark: SparkSession, history: str) -> DataFrame:
    """One row per run and check: failures and status."""
    return read_partitions(spark, history, "run").select("run_at", "check_name", "failures", "status")
