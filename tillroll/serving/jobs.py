"""Dashboard queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import serving as V
from tillroll import store
from tillroll.customers.segments import mart_customer_segments
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph

# The busiest store customer, shown on the customer page by default.
DEFAULT_CUSTOMER = "b302c9ea-ed24-4a88-abe4-c7433276a87e"


def recent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.recent_orders(ModelGraph(spark, base_dir).orders, n=500, order_text="^[0-7]", customer_text="")


def customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.customer_orders(ModelGraph(spark, base_dir).orders, DEFAULT_CUSTOMER, n=50)


def payment_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    pa = ModelGraph(spark, base_dir).stg("stg_payment_attempts")
    return V.value_counts(pa, ["status", "decline_reason"], count_col="attempts")


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    perf = store.mart_product_performance(ModelGraph(spark, base_dir).order_items)
    return typed(
        V.top_products_by_revenue(perf, 20),
        "rank int, product_id string, product_name string, units_sold bigint, revenue decimal(28,2), margin_pct double",
    )


def top_locations_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    by_loc = store.mart_sales_by_location(g.orders_core, g.stg("stg_locations"))
    return typed(
        V.top_locations_by_revenue(by_loc, 10),
        "rank int, location_id string, location_name string, order_count bigint, revenue decimal(28,2)",
    )


def retention_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.retention_summary(store.mart_customer_retention_cohorts(ModelGraph(spark, base_dir).orders_core))


def segment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.segment_breakdown(mart_customer_segments(ModelGraph(spark, base_dir).customers))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = ModelGraph(spark, base_dir).customers
    return V.customer_summary(c, mart_customer_segments(c))


def sales_overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    from tillroll.serving.dashboard import sales_overview_kpis as _kpis

    return _kpis(store.mart_sales_performance(ModelGraph(spark, base_dir).orders_core))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.retention_matrix(store.mart_customer_retention_cohorts(ModelGraph(spark, base_dir).orders_core))


def customer_value_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    c = ModelGraph(spark, base_dir).customers
    return V.customer_value_matrix(c, mart_customer_segments(c))
