"""Metric queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import metrics as K
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph
from tillroll.sources import materialize, work_dir


def customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(
        K.customer_metrics(ModelGraph(spark, base_dir).customers),
        "customer_type string, customers bigint, count_lifetime_orders bigint, "
        "lifetime_spend_pretax decimal(38,2), lifetime_spend decimal(38,2)",
    )


def order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(
        K.order_metrics(ModelGraph(spark, base_dir).orders_core),
        "metric_time date, order_total decimal(28,2), orders bigint, tax_paid decimal(28,2), order_cost decimal(38,2)",
    )


def filtered_order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.filtered_order_metrics(ModelGraph(spark, base_dir).orders)


def revenue_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(
        K.revenue_metrics(ModelGraph(spark, base_dir).order_items),
        "metric_time date, revenue decimal(28,2), food_revenue decimal(28,2), drink_revenue decimal(28,2), "
        "median_revenue double",
    )


def average_tax_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.average_tax_rate(ModelGraph(spark, base_dir).stg("stg_locations"))


def revenue_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.revenue_mix(ModelGraph(spark, base_dir).order_items)


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.average_order_value(ModelGraph(spark, base_dir).customers)


def revenue_growth_mom(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.revenue_growth_mom(ModelGraph(spark, base_dir).order_items)


def order_gross_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return K.order_gross_profit(g.order_items, g.orders_core)


def cumulative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.cumulative_revenue(ModelGraph(spark, base_dir).order_items)


def revenue_by_location_and_product_type(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return typed(
        K.revenue_by_location_and_product_type(g.order_items, g.orders_core, g.stg("stg_locations"), g.stg("stg_products")),
        "location_name string, product_type string, revenue decimal(28,2), units bigint",
    )


def export_saved_queries(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the three saved metric queries as tables under ``out_dir``; return the customer export."""
    g = ModelGraph(spark, base_dir)
    revenue = K.revenue_metrics(g.order_items).drop("median_revenue")
    materialize(K.order_metrics(g.orders_core), "order_metrics", path=os.path.join(out_dir, "order_metrics"))
    materialize(revenue, "revenue_metrics", path=os.path.join(out_dir, "revenue_metrics"))
    return materialize(
        K.customer_order_metrics(g.customers), "customer_order_metrics", path=os.path.join(out_dir, "customer_order_metrics")
    )


def saved_query_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_saved_queries(spark, base_dir, work_dir(spark, "saved_queries"))
