"""Customer queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.customers import erasure, history, links
from tillroll.sources import read_raw, work_dir
from tillroll.customers.segments import mart_customer_segments as _segments
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph

SEGMENT_COLUMNS = (
    "customer_id string, customer_name string, frequency bigint, monetary decimal(28,2), "
    "recency_days int, segment string"
)


def mart_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(_segments(ModelGraph(spark, base_dir).customers, exact=True), SEGMENT_COLUMNS)


def customer_segments_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(_segments(ModelGraph(spark, base_dir).customers, exact=False), SEGMENT_COLUMNS)


# History snapshots -------------------------------------------------------------------

PRODUCT_RUN_TIMES = (dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1))
ACCOUNT_HISTORY_COLUMNS = (
    "account_id string, customer_id string, account_email string, account_status string, account_type string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
PRODUCT_HISTORY_COLUMNS = (
    "product_id string, product_name string, product_type string, product_description string, "
    "product_price decimal(18,2), is_food_item boolean, is_drink_item boolean, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz"
)
DIM_CUSTOMER_COLUMNS = (
    "account_id string, customer_id string, customer_name string, account_email string, account_status string, "
    "account_type string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def customer_account_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account history from the whole change feed, written as an append-only version table."""
    g = ModelGraph(spark, base_dir)
    path = work_dir(spark, "account_history")
    return typed(history.snapshot_accounts(spark, g.stg("stg_customer_accounts"), path), ACCOUNT_HISTORY_COLUMNS)


def product_snapshot(spark: SparkSession, base_dir: str, run_times=PRODUCT_RUN_TIMES) -> DataFrame:
    """Product history after one snapshot run per run time (a parameter, never the clock)."""
    g = ModelGraph(spark, base_dir)
    path = work_dir(spark, "product_history")
    out = None
    for run_at in run_times:
        out = history.snapshot_products(spark, g.stg("stg_products"), path, run_at)
    return typed(out, PRODUCT_HISTORY_COLUMNS)


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = customer_account_snapshot(spark, base_dir)
    return typed(history.dim_customer(hist, read_raw(spark, base_dir, "raw_customers")), DIM_CUSTOMER_COLUMNS)


def linked_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by shared devices and account emails."""
    g = ModelGraph(spark, base_dir)
    found = links.linked_customers(g.stg("stg_customers"), g.stg("stg_sessions"), g.stg("stg_customer_accounts"))
    return typed(found, "customer_id string, group_id string, group_size bigint")


def order_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders with the customer's account type and status at the time of the order."""
    orders = read_raw(spark, base_dir, "raw_orders").select(
        F.col("id").alias("order_id"), F.col("customer").alias("customer_id"), "ordered_at"
    )
    return typed(
        links.account_state_at_order(orders.distinct(), dim_customer(spark, base_dir)),
        "order_id string, customer_id string, ordered_at timestamp_ntz, account_id string, account_type string, account_status string",
    )


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned copies of all tables without the customers who closed their accounts, and what was removed."""
    report = erasure.erase_customers(spark, base_dir, work_dir(spark, "customer_erasure"))
    return typed(report, "table_name string, rows_before bigint, rows_removed bigint, rows_cleared bigint")
