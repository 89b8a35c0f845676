"""Histories of customer accounts and products, and the customer dimension built on them."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.history import (
    append_versions,
    new_versions_by_check,
    new_versions_by_timestamp,
    with_validity,
)
from tillroll.sources import read_if_exists

ACCOUNT_KEY = ["account_id"]
PRODUCT_KEY = ["product_id"]


def snapshot_accounts(spark: SparkSession, staged_accounts: DataFrame, path: str) -> DataFrame:
    """Extend the account history at ``path`` from a batch of the account change feed."""
    stored = read_if_exists(spark, path)
    new = new_versions_by_timestamp(stored, staged_accounts, ACCOUNT_KEY, "updated_at")
    append_versions(new, path)
    return account_history(spark, path)


def account_history(spark: SparkSession, path: str) -> DataFrame:
    v = spark.read.parquet(path)
    return with_validity(v, ACCOUNT_KEY).select(
        "account_id", "customer_id", "account_email", "account_status", "account_type", "created_at",
        "updated_at", "valid_from", "valid_to",
    )


def snapshot_products(spark: SparkSession, staged_products: DataFrame, path: str, run_at: dt.datetime) -> DataFrame:
    """Extend the product history at ``path``: a version opens whenever any column changes."""
    stored = read_if_exists(spark, path)
    new = new_versions_by_check(stored, staged_products, PRODUCT_KEY, None, run_at)
    append_versions(new, path)
    return product_history(spark, path)


def product_history(spark: SparkSession, path: str) -> DataFrame:
    return with_validity(spark.read.parquet(path), PRODUCT_KEY)


def dim_customer(account_history: DataFrame, customers: DataFrame) -> DataFrame:
    """Account versions of known customers with their name and a current-version flag."""
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"))
    return account_history.join(c, account_history["customer_id"] == c["_cid"], "inner").select(
        "account_id", "customer_id", "customer_name", "account_email", "account_status", "account_type",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )
