"""Staged tables as queries over a folder of raw tables: each takes (spark, base_dir)."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import raw_schema, read_if_exists, read_raw
from tillroll.staging import STAGE_SPECS, stage


def _staged(model: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return stage(read_raw(spark, base_dir, STAGE_SPECS[model][0]), model)

    run.__name__ = model
    run.__doc__ = f"The {model} staged table, one row per raw row."
    return run


stg_locations = _staged("stg_locations")
stg_products = _staged("stg_products")
stg_supplies = _staged("stg_supplies")
stg_customers = _staged("stg_customers")
stg_customer_accounts = _staged("stg_customer_accounts")
stg_orders = _staged("stg_orders")
stg_order_items = _staged("stg_order_items")
stg_sessions = _staged("stg_sessions")
stg_web_events = _staged("stg_web_events")
stg_checkouts = _staged("stg_checkouts")
stg_payment_attempts = _staged("stg_payment_attempts")
stg_marketing_events = _staged("stg_marketing_events")


def present_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Staged model name -> its raw table, for every raw table that exists under ``base_dir``.
    """
    out = {}
    for model, (raw, _) in STAGE_SPECS.items():
        for path in (os.path.join(base_dir, f"{raw}.parquet"), os.path.join(base_dir, raw)):
            df = read_if_exists(spark, path, raw_schema(raw))
            if df is not None:
                out[model] = df
                break
    return out


def stage_other_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every raw table present and report each staged table's rows and column count.

    Staging is a projection, so the row counts equal the raw tables'; the report is the
    union of one small aggregate per table.
    """
    parts = []
    for model, raw_df in present_raw_tables(spark, base_dir).items():
        raw = STAGE_SPECS[model][0]
        staged = stage(raw_df, model)
        parts.append(
            staged.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(model).alias("model"),
                F.lit(raw).alias("raw_table"),
                "rows",
                F.lit(len(staged.columns)).alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
