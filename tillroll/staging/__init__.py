"""Staging: one ``select`` per raw table that renames, casts and cleans, never joins.

``stage(raw, model)`` applies a spec from ``STAGE_SPECS``; named helpers such as
``stg_orders`` exist for the tables the models read most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import blank_to_null, cents_to_dollars, day_of, surrogate_key
from tillroll.staging.specs import STAGE_SPECS

# Product types that mark food and drink items (exact, case- and blank-sensitive).
FOOD_TYPE = "toastie"
DRINK_TYPE = "beverage"


def _entry(token: str) -> Column:
    kind = token[0] if token[0] in "?$^@" else ""
    body = token[1:] if kind else token
    raw, _, staged = body.partition(">")
    staged = staged or raw
    c = F.col(raw)
    if kind == "?":
        c = blank_to_null(c)
    elif kind == "$":
        c = cents_to_dollars(c)
    elif kind == "^":
        c = day_of(c)
    elif kind == "@":
        c = c.try_cast("timestamp_ntz")
    return c.alias(staged)


def stage_columns(model: str) -> list[Column]:
    """The staged column expressions of a model, in order."""
    _, entries = STAGE_SPECS[model]
    cols = [_entry(t) for t in entries]
    if model == "stg_products":
        cols += [
            F.coalesce(F.col("type") == F.lit(FOOD_TYPE), F.lit(False)).alias("is_food_item"),
            F.coalesce(F.col("type") == F.lit(DRINK_TYPE), F.lit(False)).alias("is_drink_item"),
        ]
    elif model == "stg_supplies":
        cols = [surrogate_key("id", "sku").alias("supply_uuid")] + cols
    elif model == "stg_customer_consent":
        cols.append(F.col("revoked_at").isNull().alias("is_active"))
    return cols


def stage(raw: DataFrame, model: str) -> DataFrame:
    """Stage one raw table; rows are neither added nor removed."""
    return raw.select(*stage_columns(model))


def raw_table_of(model: str) -> str:
    return STAGE_SPECS[model][0]


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return stage(raw_orders, "stg_orders")


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    return stage(raw_items, "stg_order_items")


def stg_products(raw_products: DataFrame) -> DataFrame:
    return stage(raw_products, "stg_products")


def stg_supplies(raw_supplies: DataFrame) -> DataFrame:
    return stage(raw_supplies, "stg_supplies")


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return stage(raw_customers, "stg_customers")


def stg_locations(raw_stores: DataFrame) -> DataFrame:
    return stage(raw_stores, "stg_locations")


def stg_customer_accounts(raw_accounts: DataFrame) -> DataFrame:
    return stage(raw_accounts, "stg_customer_accounts")


def stg_sessions(raw_sessions: DataFrame) -> DataFrame:
    return stage(raw_sessions, "stg_sessions")


def stg_web_events(raw_web_events: DataFrame) -> DataFrame:
    return stage(raw_web_events, "stg_web_events")


def stg_checkouts(raw_checkouts: DataFrame) -> DataFrame:
    return stage(raw_checkouts, "stg_checkouts")


def stg_payment_attempts(raw_attempts: DataFrame) -> DataFrame:
    return stage(raw_attempts, "stg_payment_attempts")


def stg_marketing_events(raw_events: DataFrame) -> DataFrame:
    return stage(raw_events, "stg_marketing_events")


__all__ = [
    "STAGE_SPECS", "FOOD_TYPE", "DRINK_TYPE", "stage", "stage_columns", "raw_table_of",
    "stg_orders", "stg_order_items", "stg_products", "stg_supplies", "stg_customers",
    "stg_locations", "stg_customer_accounts", "stg_sessions", "stg_web_events",
    "stg_checkouts", "stg_payment_attempts", "stg_marketing_events",
]
