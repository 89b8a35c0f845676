"""Scheduled builds: stage, snapshot, build and write models in dependency order, then check.

Every model is written whole to ``<out_dir>/<name>`` (replaced on rerun), and later
models read the written tables, which cuts the lineage at each step. Histories are
extended, never rewritten. Run times are parameters, never the clock.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll import store, web
from tillroll.customers import history, links
from tillroll.customers.segments import mart_customer_segments
from tillroll.functions import typed
from tillroll.marketing import fct_campaign_attribution
from tillroll.payments.recovery import payment_recovery
from tillroll.plans.graph import ModelGraph
from tillroll.quality.history import add_test_results, model_assertions
from tillroll.quality.jobs import store_test_results
from tillroll.sources import materialize, read_raw
from tillroll.store import planning
from tillroll.web.loads import load_events
from tillroll.web.search import search_demand

#: Tables that the build stages.
STAGED = [
    "stg_locations", "stg_products", "stg_supplies", "stg_customers", "stg_customer_accounts", "stg_orders", "stg_order_items",
    "stg_sessions", "stg_web_events", "stg_checkouts", "stg_payment_attempts", "stg_marketing_events",
]


def _publish(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    return materialize(df, name, path=os.path.join(out_dir, name))


def store_sales_build(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> dict[str, DataFrame]:
    """Write order_items, orders, customers and the four sales marts, then store the check results."""
    g = ModelGraph(spark, base_dir)
    out = {}
    out["order_items"] = _publish(g.order_items, out_dir, "order_items")
    out["orders"] = _publish(store.orders(g.stg("stg_orders"), out["order_items"]), out_dir, "orders")
    out["customers"] = _publish(store.customers(g.stg("stg_customers"), out["orders"]), out_dir, "customers")
    o = out["orders"]
    out["mart_sales_performance"] = _publish(store.mart_sales_performance(o), out_dir, "mart_sales_performance")
    out["mart_sales_by_location"] = _publish(
        store.mart_sales_by_location(o, g.stg("stg_locations")), out_dir, "mart_sales_by_location"
    )
    out["mart_sales_by_category"] = _publish(store.mart_sales_by_category(o), out_dir, "mart_sales_by_category")
    out["mart_customer_retention_cohorts"] = _publish(
        store.mart_customer_retention_cohorts(o), out_dir, "mart_customer_retention_cohorts"
    )
    out["test_results"] = store_test_results(spark, base_dir, out_dir, run_at)
    return out


def web_analytics_build(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Load the event fact incrementally (every event on an empty fact), then rebuild the session fact."""
    g = ModelGraph(spark, base_dir)
    fact = load_events(spark, os.path.join(out_dir, "fct_web_event"), g.stg("stg_web_events"), g.stg("stg_sessions"))
    sessions = _publish(web.fct_session(g.stg("stg_sessions"), g.stg("stg_web_events")), out_dir, "fct_session")
    return {"fct_web_event": fact, "fct_session": sessions}


def account_history_build(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> dict[str, DataFrame]:
    """Extend the account and product histories as of ``run_at``, then rebuild the customer dimension."""
    g = ModelGraph(spark, base_dir)
    acc = history.snapshot_accounts(spark, g.stg("stg_customer_accounts"), os.path.join(out_dir, "account_history"))
    prod = history.snapshot_products(spark, g.stg("stg_products"), os.path.join(out_dir, "product_history"), run_at)
    dim = _publish(history.dim_customer(acc, read_raw(spark, base_dir, "raw_customers")), out_dir, "dim_customer")
    return {"account_history": acc, "product_history": prod, "dim_customer": dim}


def built_models(g: ModelGraph) -> dict[str, DataFrame]:
    """The models on which assertions are declared, not yet written."""
    return {
        "order_items": g.order_items, "orders": g.orders_core, "customers": g.customers,
        "fct_web_event": web.fct_web_event(g.stg("stg_web_events"), g.stg("stg_sessions")),
        "fct_session": web.fct_session(g.stg("stg_sessions"), g.stg("stg_web_events")),
        "fct_campaign_attribution": fct_campaign_attribution(g.stg("stg_checkouts"), g.stg("stg_marketing_events")),
        "stg_sessions": g.stg("stg_sessions"), "stg_products": g.stg("stg_products"),
    }


@contextmanager
def tested_models(g: ModelGraph) -> Iterator[dict[str, DataFrame]]:
    """The models on which assertions are declared, with the columns that these read.

    A model with several assertions is built once and kept until the end of the ``with`` block.
    """
    kept = []

    def keep(model: DataFrame, *columns: str) -> DataFrame:
        kept.append(model.select(*columns).persist())
        return kept[-1]

    models = built_models(g)
    try:
        items = keep(models["order_items"], "order_item_id", "order_id", "supply_cost", "product_price", "is_food_item", "is_drink_item")
        orders = keep(
            store.orders_core(g.stg("stg_orders"), items),
            "order_id", "customer_id", "ordered_at", "order_items_subtotal", "subtotal", "tax_paid", "order_total",
        )
        customers = keep(
            store.customers(g.stg("stg_customers"), orders), "customer_id", "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend"
        )
        events = keep(models["fct_web_event"], "session_id", "product_id", "event_type")
        yield models | {"order_items": items, "orders": orders, "customers": customers, "fct_web_event": events}
    finally:
        for model in kept:
            model.unpersist()


def _other_models(g: ModelGraph, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The remaining models of the raw tables, over those that are written already."""
    items, orders, products = g.stg("stg_order_items"), g.stg("stg_orders"), g.stg("stg_products")
    timed = g.raw("raw_orders").selectExpr("id AS order_id", "customer AS customer_id", "ordered_at").distinct()
    return {
        "mart_customer_segments": mart_customer_segments(built["customers"]),
        "mart_product_performance": store.mart_product_performance(built["order_items"]),
        "revenue_by_customer_type_month": planning.revenue_by_customer_type_month(built["orders"], built["customers"]),
        "products_bought_together": planning.products_bought_together(items, orders, products),
        "supply_usage": planning.supply_usage(items, orders, g.stg("stg_supplies"), g.stg("stg_locations")),
        "fct_campaign_attribution": fct_campaign_attribution(g.stg("stg_checkouts"), g.stg("stg_marketing_events")),
        "payment_recovery": payment_recovery(g.stg("stg_payment_attempts")),
        "search_demand": search_demand(built["fct_web_event"]),
        "linked_customers": links.linked_customers(g.stg("stg_customers"), g.stg("stg_sessions"), g.stg("stg_customer_accounts")),
        "order_account_state": links.account_state_at_order(timed, built["dim_customer"]),
    }


def nightly_build(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> DataFrame:
    """The full build: staged tables, histories, facts and marts of all raw tables, then the assertions on them.

    Returns one row per written model with its row count (read from the written table). The
    assertions' outcomes are added to ``<out_dir>/test_history``.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    g = ModelGraph(spark, base_dir)
    written = {name: _publish(g.stg(name), out_dir, name) for name in STAGED}
    written.update(account_history_build(spark, base_dir, out_dir, run_at))
    written.update(store_sales_build(spark, base_dir, out_dir, run_at))
    written.update(web_analytics_build(spark, base_dir, out_dir))
    for name, df in _other_models(g, written).items():
        written[name] = _publish(df, out_dir, name)
    written["test_history"] = add_test_results(model_assertions(written), os.path.join(out_dir, "test_history"), run_at)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


SALES_PERFORMANCE_SCHEMA = store.marts.SALES_PERFORMANCE_COLUMNS
SESSION_SCHEMA = (
    "session_id string, customer_id string, device_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "duration_seconds bigint, landing_page string, referrer_source string, is_authenticated boolean, "
    "has_product_view boolean, has_search boolean, has_add_to_cart boolean, event_count bigint"
)
DIM_CUSTOMER_SCHEMA = (
    "account_id string, customer_id string, customer_name string, account_email string, account_status string, "
    "account_type string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def store_sales_refresh_rows(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> DataFrame:
    return typed(store_sales_build(spark, base_dir, out_dir, run_at)["mart_sales_performance"], SALES_PERFORMANCE_SCHEMA)


def web_analytics_refresh_rows(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return typed(web_analytics_build(spark, base_dir, out_dir)["fct_session"], SESSION_SCHEMA)


def account_history_refresh_rows(spark: SparkSession, base_dir: str, out_dir: str, run_at: dt.datetime) -> DataFrame:
    return typed(account_history_build(spark, base_dir, out_dir, run_at)["dim_customer"], DIM_CUSTOMER_SCHEMA)
