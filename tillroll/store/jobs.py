"""Store-sales queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import store
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph
from tillroll.store import planning

ORDER_ITEMS_COLUMNS = (
    "order_item_id string, order_id string, product_id string, ordered_at timestamp_ntz, product_name string, "
    "product_price decimal(18,2), is_food_item boolean, is_drink_item boolean, supply_cost decimal(28,2)"
)
ORDERS_COLUMNS = (
    "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents bigint, "
    "order_total_cents bigint, subtotal decimal(18,2), tax_paid decimal(18,2), order_total decimal(18,2), "
    "ordered_at timestamp_ntz, order_cost decimal(38,2), order_items_subtotal decimal(28,2), "
    "count_food_items bigint, count_drink_items bigint, count_order_items bigint, is_food_order boolean, "
    "is_drink_order boolean, customer_order_number int"
)
CUSTOMERS_COLUMNS = (
    "customer_id string, customer_name string, count_lifetime_orders bigint, first_ordered_at timestamp_ntz, "
    "last_ordered_at timestamp_ntz, lifetime_spend_pretax decimal(28,2), lifetime_tax_paid decimal(28,2), "
    "lifetime_spend decimal(28,2), customer_type string"
)


def order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(ModelGraph(spark, base_dir).order_items, ORDER_ITEMS_COLUMNS)


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(ModelGraph(spark, base_dir).orders, ORDERS_COLUMNS)


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(ModelGraph(spark, base_dir).customers, CUSTOMERS_COLUMNS)


def mart_sales_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.mart_sales_performance(ModelGraph(spark, base_dir).orders_core)


def mart_sales_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return typed(
        store.mart_sales_by_location(g.orders_core, g.stg("stg_locations")),
        "location_id string, location_name string, order_count bigint, revenue decimal(28,2), avg_order_value decimal(28,2)",
    )


def mart_sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(
        store.mart_sales_by_category(ModelGraph(spark, base_dir).orders_core),
        "category string, order_count bigint, revenue decimal(28,2)",
    )


def mart_customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed(
        store.mart_customer_retention_cohorts(ModelGraph(spark, base_dir).orders_core),
        "cohort_month date, month_index int, retained_customers bigint, cohort_size bigint, retention_rate double",
    )


def mart_product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.mart_product_performance(ModelGraph(spark, base_dir).order_items)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one order."""
    g = ModelGraph(spark, base_dir)
    return typed(
        planning.products_bought_together(g.stg("stg_order_items"), g.stg("stg_orders"), g.stg("stg_products")),
        "product_a string, product_b string, order_count bigint, confidence_a_to_b double, confidence_b_to_a double, lift double",
    )


def supply_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplies used per store and month."""
    g = ModelGraph(spark, base_dir)
    return typed(
        planning.supply_usage(g.stg("stg_order_items"), g.stg("stg_orders"), g.stg("stg_supplies"), g.stg("stg_locations")),
        "month date, location_id string, supply_id string, units_used bigint, supply_cost decimal(38,2)",
    )


def revenue_by_customer_type_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue of new and of returning customers."""
    g = ModelGraph(spark, base_dir)
    return typed(
        planning.revenue_by_customer_type_month(g.orders_core, g.customers),
        "month date, customer_type string, order_count bigint, revenue decimal(28,2)",
    )
