"""Item, order and customer models of the store sales dataset.

Inputs are staged tables. Raw replays (rows equal in id) count once: each model
deduplicates on its key before aggregating, and every aggregate is computed before it
is joined, so the grain of the left side is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import id_columns, with_id_texts, with_short_ids
from tillroll.operators.ranking import sequence_within


def supply_cost_by_product(supplies: DataFrame) -> DataFrame:
    """Summed supply cost per product; NULL costs ignored, NULL when all are NULL."""
    return supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))


def order_items(items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """One row per order item with its order day, product price and flags and summed supply cost.

    Unknown or off-case SKUs match no product and get NULL product columns.
    """
    # Rows equal in id are exact copies: a distinct over the selected columns keeps one per id.
    # Copies lie in one order, so gathering rows by order serves both the distinct and the join.
    it = with_short_ids(items.select("order_item_id", "order_id", "product_id"), "order_item_id", "order_id")
    it = it.repartition("order_id").distinct()
    od = with_short_ids(orders.select("order_id", "ordered_at"), "order_id").repartition("order_id").distinct()
    pr = products.select("product_id", "product_name", "product_price", "is_food_item", "is_drink_item")
    sc = supply_cost_by_product(supplies)
    found = (
        it.join(od, "order_id", "left")
        .join(pr, "product_id", "left")
        .join(sc, "product_id", "left")
        .select(
            "order_item_id", "order_id", "product_id", "ordered_at", "product_name", "product_price",
            "is_food_item", "is_drink_item", "supply_cost",
        )
    )
    return with_id_texts(found, "order_item_id", "order_id")


def orders_core(stg_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order with item totals and basket flags (the orders model without the order number).

    Orders without items keep NULL in all item columns. Models that never read the order
    number use this and skip the ranking.
    """
    ids = id_columns(stg_orders)
    od = with_short_ids(stg_orders, *ids).dropDuplicates(["order_id"])
    per_order = with_short_ids(order_items, "order_id").groupBy("order_id").agg(
        F.sum("supply_cost").alias("order_cost"),
        F.sum("product_price").alias("order_items_subtotal"),
        F.count_if(F.col("is_food_item")).alias("count_food_items"),
        F.count_if(F.col("is_drink_item")).alias("count_drink_items"),
        F.count(F.lit(1)).alias("count_order_items"),
    )
    found = od.join(per_order, "order_id", "left").select(
        *od.columns,
        "order_cost", "order_items_subtotal", "count_food_items", "count_drink_items", "count_order_items",
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
    )
    return with_id_texts(found, *ids)


def with_customer_order_number(orders_core: DataFrame) -> DataFrame:
    """Add ``customer_order_number``: a customer's orders ranked by day, ties broken by order id.

    It is computed per (customer, day) with offsets, so a very busy customer does not
    land in one task; orders with NULL customer are numbered among themselves.
    """
    return sequence_within(orders_core, ["customer_id"], "ordered_at", ["order_id"], out="customer_order_number")


def orders(stg_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order with item totals, basket flags and the customer's order number."""
    return with_customer_order_number(orders_core(stg_orders, order_items))


def customers(stg_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with lifetime order totals and ``new`` or ``returning`` type.

    Orders with NULL or unknown customers are ignored; a customer without orders has
    NULL totals and is ``new``.
    """
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("count_lifetime_orders"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.sum("subtotal").alias("lifetime_spend_pretax"),
            F.sum("tax_paid").alias("lifetime_tax_paid"),
            F.sum("order_total").alias("lifetime_spend"),
        )
    )
    return stg_customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_name", "count_lifetime_orders", "first_ordered_at", "last_ordered_at",
        "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend",
        F.when(F.col("count_lifetime_orders") > 1, F.lit("returning")).otherwise(F.lit("new")).alias("customer_type"),
    )
