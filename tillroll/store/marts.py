"""Sales marts over the orders and order-items models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_of, rate, safe_ratio, typed


SALES_PERFORMANCE_COLUMNS = (
    "month date, order_count bigint, customer_count bigint, revenue decimal(28,2), "
    "avg_order_value decimal(28,2), total_supply_cost decimal(38,2), gross_margin_pct double"
)
PRODUCT_PERFORMANCE_COLUMNS = (
    "product_id string, product_name string, order_count bigint, units_sold bigint, "
    "revenue decimal(28,2), total_supply_cost decimal(38,2), margin_pct double"
)


def mart_sales_performance(orders: DataFrame) -> DataFrame:
    """Monthly orders, customers, revenue with tax, average order value, supply cost and margin.

    The orders model has one row per order, so orders are counted without a distinct;
    customers need one.
    """
    m = orders.groupBy(month_of("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("order_total").alias("rev"),
        F.sum("order_cost").alias("cost"),
    )
    return m.select(
        "month", "order_count", "customer_count",
        F.round("rev", 2).alias("revenue"),
        F.round(safe_ratio(F.round("rev", 2), "order_count"), 2).cast("decimal(28,2)").alias("avg_order_value"),
        F.round("cost", 2).alias("total_supply_cost"),
        rate(F.round("rev", 2) - F.round("cost", 2), F.round("rev", 2), 4).alias("gross_margin_pct"),
    ).transform(lambda d: typed(d, SALES_PERFORMANCE_COLUMNS))


def mart_sales_by_location(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per location; unknown locations form one NULL group."""
    loc = locations.select("location_id", F.col("location_id").alias("_lid"), "location_name")
    j = orders.select("order_id", F.col("location_id").alias("_oid"), "order_total").join(
        loc, F.col("_oid") == F.col("_lid"), "left"
    )
    g = j.groupBy(F.col("_lid").alias("location_id"), "location_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").alias("rev"),
    )
    return g.select(
        "location_id", "location_name", "order_count",
        F.round("rev", 2).alias("revenue"),
        F.round(safe_ratio("rev", "order_count"), 2).cast("decimal(28,2)").alias("avg_order_value"),
    )


def basket_category() -> F.Column:
    return (
        F.when(F.col("is_food_order") & F.col("is_drink_order"), F.lit("food_and_drink"))
        .when(F.col("is_food_order"), F.lit("food_only"))
        .when(F.col("is_drink_order"), F.lit("drink_only"))
        .otherwise(F.lit("other"))
    )


def mart_sales_by_category(orders: DataFrame) -> DataFrame:
    """Orders and revenue by basket category: food and drink, food only, drink only, other."""
    return (
        orders.groupBy(basket_category().alias("category"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_total").alias("rev"))
        .select("category", "order_count", F.round("rev", 2).alias("revenue"))
    )


def mart_customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again n calendar months later.

    Built once from distinct (customer, month) pairs. A customer's cohort is the minimum
    over their own months (a window over at most one row per month, however busy the
    customer), and a cohort's size is its month-0 cell, since every member orders then.
    """
    cm = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", month_of("ordered_at").alias("order_month"))
        .distinct()
    )
    with_cohort = cm.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    cells = (
        with_cohort.select(
            "cohort_month", F.months_between("order_month", "cohort_month").cast("int").alias("month_index")
        )
        .groupBy("cohort_month", "month_index")
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )
    size = F.max(F.when(F.col("month_index") == 0, F.col("retained_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "month_index", "retained_customers", size.alias("cohort_size"),
    ).select("*", rate("retained_customers", "cohort_size", 4).alias("retention_rate"))


def mart_product_performance(order_items: DataFrame) -> DataFrame:
    """Orders, units, revenue, supply cost and margin per product of the store order items."""
    g = order_items.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("product_price").alias("rev"),
        F.sum("supply_cost").alias("cost"),
    )
    return g.select(
        "product_id", "product_name", "order_count", "units_sold",
        F.round("rev", 2).alias("revenue"),
        F.round("cost", 2).alias("total_supply_cost"),
        rate(F.col("rev") - F.col("cost"), "rev", 4).alias("margin_pct"),
    ).transform(lambda d: typed(d, PRODUCT_PERFORMANCE_COLUMNS))
