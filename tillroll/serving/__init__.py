"""Dashboard queries: small results computed on Spark over the marts.

Each returns a lazy DataFrame whose result is small (a top-k, a breakdown or one row);
only that result is collected by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rate


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by ``order`` numbered from 1; planned as a per-partition top-k then a merge."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def recent_orders(orders: DataFrame, n: int = 500, order_text: str = "", customer_text: str = "") -> DataFrame:
    """The newest n orders (ties by order id), then a case-insensitive regex search within them."""
    top = orders.orderBy(F.col("ordered_at").desc(), F.col("order_id").asc()).limit(n)
    if order_text:
        top = top.filter(F.col("order_id").rlike(f"(?i){order_text}"))
    if customer_text:
        top = top.filter(F.col("customer_id").rlike(f"(?i){customer_text}"))
    return top.select(
        "order_id", "customer_id", "location_id", "ordered_at", "order_total", "count_order_items",
        "is_food_order", "is_drink_order", "customer_order_number",
    )


def customer_orders(orders: DataFrame, customer_id: str, n: int = 50) -> DataFrame:
    """One customer's newest n orders."""
    return (
        orders.filter(F.col("customer_id") == F.lit(customer_id))
        .orderBy(F.col("ordered_at").desc(), F.col("order_id").asc())
        .limit(n)
        .select("order_id", "ordered_at", "order_total", "count_order_items")
    )


def value_counts(df: DataFrame, cols: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per non-NULL value of each column, as (dimension, value, count)."""
    parts = [
        df.filter(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(F.lit(c).alias("dimension"), "value", count_col)
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def top_products_by_revenue(product_performance: DataFrame, n: int = 20) -> DataFrame:
    ranked = top_k(
        product_performance.filter(F.col("revenue").isNotNull()),
        [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()],
        n,
    )
    return ranked.select("rank", "product_id", "product_name", "units_sold", "revenue", "margin_pct")


def top_locations_by_revenue(sales_by_location: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_k(sales_by_location, [F.col("revenue").desc_nulls_last(), F.col("location_id").asc_nulls_last()], n)
    return ranked.select("rank", "location_id", "location_name", "order_count", "revenue")


def retention_summary(cohorts: DataFrame) -> DataFrame:
    """Unweighted mean retention at months 1 and 3 over the cohorts that have that month."""
    return cohorts.agg(
        F.count_distinct("cohort_month").alias("cohorts"),
        F.avg(F.when(F.col("month_index") == 1, F.col("retention_rate"))).alias("avg_month_1_retention"),
        F.avg(F.when(F.col("month_index") == 3, F.col("retention_rate"))).alias("avg_month_3_retention"),
    )


def segment_breakdown(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_summary(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Total customers, New-segment count, repeat purchase rate and mean lifetime value."""
    j = customers.join(segments.select("customer_id", "segment"), "customer_id", "left")
    return j.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("segment") == "New").alias("new_customers"),
        rate(F.count_if(F.col("count_lifetime_orders") > 1), F.count(F.lit(1))).alias("repeat_purchase_rate"),
        F.avg("lifetime_spend").cast("double").alias("avg_lifetime_value"),
    )


def retention_matrix(cohorts: DataFrame) -> DataFrame:
    """Cohort-by-month retention matrix: one row per cohort month, one column per month index.

    The pivot values are the month indexes present, which the time span bounds. The cohort
    table is checkpointed first, so finding those values does not rebuild it.
    """
    from tillroll.sources import checkpointed

    return (
        checkpointed(cohorts).groupBy("cohort_month", "cohort_size")
        .pivot("month_index")
        .agg(F.first("retention_rate"))
        .orderBy("cohort_month")
    )


def customer_value_matrix(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Purchasers by segment and customer type: customers and mean lifetime value."""
    j = customers.join(segments.select("customer_id", "segment"), "customer_id", "left").filter(
        F.col("count_lifetime_orders") > 0
    )
    return j.groupBy("segment", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg("lifetime_spend").cast("double"), 2).alias("avg_lifetime_value"),
    )


def headline_kpis(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of a page's headline figures, all computed in a single aggregation."""
    return df.agg(*[c.alias(name) for name, c in measures.items()])


def payments_headline(payments: DataFrame) -> DataFrame:
    """Payments page tiles: attempts, success rate, captured and refunded dollars, disputes."""
    from tillroll.functions import cents_to_dollars

    return headline_kpis(payments, {
        "attempts": F.count(F.lit(1)),
        "success_rate": rate(F.count_if(F.col("status") == "captured"), F.count(F.lit(1)), 4),
        "captured_amount": cents_to_dollars(F.sum("captured_cents")),
        "refunded_amount": cents_to_dollars(F.sum("refunded_cents")),
        "disputed_payments": F.count_if(F.col("dispute_count") > 0),
        "chargebacks": F.count_if(F.col("is_chargeback")),
    })


def reconciliation_headline(reconciliation: DataFrame) -> DataFrame:
    """Reconciliation page tiles: payouts, share reconciled, amount paid out and absolute discrepancy of the others."""
    from tillroll.functions import cents_to_dollars

    apart = F.when(~F.col("is_reconciled"), F.abs("discrepancy_cents")).otherwise(0)
    return headline_kpis(reconciliation, {
        "payouts": F.count(F.lit(1)),
        "reconciled_rate": rate(F.count_if("is_reconciled"), F.count(F.lit(1)), 4),
        "payout_amount": cents_to_dollars(F.coalesce(F.sum("payout_cents"), F.lit(0))),
        "unreconciled_discrepancy": cents_to_dollars(F.coalesce(F.sum(apart), F.lit(0))),
    })


def shipping_headline(shipments: DataFrame) -> DataFrame:
    """Shipping page tiles: shipments, share delivered, and the delivered ones' on-time share and mean hours."""
    delivered = F.count_if("is_delivered")
    on_time = F.count_if(F.col("is_delivered") & ~F.col("is_late"))
    return headline_kpis(shipments, {
        "shipments": F.count(F.lit(1)),
        "delivered_rate": rate(delivered, F.count(F.lit(1)), 4),
        "on_time_rate": rate(on_time, delivered, 4),
        "avg_hours_to_deliver": F.round(F.avg(F.when(F.col("is_delivered"), F.col("hours_to_deliver"))), 2),
    })


def pipeline_headline(run_health: DataFrame) -> DataFrame:
    """Pipeline page tiles: runs, run success rate, mean run seconds, models errored."""
    return headline_kpis(run_health, {
        "runs": F.count(F.lit(1)),
        "run_success_rate": F.round(F.avg(F.col("is_success").cast("int")), 4),
        "avg_run_seconds": F.round(F.avg("total_seconds"), 2),
        "models_errored": F.sum("models_errored"),
    })
