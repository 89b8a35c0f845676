"""Business metrics as named aggregations over the marts.

Each function takes the model it measures and a list of grouping columns (``by``),
which may include a time grain: ``metric_time`` is the day (or month) of ``ordered_at``.
All metrics of one function are computed in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_of, rate

GRAINS = {"day": lambda c: F.col(c).cast("date"), "month": lambda c: month_of(c)}


def with_metric_time(df: DataFrame, grain: str, time_col: str = "ordered_at") -> DataFrame:
    return df.withColumn("metric_time", GRAINS[grain](time_col))


def customer_metrics(customers: DataFrame, by: Sequence[str] = ("customer_type",)) -> DataFrame:
    """Distinct customers and summed lifetime orders and spend."""
    return customers.groupBy(*by).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("count_lifetime_orders").alias("count_lifetime_orders"),
        F.sum("lifetime_spend_pretax").alias("lifetime_spend_pretax"),
        F.sum("lifetime_spend").alias("lifetime_spend"),
    )


def order_metrics(orders: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Order total, order count, tax paid and order cost."""
    return with_metric_time(orders, grain).groupBy("metric_time", *by).agg(
        F.sum("order_total").alias("order_total"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("tax_paid").alias("tax_paid"),
        F.sum("order_cost").alias("order_cost"),
    )


LARGE_ORDER_DOLLARS = 20


def filtered_order_metrics(orders: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """First orders, large orders (total >= 20 dollars), food orders and drink orders."""
    return with_metric_time(orders, grain).groupBy("metric_time", *by).agg(
        F.count_if(F.col("customer_order_number") == 1).alias("new_customer_orders"),
        F.count_if(F.col("order_total") >= LARGE_ORDER_DOLLARS).alias("large_orders"),
        F.count_if(F.coalesce(F.col("is_food_order"), F.lit(False))).alias("food_orders"),
        F.count_if(F.coalesce(F.col("is_drink_order"), F.lit(False))).alias("drink_orders"),
    )


def _revenue_sums() -> list[Column]:
    return [
        F.sum("product_price").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("is_food_item"), F.col("product_price"))), F.lit(0)).alias("food_revenue"),
        F.coalesce(F.sum(F.when(F.col("is_drink_item"), F.col("product_price"))), F.lit(0)).alias("drink_revenue"),
    ]


def revenue_metrics(order_items: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Item revenue before tax, food and drink revenue, and the median item price.

    The median buffers one count per distinct price (a catalogue), not one per item.
    """
    items = with_metric_time(order_items.filter(F.col("ordered_at").isNotNull()), grain)
    return items.groupBy("metric_time", *by).agg(
        *_revenue_sums(), F.median(F.col("product_price").cast("double")).alias("median_revenue")
    )


def average_tax_rate(locations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean store tax rate over locations with a rate."""
    return locations.groupBy(*by).agg(F.avg("tax_rate").cast("double").alias("average_tax_rate"))


def revenue_mix(order_items: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Shares of item revenue from food and from drinks, as unrounded fractions."""
    items = with_metric_time(order_items.filter(F.col("ordered_at").isNotNull()), grain)
    g = items.groupBy("metric_time", *by).agg(*_revenue_sums())
    return g.select(
        "metric_time", *by,
        rate("food_revenue", "revenue").alias("food_revenue_pct"),
        rate("drink_revenue", "revenue").alias("drink_revenue_pct"),
    )


def average_order_value(customers: DataFrame, by: Sequence[str] = ("customer_type",)) -> DataFrame:
    """Lifetime pre-tax spend over lifetime orders."""
    g = customers.groupBy(*by).agg(
        F.sum("lifetime_spend_pretax").alias("s"), F.sum("count_lifetime_orders").alias("n")
    )
    return g.select(*by, rate("s", "n").alias("average_order_value"))


def monthly_revenue(order_items: DataFrame) -> DataFrame:
    items = order_items.filter(F.col("ordered_at").isNotNull())
    return items.groupBy(month_of("ordered_at").alias("metric_time")).agg(F.sum("product_price").alias("revenue"))


def revenue_growth_mom(order_items: DataFrame) -> DataFrame:
    """Percent change of monthly item revenue against the previous calendar month.

    The previous month is found by date arithmetic, not by the preceding row, so a month
    after a gap has no prior and gets NULL.
    """
    m = monthly_revenue(order_items)
    prior = m.select(F.add_months("metric_time", 1).alias("metric_time"), F.col("revenue").alias("prior"))
    return m.join(prior, "metric_time", "left").select(
        "metric_time",
        rate((F.col("revenue") - F.col("prior")) * 100, "prior").alias("revenue_growth_mom"),
    )


def order_gross_profit(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly item revenue minus order supply cost, each summed at its own grain."""
    rev = monthly_revenue(order_items)
    cost = orders.groupBy(month_of("ordered_at").alias("metric_time")).agg(F.sum("order_cost").alias("cost"))
    return rev.join(cost, "metric_time", "full").select(
        "metric_time", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)").alias("order_gross_profit")
    )


def cumulative_revenue(order_items: DataFrame) -> DataFrame:
    """All-time running item revenue on every day from the first to the last sales day.

    The running sum is a window over the daily aggregate (one row per day), never over items.
    """
    daily = (
        order_items.filter(F.col("ordered_at").isNotNull())
        .groupBy(F.col("ordered_at").cast("date").alias("metric_time"))
        .agg(F.sum("product_price").alias("revenue"))
    )
    bounds = daily.agg(F.min("metric_time").alias("lo"), F.max("metric_time").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("metric_time"))
    w = Window.orderBy("metric_time").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "metric_time", "left").select(
        "metric_time",
        F.coalesce(F.sum("revenue").over(w), F.lit(0)).cast("decimal(38,2)").alias("cumulative_revenue"),
    )


def metrics_by_entity(
    fact: DataFrame, joins: Sequence[tuple[DataFrame, str, str]], by: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Slice a fact's metrics by columns of joined many-to-one entities.

    ``joins`` lists (dimension, fact key, dimension key); each dimension contributes the
    columns of ``by`` it carries. Missing entities give NULL slices.
    """
    out = fact
    for dim, fk, dk in joins:
        out = out.join(dim, out[fk] == dim[dk], "left")
    return out.groupBy(*by).agg(*aggs)


def revenue_by_location_and_product_type(order_items: DataFrame, orders: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue and units by the order's location name and the item's product type."""
    o = orders.select(F.col("order_id").alias("_o_id"), F.col("location_id").alias("_o_loc"))
    loc = locations.select(F.col("location_id").alias("_l_id"), "location_name")
    pr = products.select(F.col("product_id").alias("_p_id"), "product_type")
    it = order_items.select("order_id", "product_id", "product_price")
    return metrics_by_entity(
        it,
        [(o, "order_id", "_o_id"), (loc, "_o_loc", "_l_id"), (pr, "product_id", "_p_id")],
        ["location_name", "product_type"],
        [F.sum("product_price").alias("revenue"), F.count(F.lit(1)).alias("units")],
    )


def customer_order_metrics(customers: DataFrame) -> DataFrame:
    """Per customer: lifetime orders, pre-tax spend and average order value."""
    return customers.select(
        "customer_id", "count_lifetime_orders", "lifetime_spend_pretax",
        rate("lifetime_spend_pretax", "count_lifetime_orders").alias("average_order_value"),
    )
