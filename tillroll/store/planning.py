"""Store planning: products bought together, supplies used, and revenue by type of customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_of
from tillroll.functions.ids import with_short_ids
from tillroll.sources import checkpointed


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift over chance.

    A basket holds the distinct known products of a known order, so it is never larger than the
    catalogue; replays and several units change nothing. ``product_a`` is the smaller id.
    """
    lines = with_short_ids(items.select("order_id", "product_id"), "order_id").where("order_id IS NOT NULL")
    lines = lines.join(F.broadcast(products.select("product_id")), "product_id", "left_semi").repartition("order_id")
    lines = lines.join(with_short_ids(orders.select("order_id"), "order_id"), "order_id", "left_semi")
    baskets = checkpointed(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket")).select("basket"))
    later = lambda a, k: F.transform(F.slice("basket", k + 2, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("basket", later))).alias("pair")).groupBy("pair.product_a", "pair.product_b")
    pairs = pairs.agg(F.count("*").alias("order_count"))
    single = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    a = single.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = single.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    total = baskets.count()
    share = lambda n: F.col("order_count").cast("double") / F.col(n)
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "order_count", share("n_a").alias("confidence_a_to_b"), share("n_b").alias("confidence_b_to_a"),
        (F.col("order_count").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def supply_usage(items: DataFrame, orders: DataFrame, supplies: DataFrame, locations: DataFrame) -> DataFrame:
    """Units and cost of each supply used per month and location; orders at unknown locations form one group.

    Units are summed per product first, so items are never multiplied by their supplies.
    """
    own = with_short_ids(orders.select("order_id", "location_id", "ordered_at"), "order_id").repartition("order_id").distinct()
    known = locations.select(F.col("location_id").alias("_known"))
    own = own.join(known, F.col("location_id") == F.col("_known"), "left")
    own = own.select("order_id", month_of("ordered_at").alias("month"), F.col("_known").alias("location_id"))
    lines = with_short_ids(items.select("order_item_id", "order_id", "product_id"), "order_item_id", "order_id")
    sold = lines.repartition("order_id").distinct().join(own, "order_id")
    sold = sold.groupBy("month", "location_id", "product_id").agg(F.count("*").alias("units"))
    used = sold.join(supplies.select("product_id", "supply_id", "supply_cost").distinct(), "product_id")
    return used.groupBy("month", "location_id", "supply_id").agg(
        F.sum("units").alias("units_used"), F.sum(F.col("units") * F.col("supply_cost")).alias("supply_cost")
    )


def revenue_by_customer_type_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per month and type of customer, judged over all of a customer's orders; NULL for unknown ones."""
    types = customers.select("customer_id", "customer_type")
    return orders.join(types, "customer_id", "left").groupBy(month_of("ordered_at").alias("month"), "customer_type").agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("revenue")
    )
