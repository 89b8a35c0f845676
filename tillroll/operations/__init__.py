"""Operations: inventory history and positions, purchase orders, fulfilment and shipping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import elapsed, month_of, rate

INVENTORY_KEYS = ["warehouse_id", "product_id"]
INVENTORY_TRACKED = ["quantity_on_hand", "reorder_point"]


def dim_inventory_level(history: DataFrame) -> DataFrame:
    """Stock versions per warehouse and product with a current flag."""
    return history.select(
        "warehouse_id", "product_id", "inventory_level_id", "quantity_on_hand", "reorder_point", "updated_at",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def fct_inventory_position(levels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Current stock per warehouse and product: on hand, held reservations, available, reorder due."""
    cur = levels.filter(F.col("is_current")) if "is_current" in levels.columns else levels
    held = reservations.filter(F.col("status") == "held").groupBy(*INVENTORY_KEYS).agg(F.sum("quantity").alias("quantity_reserved"))
    j = cur.join(held, INVENTORY_KEYS, "left")
    reserved = F.coalesce("quantity_reserved", F.lit(0))
    return j.select(
        *INVENTORY_KEYS, "quantity_on_hand", reserved.alias("quantity_reserved"),
        (F.col("quantity_on_hand") - reserved).alias("quantity_available"), "reorder_point",
        (F.col("quantity_on_hand") <= F.col("reorder_point")).alias("needs_reorder"),
    )


def fct_purchase_order_item(po_items: DataFrame, purchase_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per purchase order line: ordered value, received, outstanding, bad receipts, fill rate, receipt timing.

    Where an order lists a product on several lines, its receipts fill them in the order of their
    ids and the last line takes any surplus; bad receipts count on the first line.
    """
    rec = receipts.groupBy("purchase_order_id", "product_id").agg(
        F.sum("quantity_received").alias("quantity_received"),
        F.count_if(F.col("condition") != "good").alias("non_good_receipts"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
    )
    po = purchase_orders.select("purchase_order_id", "supplier_id", "warehouse_id", F.col("status").alias("po_status"), "ordered_at", "expected_at")
    j = po_items.join(po, "purchase_order_id", "left").join(rec, ["purchase_order_id", "product_id"], "left")
    lines = Window.partitionBy("purchase_order_id", "product_id").orderBy("purchase_order_item_id")
    before = F.coalesce(F.sum("quantity_ordered").over(lines.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.greatest(F.coalesce("quantity_received", F.lit(0)) - before, F.lit(0))
    is_last = F.lead(F.lit(True)).over(lines).isNull()
    j = j.withColumns({
        "quantity_received": F.when(is_last, left).otherwise(F.least(left, F.coalesce("quantity_ordered", F.lit(0)))),
        "non_good_receipts": F.when(F.row_number().over(lines) == 1, F.col("non_good_receipts")),
    })
    received = F.col("quantity_received")
    return j.select(
        "purchase_order_item_id", "purchase_order_id", "product_id", "supplier_id", "warehouse_id", "po_status",
        "quantity_ordered", "unit_cost_cents", (F.col("quantity_ordered") * F.col("unit_cost_cents")).alias("ordered_value_cents"),
        received.alias("quantity_received"), (F.col("quantity_ordered") - received).alias("quantity_outstanding"),
        F.coalesce("non_good_receipts", F.lit(0)).alias("non_good_receipts"),
        F.try_divide(received.cast("double"), F.col("quantity_ordered").cast("double")).alias("fill_rate"),
        "ordered_at", "expected_at", "first_received_at", "last_received_at",
        (F.col("last_received_at") > F.col("expected_at")).alias("is_received_late"),
    )


def fct_fulfillment_order(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Per fulfilment order: item counts, first pick and pack start and end, shipping time and outcome."""
    it = items.groupBy("fulfillment_order_id").agg(F.count(F.lit(1)).alias("item_lines"), F.sum("quantity").alias("item_quantity"))

    def first(t: str):
        return F.min(F.when(F.col("event_type") == t, F.col("occurred_at"))).alias(f"{t}_at")

    ev = events.groupBy("fulfillment_order_id").agg(
        first("picking_started"), first("picking_completed"), first("packing_started"), first("packing_completed"),
        first("shipped"), first("cancelled"),
    )
    j = orders.join(it, "fulfillment_order_id", "left").join(ev, "fulfillment_order_id", "left")
    return j.select(
        "fulfillment_order_id", "checkout_id", "warehouse_id", "status", "created_at", "completed_at",
        F.coalesce("item_lines", F.lit(0)).alias("item_lines"), F.coalesce("item_quantity", F.lit(0)).alias("item_quantity"),
        "picking_started_at", "picking_completed_at", "packing_started_at", "packing_completed_at", "shipped_at",
        elapsed("created_at", "shipped_at", "hour").alias("hours_to_ship"),
        F.col("shipped_at").isNotNull().alias("is_shipped"), F.col("cancelled_at").isNotNull().alias("is_cancelled"),
    )


def fct_shipment(shipments: DataFrame, items: DataFrame, tracking: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per shipment: items, first delivered event, attempts, hours to deliver; late only if delivered after the estimate."""
    it = items.groupBy("shipment_id").agg(F.sum("quantity").alias("item_quantity"))
    tr = tracking.groupBy("shipment_id").agg(
        F.min(F.when(F.col("event_type") == "delivered", F.col("occurred_at"))).alias("delivered_at"),
        F.count(F.lit(1)).alias("tracking_events"),
    )
    at = attempts.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("delivery_attempts"))
    j = shipments.join(it, "shipment_id", "left").join(tr, "shipment_id", "left").join(at, "shipment_id", "left")
    return j.select(
        "shipment_id", "fulfillment_order_id", "carrier_id", "status", "shipped_at", "estimated_delivery_at", "delivered_at",
        F.coalesce("item_quantity", F.lit(0)).alias("item_quantity"), F.coalesce("tracking_events", F.lit(0)).alias("tracking_events"),
        F.coalesce("delivery_attempts", F.lit(0)).alias("delivery_attempts"),
        elapsed("shipped_at", "delivered_at", "hour").alias("hours_to_deliver"),
        F.coalesce(F.col("delivered_at") > F.col("estimated_delivery_at"), F.lit(False)).alias("is_late"),
    )


def mart_inventory_health(positions: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Positions with product and warehouse names, stock cover and out-of-stock status."""
    p = products.filter(F.col("valid_to").isNull()).select("product_id", "product_name") if "valid_to" in products.columns else products.select("product_id", "product_name")
    w = warehouses.select("warehouse_id", "warehouse_name", F.col("region").alias("warehouse_region"))
    j = positions.join(p, "product_id", "left").join(w, "warehouse_id", "left")
    return j.select(
        "warehouse_id", "warehouse_name", "warehouse_region", "product_id", "product_name", "quantity_on_hand",
        "quantity_reserved", "quantity_available", "reorder_point", "needs_reorder",
        (F.col("quantity_available") <= 0).alias("is_out_of_stock"),
        F.try_divide(F.col("quantity_available").cast("double"), F.col("reorder_point").cast("double")).alias("stock_cover_ratio"),
    )


def fulfillment_details(fulfillment: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per fulfilment order with warehouse name: picking and packing minutes, hours to ship."""
    w = warehouses.select("warehouse_id", "warehouse_name")
    return fulfillment.join(w, "warehouse_id", "left").select(
        "fulfillment_order_id", "warehouse_id", "warehouse_name", "status", "created_at",
        F.col("created_at").cast("date").alias("created_date"),
        elapsed("picking_started_at", "picking_completed_at", "minute").alias("picking_minutes"),
        elapsed("packing_started_at", "packing_completed_at", "minute").alias("packing_minutes"),
        "hours_to_ship", "is_shipped", "is_cancelled", "item_quantity",
    )


def mart_fulfillment_performance(details: DataFrame) -> DataFrame:
    """Per warehouse and day of the order: orders, units, shipped and cancelled ones, mean picking, packing and shipping times."""
    mean = lambda c: F.round(F.avg(c), 2).alias(f"avg_{c}")
    return details.groupBy("warehouse_id", "warehouse_name", F.col("created_date").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("item_quantity").alias("units"), F.count_if("is_shipped").alias("shipped_orders"),
        F.count_if("is_cancelled").alias("cancelled_orders"), mean("picking_minutes"), mean("packing_minutes"), mean("hours_to_ship"),
    )


def mart_shipping_delivery(details: DataFrame) -> DataFrame:
    """Per carrier and month of shipping: shipments, delivered ones and their on-time share, attempts and hours in transit."""
    g = details.groupBy("carrier_id", "carrier_name", month_of("shipped_at").alias("month")).agg(
        F.count("*").alias("shipments"), F.count_if("is_delivered").alias("delivered"),
        F.count_if(F.col("is_delivered") & F.col("is_late")).alias("late"), F.sum("delivery_attempts").alias("delivery_attempts"),
        F.round(F.avg("hours_to_deliver"), 2).alias("avg_hours_to_deliver"),
    )
    return g.withColumn("on_time_rate", rate(F.col("delivered") - F.col("late"), "delivered", 4))


def shipment_details(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per shipment with carrier name; delivered means a delivered tracking event exists."""
    c = carriers.select("carrier_id", "carrier_name")
    return shipments.join(c, "carrier_id", "left").select(
        "shipment_id", "carrier_id", "carrier_name", "status", "shipped_at", "estimated_delivery_at", "delivered_at",
        F.col("delivered_at").isNotNull().alias("is_delivered"), "is_late", "hours_to_deliver", "delivery_attempts",
    )


def warehouse_stock(inventory_health: DataFrame, region: str | None = None) -> DataFrame:
    """Per warehouse: distinct products, units on hand and available, products low or out of stock."""
    df = inventory_health if region is None else inventory_health.filter(F.col("warehouse_region") == region)
    return df.groupBy("warehouse_id", "warehouse_name").agg(
        F.count_distinct("product_id").alias("products"), F.sum("quantity_on_hand").alias("units_on_hand"),
        F.sum("quantity_available").alias("units_available"), F.count_if(F.col("needs_reorder")).alias("products_below_reorder"),
        F.count_if(F.col("is_out_of_stock")).alias("products_out_of_stock"),
    )


def warehouse_throughput(details: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Per warehouse: orders created since a day, and their mean picking, packing and shipping times."""
    recent = details if since is None else details.where(F.col("created_date") >= F.lit(since))
    return recent.groupBy("warehouse_id", "warehouse_name").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_shipped")).alias("shipped_orders"),
        F.round(F.avg("picking_minutes"), 1).alias("avg_picking_minutes"), F.round(F.avg("packing_minutes"), 1).alias("avg_packing_minutes"),
        F.round(F.avg("hours_to_ship"), 1).alias("avg_hours_to_ship"),
    )


def carrier_performance(shipping: DataFrame) -> DataFrame:
    """Per carrier: shipments, delivered, late, on-time share, mean hours to deliver and attempts."""
    g = shipping.groupBy("carrier_id", "carrier_name").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("is_delivered")).alias("delivered"),
        F.count_if(F.col("is_late")).alias("late"), F.round(F.avg("hours_to_deliver"), 1).alias("avg_hours_to_deliver"),
        F.round(F.avg("delivery_attempts"), 2).alias("avg_delivery_attempts"),
    )
    return g.withColumn("on_time_rate", rate(F.col("delivered") - F.col("late"), "delivered", 4))
