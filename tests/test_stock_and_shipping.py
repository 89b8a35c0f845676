"""Stock positions, fulfilment orders and shipments on rows with known answers."""

import datetime as dt

from tillroll import operations

T0 = dt.datetime(2024, 3, 1, 8)
H = dt.timedelta(hours=1)


def test_stock_counts_current_versions_and_held_reservations(spark):
    history = spark.createDataFrame(
        [("w1", "p1", "l1", 99, 5, T0, T0 + H), ("w1", "p1", "l1", 10, 5, T0 + H, None), ("w1", "p2", "l2", 4, 4, T0, None), ("w2", "p1", "l3", 3, 0, T0, None)],
        "warehouse_id string, product_id string, inventory_level_id string, quantity_on_hand long, reorder_point long, valid_from timestamp_ntz, valid_to timestamp_ntz",
    ).selectExpr("*", "valid_from AS updated_at")
    levels = operations.dim_inventory_level(history)
    assert levels.where("is_current").count() == 3 and levels.count() == 4
    held = spark.createDataFrame([("w1", "p1", "held", 2), ("w1", "p1", "held", 1), ("w1", "p1", "released", 50), ("w2", "p1", "held", 3)],
                                 "warehouse_id string, product_id string, status string, quantity long")
    positions = operations.fct_inventory_position(levels, held)
    got = {(r.warehouse_id, r.product_id): (r.quantity_on_hand, r.quantity_reserved, r.quantity_available, r.needs_reorder) for r in positions.collect()}
    assert got == {("w1", "p1"): (10, 3, 7, False), ("w1", "p2"): (4, 0, 4, True), ("w2", "p1"): (3, 3, 0, False)}

    products = spark.createDataFrame([("p1", "old", T0), ("p1", "Tea", None)], "product_id string, product_name string, valid_to timestamp_ntz")
    warehouses = spark.createDataFrame([("w1", "North", "n"), ("w2", "South", "s")], "warehouse_id string, warehouse_name string, region string")
    health = operations.mart_inventory_health(positions, products, warehouses)
    got = {(r.warehouse_name, r.product_id): (r.product_name, r.is_out_of_stock, r.stock_cover_ratio) for r in health.collect()}
    assert got == {("North", "p1"): ("Tea", False, 1.4), ("North", "p2"): (None, False, 1.0), ("South", "p1"): ("Tea", True, None)}
    stock = {r.warehouse_id: tuple(r)[2:] for r in operations.warehouse_stock(health).collect()}
    assert stock == {"w1": (2, 14, 11, 1, 0), "w2": (1, 3, 0, 0, 1)}
    assert [r.warehouse_id for r in operations.warehouse_stock(health, region="s").collect()] == ["w2"]


def test_fulfilment_takes_the_first_event_of_each_kind(spark):
    orders = spark.createDataFrame([("f1", "shipped", T0), ("f2", "cancelled", T0), ("f3", "new", T0)], "fulfillment_order_id string, status string, created_at timestamp_ntz").selectExpr(
        "*", "'k' AS checkout_id", "'w1' AS warehouse_id", "CAST(NULL AS TIMESTAMP_NTZ) AS completed_at"
    )
    items = spark.createDataFrame([("f1", 2), ("f1", 3), ("f2", 1)], "fulfillment_order_id string, quantity long")
    minute = dt.timedelta(minutes=1)
    events = spark.createDataFrame(
        [("f1", "picking_started", T0), ("f1", "picking_started", T0 + 5 * minute), ("f1", "picking_completed", T0 + 12 * minute), ("f1", "packing_started", T0 + H),
         ("f1", "shipped", T0 + 5 * H), ("f1", "shipped", T0 + 9 * H), ("f2", "cancelled", T0 + H)],
        "fulfillment_order_id string, event_type string, occurred_at timestamp_ntz",
    )
    facts = operations.fct_fulfillment_order(orders, items, events)
    got = {r.fulfillment_order_id: (r.item_lines, r.item_quantity, r.hours_to_ship, r.is_shipped, r.is_cancelled) for r in facts.collect()}
    assert got == {"f1": (2, 5, 5, True, False), "f2": (1, 1, None, False, True), "f3": (0, 0, None, False, False)}
    warehouses = spark.createDataFrame([("w1", "North")], "warehouse_id string, warehouse_name string")
    first = operations.fulfillment_details(facts, warehouses).where("fulfillment_order_id = 'f1'").first()
    assert (first.warehouse_name, first.picking_minutes, first.packing_minutes, first.created_date) == ("North", 12, None, T0.date())


def test_only_delivered_shipments_can_be_late(spark):
    shipments = spark.createDataFrame(
        [("s1", "c1", "delivered", T0, T0 + 24 * H), ("s2", "c1", "delivered", T0, T0 + 24 * H), ("s3", "c1", "in_transit", T0, T0), ("s4", "c9", "created", None, None)],
        "shipment_id string, carrier_id string, status string, shipped_at timestamp_ntz, estimated_delivery_at timestamp_ntz",
    ).selectExpr("*", "'f' AS fulfillment_order_id")
    items = spark.createDataFrame([("s1", 1), ("s1", 1)], "shipment_id string, quantity long")
    # s1 arrives exactly at its estimate and is reported twice; s2 comes an hour after it.
    tracking = spark.createDataFrame([("s1", "delivered", T0 + 24 * H), ("s1", "delivered", T0 + 30 * H), ("s1", "departed", T0), ("s2", "delivered", T0 + 25 * H)],
                                     "shipment_id string, event_type string, occurred_at timestamp_ntz")
    attempts = spark.createDataFrame([("s2",), ("s2",), ("s1",)], "shipment_id string")
    facts = operations.fct_shipment(shipments, items, tracking, attempts)
    got = {r.shipment_id: (r.item_quantity, r.tracking_events, r.delivery_attempts, r.hours_to_deliver, r.is_late) for r in facts.collect()}
    assert got == {"s1": (2, 3, 1, 24, False), "s2": (0, 1, 2, 25, True), "s3": (0, 0, 0, None, False), "s4": (0, 0, 0, None, False)}
    carriers = spark.createDataFrame([("c1", "Swift")], "carrier_id string, carrier_name string")
    got = {r.carrier_id: tuple(r)[1:] for r in operations.carrier_performance(operations.shipment_details(facts, carriers)).collect()}
    assert got == {"c1": ("Swift", 3, 2, 1, 24.5, 1.0, 0.5), "c9": (None, 1, 0, 0, None, 0.0, None)}
