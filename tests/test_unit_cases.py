"""Small cases with hand-built rows (all made up): supply cost, order flags, day cuts, approximate segments."""

import datetime as dt
import math
from decimal import Decimal

from tillroll import operations, store
from tillroll.customers.segments import label_segments, rfm, segment_thresholds
from tillroll.plans.graph import ModelGraph
from tillroll.staging import stage


def test_item_supply_cost_sums_all_supplies_of_the_product(spark):
    supplies = spark.createDataFrame(
        [("1", Decimal("4.50")), ("2", Decimal("3.50")), ("2", Decimal("5.00"))], "product_id string, supply_cost decimal(18,2)"
    )
    items = spark.createDataFrame([("a", "1", "1"), ("b", "2", "2"), ("c", "2", "2")], "order_item_id string, order_id string, product_id string")
    products = spark.createDataFrame(
        [("1", "p1", Decimal("1.00"), True, False), ("2", "p2", Decimal("2.00"), False, True)],
        "product_id string, product_name string, product_price decimal(18,2), is_food_item boolean, is_drink_item boolean",
    )
    orders = spark.createDataFrame([("1", dt.datetime(2024, 1, 1)), ("2", dt.datetime(2024, 1, 2))], "order_id string, ordered_at timestamp_ntz")
    got = {r.order_item_id: r.supply_cost for r in store.order_items(items, orders, products, supplies).collect()}
    assert got == {"a": Decimal("4.50"), "b": Decimal("8.50"), "c": Decimal("8.50")}


def test_order_food_and_drink_flags(spark):
    items = spark.createDataFrame(
        [("i1", "1", True, False, None, None), ("i2", "1", False, True, None, None), ("i3", "2", True, False, None, None)],
        "order_item_id string, order_id string, is_food_item boolean, is_drink_item boolean, supply_cost decimal(28,2), product_price decimal(18,2)",
    )
    orders = spark.createDataFrame(
        [("1", "c1", dt.datetime(2024, 1, 1)), ("2", "c1", dt.datetime(2024, 1, 1)), ("3", "c1", dt.datetime(2024, 1, 1))],
        "order_id string, customer_id string, ordered_at timestamp_ntz",
    )
    got = {r.order_id: (r.count_food_items, r.count_drink_items, r.is_food_order, r.is_drink_order, r.customer_order_number)
           for r in store.orders(orders, items).collect()}
    assert got == {"1": (1, 1, True, True, 1), "2": (1, 0, True, False, 2), "3": (None, None, None, None, 3)}


def test_store_opening_time_is_cut_to_its_day(spark):
    raw = spark.createDataFrame(
        [("s1", "Shop", Decimal("0.060000"), dt.datetime(2016, 9, 1)),
         ("s2", "Later ", None, dt.datetime(2079, 10, 27, 23, 59, 59, 999999))],
        "id string, name string, tax_rate decimal(9,6), opened_at timestamp_ntz",
    )
    got = {r.location_id: r.opened_date for r in stage(raw, "stg_locations").collect()}
    assert got == {"s1": dt.datetime(2016, 9, 1), "s2": dt.datetime(2079, 10, 27)}


def test_approximate_thresholds_are_within_one_percent_of_rank(spark, sf001):
    r = rfm(ModelGraph(spark, sf001).customers)
    approx = segment_thresholds(r, exact=False)
    for col, value, share in (("frequency", approx[0], 0.5), ("frequency", approx[1], 0.75), ("monetary", approx[2], 0.75)):
        vals = sorted(x[0] for x in r.select(col).collect() if x[0] is not None)
        n = len(vals)
        target = math.ceil(share * n)
        lo = sum(1 for v in vals if v < value) + 1
        hi = sum(1 for v in vals if v <= value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    labelled = label_segments(r, *approx)
    assert labelled.count() == r.count()


def test_receipts_fill_the_lines_of_a_product_once(spark):
    items = spark.createDataFrame(
        [("1", "o", "p", 5, 10), ("2", "o", "p", 4, 10), ("3", "o", "q", 2, 10), ("4", "o", "r", 1, 10)],
        "purchase_order_item_id string, purchase_order_id string, product_id string, quantity_ordered long, unit_cost_cents long",
    )
    day = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [("o", "s", "w", "sent", day, day)],
        "purchase_order_id string, supplier_id string, warehouse_id string, status string, ordered_at timestamp_ntz, expected_at timestamp_ntz",
    )
    receipts = spark.createDataFrame(
        [("o", "p", 3, "good", day), ("o", "p", 4, "damaged", day), ("o", "q", 3, "good", day)],
        "purchase_order_id string, product_id string, quantity_received long, condition string, received_at timestamp_ntz",
    )
    rows = operations.fct_purchase_order_item(items, orders, receipts).collect()
    got = {r.purchase_order_item_id: (r.quantity_received, r.quantity_outstanding, r.non_good_receipts) for r in rows}
    assert got == {"1": (5, 0, 1), "2": (2, 2, 0), "3": (3, -1, 0), "4": (0, 1, 0)}
