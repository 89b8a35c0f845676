"""Ids travel in few bytes between tasks and are restored exactly."""

import uuid

from pyspark.sql import functions as F

from tillroll.functions.ids import id_text, moved_short, short_id
from tillroll.store import order_items


def test_every_id_is_restored_and_stays_distinct(spark):
    one = "3ec9f120-3bfa-48af-bd6a-968d2988c5f4"
    plain = [one, one.upper(), one + "\n", one[:-1], one.replace("-", ""), "TS-0001", "", "x" * 15, "x" * 16, "x" * 17, "x" * 16 + "\0", "é" * 8]
    ids = [*plain, bytes.fromhex(one.replace("-", "")).decode("latin-1"), None]  # made-up ids, some hard to tell from a UUID
    found = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short_id(F.col("id")).alias("short"))
    rows = found.select("id", "short", id_text(F.col("short")).alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({bytes(r.short) for r in rows if r.short is not None}) == len(ids) - 1
    assert len(rows[0].short) == 16


def test_a_step_sees_short_ids_and_returns_texts(spark):
    ids = [str(uuid.UUID(int=k)) for k in range(3)]
    rows = spark.createDataFrame([(i, "a", 1) for i in ids * 2], "order_id string, name string, n int")
    seen = []
    found = moved_short(rows, lambda d: seen.append(dict(d.dtypes)) or d.distinct())
    assert seen == [{"order_id": "binary", "name": "string", "n": "int"}]
    assert found.dtypes == rows.dtypes and sorted(r.order_id for r in found.collect()) == ids


def test_order_items_are_gathered_once_by_order(spark):
    items = spark.createDataFrame([("i", "o", "p"), ("i", "o", "p"), ("j", "o", "q")], "order_item_id string, order_id string, product_id string")
    orders = spark.sql("SELECT 'o' AS order_id, TIMESTAMP_NTZ '2024-01-01' AS ordered_at")
    products = spark.sql("SELECT 'p' AS product_id, 'name' AS product_name, 2 AS product_price, true AS is_food_item, false AS is_drink_item")
    found = order_items(items, orders, products, spark.sql("SELECT 'p' AS product_id, 1 AS supply_cost"))
    assert "hashpartitioning(order_item_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.order_item_id, r.order_id, r.product_price) for r in found.collect()) == [("i", "o", 2), ("j", "o", None)]
