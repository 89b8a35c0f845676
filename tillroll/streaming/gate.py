"""Admit store orders into the raw tables once at least one of their items has landed.

Orders and items arrive as files in two folders and are read as one stream. Each micro-batch
joins what is new with what is still waiting:

* An order is admitted with its first item, whichever came first, and only once.
* An item is admitted with its order, or later if that was admitted before.
* Everything else waits: orders without items, and items whose order has not arrived.

Only the waiting rows are state. They are kept in two tables that take turns, so a micro-batch that
is repeated after a failure finds what it read the first time, and replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import RAW_COLUMNS, checkpointed, raw_schema, read_if_exists

ORDER_COLS = RAW_COLUMNS["raw_orders"]
ITEM_COLS = RAW_COLUMNS["raw_items"]


def _admitted_before(spark: SparkSession, path: str, batch: int, schema: str) -> DataFrame:
    rows = read_if_exists(spark, path, f"{schema}, batch bigint")
    return rows.where(F.col("batch") < batch).drop("batch") if rows is not None else spark.createDataFrame([], schema)


def _waiting(spark: SparkSession, folder: str, batch: int, table: str) -> DataFrame:
    rows = read_if_exists(spark, f"{folder}/waiting_{table}/turn={(batch + 1) % 2}", raw_schema(f"raw_{table}")) if batch else None
    return rows if rows is not None else spark.createDataFrame([], raw_schema(f"raw_{table}"))


def admit(spark: SparkSession, orders: DataFrame, items: DataFrame, folder: str, batch: int) -> None:
    """Take in one micro-batch of raw orders and items; batches are numbered from 0.

    Replays of an order are dropped, also after it was admitted. Items stay as they land.
    """
    earlier = _admitted_before(spark, f"{folder}/orders", batch, "id string")
    orders = orders.select(*ORDER_COLS).unionByName(_waiting(spark, folder, batch, "orders")).dropDuplicates(["id"])
    orders = checkpointed(orders.join(earlier, "id", "left_anti").select(*ORDER_COLS))
    items = checkpointed(items.select(*ITEM_COLS).unionByName(_waiting(spark, folder, batch, "items")))

    landed = items.select(F.col("order_id").alias("id")).distinct()
    admitted = checkpointed(orders.join(landed, "id", "left_semi"))
    known = admitted.select("id").unionByName(earlier).withColumnRenamed("id", "order_id")
    write = lambda rows, path: rows.write.mode("overwrite").parquet(f"{folder}/{path}")
    write(items.join(known, "order_id", "left_semi").select(*ITEM_COLS), f"items/batch={batch}")
    write(items.join(known, "order_id", "left_anti").select(*ITEM_COLS), f"waiting_items/turn={batch % 2}")
    write(orders.join(landed, "id", "left_anti").select(*ORDER_COLS), f"waiting_orders/turn={batch % 2}")
    write(admitted.select(*ORDER_COLS), f"orders/batch={batch}")


def gate_orders(
    spark: SparkSession, orders_glob: str, items_glob: str, folder: str, checkpoint: str, file_format: str = "json", available_now: bool = True
):
    """Run the gate over two folders of arriving files; admitted rows and those that wait are tables in ``folder``."""

    def read(glob: str, table: str) -> DataFrame:
        reader = spark.readStream.schema(raw_schema(table))
        if file_format == "json":
            reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        return reader.format(file_format).load(glob).select(F.struct(*RAW_COLUMNS[table]).alias(table))

    arriving = read(orders_glob, "raw_orders").unionByName(read(items_glob, "raw_items"), allowMissingColumns=True)

    def take_in(rows: DataFrame, batch: int) -> None:
        of = lambda table: rows.where(F.col(table).isNotNull()).select(f"{table}.*")
        admit(rows.sparkSession, of("raw_orders"), of("raw_items"), folder, batch)

    writer = arriving.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def admitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw orders admitted so far, one row per order id."""
    return spark.read.parquet(os.path.join(folder, "orders")).select(*ORDER_COLS)


def admitted_items(spark: SparkSession, folder: str) -> DataFrame:
    """The raw items of admitted orders."""
    return spark.read.parquet(os.path.join(folder, "items")).select(*ITEM_COLS)
