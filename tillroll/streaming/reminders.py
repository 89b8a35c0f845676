"""Reminders for customers who left products in the cart, kept up to date from the event stream.

The stream keeps one entry per session with an add to the cart: the first and the last time and the
products. Entries do not expire, so an event that arrives days late counts like one on time, and a
replayed event changes nothing. They are kept on disk (RocksDB) and backed up to the checkpoint.
Each micro-batch decides anew about the sessions it changes; a session's newest decision counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ntz_literal
from tillroll.operators.upcoming import with_next_time
from tillroll.sources import checkpointed

DECISION = "session_id string, customer_id string, last_added_at timestamp_ntz, due_at timestamp_ntz, product_count bigint, is_sent boolean"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def carts(events: DataFrame) -> DataFrame:
    """Per session of staged web events: first and last add to the cart and the distinct products, known or not."""
    return events.where("event_type = 'add_to_cart'").groupBy("session_id").agg(
        F.min("occurred_at").alias("first_added_at"), F.max("occurred_at").alias("last_added_at"), F.collect_set("product_id").alias("products")
    )


def decide(
    changed: DataFrame, sessions: DataFrame, checkouts: DataFrame, marketing: DataFrame, as_of: dt.datetime, wait: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Whether each cart of a known customer gets a reminder, due ``wait`` after the last product was added.

    None is sent that is due after ``as_of``, whose customer started a checkout from the first product
    up to the due time, or whose customer had unsubscribed by then. Carts of guests give no row.
    """
    owned = sessions.where("customer_id <> ''").select("session_id", "customer_id")
    due = F.col("last_added_at") + F.lit(wait)
    rows = changed.join(owned, "session_id").withColumn("due_at", due)
    rows = with_next_time(rows, checkouts, "customer_id", "first_added_at", "started_at", "next_checkout_at")
    left = marketing.where("event_type = 'unsubscribed'").groupBy("customer_id").agg(F.min("occurred_at").alias("unsubscribed_at"))
    stopped = [F.coalesce(F.col(c) <= F.col("due_at"), F.lit(False)) for c in ("next_checkout_at", "unsubscribed_at")]
    is_sent = (F.col("due_at") <= ntz_literal(as_of)) & ~stopped[0] & ~stopped[1]
    return rows.join(left, "customer_id", "left").select(
        "session_id", "customer_id", "last_added_at", "due_at", F.size("products").cast("bigint").alias("product_count"), is_sent.alias("is_sent")
    )


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_cart_reminders(
    events: DataFrame, sessions: DataFrame, checkouts: DataFrame, marketing: DataFrame, as_of: dt.datetime, table: str, checkpoint: str
) -> None:
    """Take in all staged web events that wait in the stream ``events`` and add the decisions to ``table``.

    A micro-batch that is repeated after a failure replaces what it wrote.
    """

    def add(changed: DataFrame, batch: int) -> None:
        decided = decide(checkpointed(changed), sessions, checkouts, marketing, as_of)
        decided.write.mode("overwrite").parquet(f"{table}/batch={batch}")

    with _state_on_disk(events.sparkSession):
        writer = events.transform(carts).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        writer.foreachBatch(add).trigger(availableNow=True).start().awaitTermination()


def read_reminders(spark: SparkSession, table: str) -> DataFrame:
    """The reminders to send: one row per session whose newest decision is to send one."""
    decisions = spark.read.schema(f"{DECISION}, batch bigint").parquet(table)
    newest = decisions.groupBy("session_id").agg(F.max_by(F.struct(*[c for c in decisions.columns if c != "batch"]), "batch").alias("row"))
    return newest.select("row.*").where("is_sent").drop("is_sent")
