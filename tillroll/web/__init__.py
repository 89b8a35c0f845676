"""Web analytics: the event fact, the session fact and the session funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import elapsed
from tillroll.functions.ids import with_id_texts, with_short_ids
from tillroll.operators.ranking import distinct_by

WEB_EVENT_COLUMNS = [
    "event_id", "session_id", "customer_id", "product_id", "event_type", "page_url", "search_query",
    "occurred_at", "event_date", "is_authenticated",
]


def enrich_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Staged events with the customer and authentication flag of their session (orphans kept)."""
    s = with_short_ids(sessions.select("session_id", "customer_id", "is_authenticated")).withColumnRenamed("session_id", "_sid")
    e = with_short_ids(events, "event_id", "session_id")
    found = e.join(s, F.col("session_id") == F.col("_sid"), "left").select(
        "event_id", "session_id", "customer_id", "product_id", "event_type", "page_url", "search_query",
        "occurred_at", F.col("occurred_at").cast("date").alias("event_date"), "is_authenticated",
    )
    return with_id_texts(found, "event_id", "session_id", "customer_id")


def fct_web_event(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per distinct event id, enriched from sessions. Replays are identical copies."""
    return enrich_events(distinct_by(events, ["event_id"]), sessions)


def session_event_flags(events: DataFrame) -> DataFrame:
    """Per session: distinct events and whether a product view, search or add to cart occurred.

    The aggregate is combined map-side, so a session holding a tenth of all events sends
    one partial row per task, not its events.
    """
    # Rows equal in id are exact copies, so a distinct over the three columns keeps one per id.
    ev = with_short_ids(events.select("event_id", "session_id", "event_type")).distinct()
    flags = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(F.col("event_type") == "product_view").alias("has_product_view"),
        F.bool_or(F.col("event_type") == "search").alias("has_search"),
        F.bool_or(F.col("event_type") == "add_to_cart").alias("has_add_to_cart"),
    )
    return with_id_texts(flags, "session_id")


def fct_session(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per session with duration, event count and behaviour flags."""
    flags = session_event_flags(events)
    return sessions.join(flags, "session_id", "left").select(
        "session_id", "customer_id", "device_id", "started_at", "ended_at",
        elapsed("started_at", "ended_at", "second").alias("duration_seconds"),
        "landing_page", "referrer_source", "is_authenticated",
        F.coalesce("has_product_view", F.lit(False)).alias("has_product_view"),
        F.coalesce("has_search", F.lit(False)).alias("has_search"),
        F.coalesce("has_add_to_cart", F.lit(False)).alias("has_add_to_cart"),
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
    )


def mart_session_funnel(
    sessions: DataFrame, devices: DataFrame, carts: DataFrame, checkouts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per session: device type (``unknown`` without one) and flags for view, search, add, cart, checkout, paid.

    Sessions reach carts by session id, checkouts by cart id, and payments by checkout
    id; each link is reduced to one flag per key before joining, so no session repeats.
    """
    paid = payments.groupBy("checkout_id").agg(F.bool_or(F.col("captured_cents") > 0).alias("_paid"))
    co = checkouts.select("checkout_id", "cart_id").join(paid, "checkout_id", "left").groupBy("cart_id").agg(
        F.lit(True).alias("_checkout"), F.bool_or(F.coalesce("_paid", F.lit(False))).alias("_paid")
    )
    ct = carts.filter(F.col("session_id").isNotNull()).select("cart_id", "session_id").join(co, "cart_id", "left").groupBy("session_id").agg(
        F.lit(True).alias("_cart"), F.bool_or(F.coalesce("_checkout", F.lit(False))).alias("_checkout"),
        F.bool_or(F.coalesce("_paid", F.lit(False))).alias("_paid"),
    )
    dv = devices.select("device_id", "device_type")
    j = sessions.join(dv, "device_id", "left").join(ct, "session_id", "left")
    return j.select(
        "session_id", "customer_id", "device_id", F.coalesce("device_type", F.lit("unknown")).alias("device_type"),
        "referrer_source", "started_at",
        "has_product_view", "has_search", "has_add_to_cart",
        F.coalesce("_cart", F.lit(False)).alias("has_cart"), F.coalesce("_checkout", F.lit(False)).alias("has_checkout"),
        F.coalesce("_paid", F.lit(False)).alias("has_paid"),
    )


def funnel_conversion(funnel: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sessions through view, cart, checkout and payment, with each stage's rate over sessions."""
    from tillroll.functions import rate

    g = funnel.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_product_view").alias("viewed"),
        F.count_if(F.col("has_add_to_cart") | F.col("has_cart")).alias("carted"),
        F.count_if("has_checkout").alias("checked_out"), F.count_if("has_paid").alias("paid"),
    )
    return g.select(
        *(by or []), "sessions", "viewed", "carted", "checked_out", "paid",
        rate("viewed", "sessions", 4).alias("view_rate"), rate("carted", "sessions", 4).alias("cart_rate"),
        rate("checked_out", "sessions", 4).alias("checkout_rate"), rate("paid", "sessions", 4).alias("conversion_rate"),
    )
