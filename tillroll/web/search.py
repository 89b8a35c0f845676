"""What visitors search for, and whether they buy afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rate
from tillroll.functions.columns import single_blanks
from tillroll.functions.ids import with_short_ids


def search_demand(events: DataFrame) -> DataFrame:
    """Per search term: searches, sessions, and sessions that add to the cart after their first search for it.

    Terms are compared without case and with single blanks. Each session's last add to cart is
    compared with its first search for a term, so events are never paired.
    """
    events = with_short_ids(events, "event_id", "session_id")
    term = F.nullif(single_blanks(F.lower("search_query")), F.lit(""))
    searches = events.where("event_type = 'search'").select("event_id", "session_id", "occurred_at", term.alias("search_term"))
    searches = searches.where("search_term IS NOT NULL").distinct()
    sessions = searches.groupBy("search_term", "session_id").agg(F.count("*").alias("searches"), F.min("occurred_at").alias("first_search"))
    carts = events.where("event_type = 'add_to_cart'").groupBy("session_id").agg(F.max("occurred_at").alias("last_added"))
    found = sessions.join(carts, "session_id", "left").groupBy("search_term").agg(
        F.sum("searches").alias("search_count"),
        F.count("*").alias("session_count"),
        F.count_if(F.col("last_added") > F.col("first_search")).alias("cart_session_count"),
    )
    return found.withColumn("cart_rate", rate("cart_session_count", "session_count", 4))
