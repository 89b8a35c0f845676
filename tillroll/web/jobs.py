"""Web queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import web
from tillroll.functions import typed
from tillroll.plans.graph import ModelGraph
from tillroll.sources import work_dir
from tillroll.web import search
from tillroll.web.loads import write_event_fact

WEB_EVENT_SCHEMA = (
    "event_id string, session_id string, customer_id string, product_id string, event_type string, "
    "page_url string, search_query string, occurred_at timestamp_ntz, event_date date, is_authenticated boolean"
)
SESSION_SCHEMA = (
    "session_id string, customer_id string, device_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "duration_seconds bigint, landing_page string, referrer_source string, is_authenticated boolean, "
    "has_product_view boolean, has_search boolean, has_add_to_cart boolean, event_count bigint"
)


def fct_web_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild of the event fact, written partitioned by day and read back."""
    g = ModelGraph(spark, base_dir)
    fact = web.fct_web_event(g.stg("stg_web_events"), g.stg("stg_sessions"))
    return typed(write_event_fact(fact, work_dir(spark, "fct_web_event")), WEB_EVENT_SCHEMA)


def fct_session(spark: SparkSession, base_dir: str) -> DataFrame:
    g = ModelGraph(spark, base_dir)
    return typed(web.fct_session(g.stg("stg_sessions"), g.stg("stg_web_events")), SESSION_SCHEMA)


def search_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches per term and how often they lead to the cart."""
    return typed(
        search.search_demand(ModelGraph(spark, base_dir).stg("stg_web_events")),
        "search_term string, search_count bigint, session_count bigint, cart_session_count bigint, cart_rate double",
    )
