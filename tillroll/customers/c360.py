"""The customer 360 view: orders, account, acquisition, support and reviews per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rate

AS_OF = dt.date(2026, 1, 1)


def mart_customer_360(
    customers: DataFrame, dim_customer: DataFrame, acquisition: DataFrame, tickets: DataFrame, reviews: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """One row per customer; the account is the lowest current account id (an aggregate, not a window)."""
    acc = dim_customer.filter(F.col("is_current")).groupBy("customer_id").agg(
        F.min_by(F.struct("account_id", "account_status", "account_type"), F.col("account_id")).alias("_a"),
        F.count(F.lit(1)).alias("current_accounts"),
    )
    acq = acquisition.groupBy("customer_id").agg(F.min_by("acquisition_channel", "acquired_at").alias("acquisition_channel"))
    tk = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("support_tickets"), F.count_if(~F.col("is_resolved")).alias("open_tickets")
    )
    rv = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"), F.round(F.avg("rating"), 2).alias("avg_rating_given"))
    j = customers.join(acc, "customer_id", "left").join(acq, "customer_id", "left").join(tk, "customer_id", "left").join(rv, "customer_id", "left")
    return j.select(
        "customer_id", "customer_name", "customer_type", "count_lifetime_orders", "lifetime_spend_pretax", "lifetime_spend",
        "first_ordered_at", "last_ordered_at",
        rate("lifetime_spend_pretax", "count_lifetime_orders", 2).alias("average_order_value"),
        F.col("_a.account_id").alias("account_id"), F.col("_a.account_status").alias("account_status"),
        F.col("_a.account_type").alias("account_type"), F.coalesce("current_accounts", F.lit(0)).alias("current_accounts"),
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        F.coalesce("support_tickets", F.lit(0)).alias("support_tickets"), F.coalesce("open_tickets", F.lit(0)).alias("open_tickets"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_rating_given",
        F.datediff(F.lit(as_of), F.col("last_ordered_at").cast("date")).alias("days_since_last_order"),
    )
