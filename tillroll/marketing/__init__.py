"""Marketing: last-touch attribution of checkouts to campaign clicks, and campaign marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import elapsed
from tillroll.operators.asof import asof_within

CLICK_TYPES = ["click", "clicked"]
ATTRIBUTION_WINDOW = dt.timedelta(days=7)


def fct_campaign_attribution(
    checkouts: DataFrame, marketing_events: DataFrame, window: dt.timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Each completed checkout with the customer's last click in the window before it started.

    Both ends of the window are inclusive; among clicks at the same latest time the
    lowest event id wins. Guest checkouts (NULL customer) and unmatched ones have no row.
    """
    co = checkouts.filter(F.col("status") == "completed").select(
        "checkout_id", "customer_id", F.col("started_at").alias("checkout_started_at")
    )
    clicks = marketing_events.filter(F.col("event_type").isin(CLICK_TYPES)).select(
        "marketing_event_id", "customer_id", "campaign_id", "channel", F.col("occurred_at").alias("touch_at")
    )
    m = asof_within(
        co, clicks, "customer_id", "checkout_started_at", "touch_at", window,
        tie="marketing_event_id", right_cols=["campaign_id", "channel"],
    )
    return m.select(
        "checkout_id", "customer_id", "campaign_id", "channel", "touch_at", "checkout_started_at",
        elapsed("touch_at", "checkout_started_at", "hour").alias("hours_between_touch_and_checkout"),
    )


def attributed_checkouts(attribution: DataFrame, revenue: DataFrame) -> DataFrame:
    """Attributed checkouts with their gross revenue, zero when the checkout has no revenue row."""
    from tillroll.functions import cents_to_dollars

    r = revenue.select("checkout_id", "gross_revenue_cents")
    return attribution.join(r, "checkout_id", "left").select(
        "checkout_id", "customer_id", "campaign_id", "channel", "touch_at", "checkout_started_at",
        "hours_between_touch_and_checkout",
        cents_to_dollars(F.coalesce("gross_revenue_cents", F.lit(0))).alias("gross_revenue"),
    )


def mart_attribution(attributed: DataFrame) -> DataFrame:
    """Per channel and campaign: attributed checkouts and gross revenue."""
    return attributed.groupBy("channel", "campaign_id").agg(
        F.count(F.lit(1)).alias("attributed_checkouts"), F.sum("gross_revenue").alias("attributed_revenue")
    )


def mart_campaign_performance(marketing_events: DataFrame, attributed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign: touches, clicks, attributed checkouts and customers, revenue, budget and return on spend."""
    from tillroll.functions import rate

    touches = marketing_events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("touches"), F.count_if(F.col("event_type").isin(CLICK_TYPES)).alias("clicks")
    )
    attr = attributed.groupBy("campaign_id").agg(
        F.count_distinct("checkout_id").alias("attributed_checkouts"),
        F.count_distinct("customer_id").alias("attributed_customers"),
        F.sum("gross_revenue").alias("attributed_revenue"),
    )
    c = campaigns.select("campaign_id", "campaign_name", "campaign_type", "budget", "is_active")
    j = c.join(touches, "campaign_id", "left").join(attr, "campaign_id", "left")
    return j.select(
        "campaign_id", "campaign_name", "campaign_type", "is_active", "budget",
        F.coalesce("touches", F.lit(0)).alias("touches"), F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("attributed_checkouts", F.lit(0)).alias("attributed_checkouts"),
        F.coalesce("attributed_customers", F.lit(0)).alias("attributed_customers"),
        F.coalesce("attributed_revenue", F.lit(0)).cast("decimal(28,2)").alias("attributed_revenue"),
        rate(F.coalesce("attributed_revenue", F.lit(0)), "budget", 4).alias("roas"),
    )


def mart_customer_acquisition(acquisition: DataFrame, customer_360: DataFrame) -> DataFrame:
    """Per acquisition channel and month: new customers, their revenue and lifetime value per customer."""
    from tillroll.functions import rate

    c = customer_360.select("customer_id", "lifetime_spend", "count_lifetime_orders")
    j = acquisition.join(c, "customer_id", "left")
    g = j.groupBy("acquisition_channel", F.trunc(F.col("acquired_at").cast("date"), "month").alias("acquisition_month")).agg(
        F.count_distinct("customer_id").alias("new_customers"),
        F.count_distinct(F.when(F.col("count_lifetime_orders") > 0, F.col("customer_id"))).alias("purchasing_customers"),
        F.coalesce(F.sum("lifetime_spend"), F.lit(0)).alias("revenue"),
    )
    return g.withColumn("lifetime_value_per_customer", rate("revenue", "new_customers", 2))


def attribution_summary(attributed: DataFrame, bins: int = 20, max_hours: int = 168) -> DataFrame:
    """Attributed revenue per channel, and a histogram of hours from touch to checkout in equal bins.

    Rows are (kind, label, bin, checkouts, revenue): kind 'channel' per channel, kind
    'hours' per bin of width max_hours / bins.
    """
    width = max_hours / bins
    b = F.least(F.floor(F.col("hours_between_touch_and_checkout") / F.lit(width)), F.lit(bins - 1)).cast("int")
    # One aggregation for both: per channel, and per bin.
    g = attributed.withColumn("bin", b).groupingSets([["channel"], ["bin"]], "channel", "bin")
    g = g.agg(F.grouping("bin").alias("whole"), F.count(F.lit(1)).alias("checkouts"), F.sum("gross_revenue").alias("revenue"))
    of_bin = F.concat((F.col("bin") * width).cast("int").cast("string"), F.lit("-"), ((F.col("bin") + 1) * width).cast("int").cast("string"), F.lit("h"))
    by_channel = F.col("whole") == 1
    return g.select(
        F.when(by_channel, "channel").otherwise("hours").alias("kind"), F.when(by_channel, F.col("channel")).otherwise(of_bin).alias("label"),
        "bin", "checkouts", "revenue",
    )
