"""The online sales build: fees, attribution and a monthly mart of completed checkouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cents_to_dollars, month_of
from tillroll.marketing import fct_campaign_attribution
from tillroll.payments import fct_transaction_fee
from tillroll.quality import CheckResult, check_relationships
from tillroll.quality.history import add_test_results, check_key
from tillroll.sources import materialize


def mart_online_sales(checkouts: DataFrame, capture_checkouts: DataFrame, fees: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per month of completion: completed checkouts, dollars captured, fees and net over all their captures, and attributed ones.

    Sums are made per checkout first, so one with several captures counts once. Captures of other
    checkouts are left out; completed checkouts without a completion time form one group.
    """
    cents = ["captured_amount_cents", "fee_cents", "net_amount_cents"]
    paid = fees.join(capture_checkouts, "capture_id").groupBy("checkout_id").agg(*[F.sum(c).alias(c) for c in cents])
    touched = attribution.select("checkout_id", F.lit(1).alias("_touched")).distinct()
    done = checkouts.where("status = 'completed'").join(paid, "checkout_id", "left").join(touched, "checkout_id", "left")
    dollars = lambda c: cents_to_dollars(F.coalesce(F.sum(c), F.lit(0)))
    return done.groupBy(month_of("completed_at").alias("month")).agg(
        F.count("*").alias("checkout_count"),
        dollars("captured_amount_cents").alias("captured_amount"),
        dollars("fee_cents").alias("processing_fee"),
        dollars("net_amount_cents").alias("net_amount"),
        F.count("_touched").alias("attributed_checkout_count"),
    )


def online_sales_build(
    checkouts: DataFrame, captures: DataFrame, fee_config: DataFrame, marketing_events: DataFrame, out_dir: str, run_at: dt.datetime
) -> dict[str, DataFrame]:
    """Write the fee and attribution facts and the monthly mart, replacing earlier ones, and store their checks' outcomes.

    ``captures`` has checkout_id beside the columns that the fees need.
    """
    write = lambda df, name: materialize(df, name, path=f"{out_dir}/{name}")
    out = {
        "fct_transaction_fee": write(fct_transaction_fee(captures, fee_config), "fct_transaction_fee"),
        "fct_campaign_attribution": write(fct_campaign_attribution(checkouts, marketing_events), "fct_campaign_attribution"),
    }
    fees, attribution = out.values()
    of_capture = captures.select("capture_id", "checkout_id")
    out["mart_online_sales"] = write(mart_online_sales(checkouts, of_capture, fees, attribution), "mart_online_sales")
    checks = [
        CheckResult("fct_transaction_fee_key", "error", check_key(fees, "capture_id")),
        CheckResult("fct_transaction_fee_checkout", "error", check_relationships(fees.join(of_capture, "capture_id"), "checkout_id", checkouts, "checkout_id")),
        CheckResult("fct_campaign_attribution_key", "error", check_key(attribution, "checkout_id")),
        CheckResult("fct_campaign_attribution_checkout", "error", check_relationships(attribution, "checkout_id", checkouts, "checkout_id")),
    ]
    out["test_results"] = add_test_results(checks, f"{out_dir}/test_history", run_at)
    return out
