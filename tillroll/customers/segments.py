"""Recency-frequency-spend segments of customers.

Thresholds are quartiles over all customers: exact discrete quantiles by default, or
Spark's approximate percentile for very large customer tables. Only the three
threshold values reach the Spark driver; customers are labelled on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import checkpointed
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles_many

SEGMENT_AS_OF = dt.date(2026, 1, 1)


def rfm(customers: DataFrame, as_of: dt.date = SEGMENT_AS_OF) -> DataFrame:
    return customers.select(
        "customer_id", "customer_name",
        F.col("count_lifetime_orders").alias("frequency"),
        F.col("lifetime_spend").alias("monetary"),
        F.datediff(F.lit(as_of), F.col("last_ordered_at").cast("date")).alias("recency_days"),
    )


def segment_thresholds(r: DataFrame, exact: bool = True) -> tuple:
    """(p50 frequency, p75 frequency, p75 monetary)."""
    if exact:
        q = exact_quantiles_many(r, {"frequency": [0.5, 0.75], "monetary": [0.75]})
        return q["frequency"][0], q["frequency"][1], q["monetary"][0]
    else:
        f = approx_quantiles(r, "frequency", [0.5, 0.75]).first()
        m = approx_quantiles(r, "monetary", [0.75]).first()
    return f["q0"], f["q1"], m["q0"]


def label_segments(r: DataFrame, p50_f, p75_f, p75_m) -> DataFrame:
    """First matching rule wins; a comparison with NULL fails, so customers without orders are Occasional."""
    rec, freq, mon = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    seg = (
        F.when(rec > 180, F.lit("Churned"))
        .when(rec > 90, F.lit("At Risk"))
        .when((freq == 1) & (rec <= 30), F.lit("New"))
        .when((freq >= F.lit(p75_f)) & (mon >= F.lit(p75_m)) & (rec <= 60), F.lit("Champions"))
        .when((freq >= F.lit(p50_f)) & (rec <= 90), F.lit("Loyal"))
        .when(mon >= F.lit(p75_m), F.lit("High Value"))
        .otherwise(F.lit("Occasional"))
    )
    return r.select("customer_id", "customer_name", "frequency", "monetary", "recency_days", seg.alias("segment"))


def mart_customer_segments(customers: DataFrame, as_of: dt.date = SEGMENT_AS_OF, exact: bool = True) -> DataFrame:
    """Segments of all customers. The customer table is checkpointed once (to the
    session's checkpoint folder) because the thresholds and the labels each read it."""
    r = checkpointed(rfm(customers, as_of))
    return label_segments(r, *segment_thresholds(r, exact))
