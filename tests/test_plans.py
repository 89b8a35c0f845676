"""Physical plans: no Python in the hot path, no pair-forming joins, pruned scans."""

import contextlib
import datetime as dt
import io

import pytest

from tillroll import payments
from tillroll.marketing import jobs as marketing_jobs
from tillroll.metrics import jobs as metric_jobs
from tillroll.store import jobs as store_jobs
from tillroll.web import jobs as web_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    store_jobs.orders, store_jobs.customers, store_jobs.mart_sales_performance, store_jobs.mart_customer_retention_cohorts,
    web_jobs.fct_session, marketing_jobs.fct_campaign_attribution, metric_jobs.cumulative_revenue,
])
def test_no_python_and_no_pair_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)
    assert not any(n in plan for n in PAIR_JOINS)


def test_payout_range_join_is_an_equi_join(spark):
    t0 = dt.datetime(2024, 1, 1)
    payouts = spark.createDataFrame(
        [("p1", "paid", t0, t0 + dt.timedelta(days=7), t0, 100)],
        "payout_id string, status string, period_start timestamp_ntz, period_end timestamp_ntz, payout_date timestamp_ntz, amount_cents long",
    )
    fees = spark.createDataFrame([("c1", t0, 100)], "capture_id string, captured_at timestamp_ntz, net_amount_cents long")
    plan = plan_of(payments.fct_payout_reconciliation(payouts, fees))
    assert not any(n in plan for n in PAIR_JOINS)
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(store_jobs.mart_sales_performance(spark, sf001))
    orders_scan = [b for b in plan.split("\n\n") if "raw_orders.parquet" in b]
    assert orders_scan and all("store_id" not in b.split("ReadSchema:")[1] for b in orders_scan if "ReadSchema:" in b)


def test_attribution_pushes_filters_to_the_scan(spark, sf001):
    plan = plan_of(marketing_jobs.fct_campaign_attribution(spark, sf001))
    assert "EqualTo(status,completed)" in plan
    assert "In(event_type, [click,clicked])" in plan
