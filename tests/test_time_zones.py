"""Results do not depend on the session time zone: times are wall-clock TIMESTAMP_NTZ."""

import pytest

from tillroll.customers import jobs as customer_jobs
from tillroll.marketing import jobs as marketing_jobs
from tillroll.quality import jobs as quality_jobs
from tillroll.store import jobs as store_jobs
from tillroll.web import jobs as web_jobs

JOBS = [
    marketing_jobs.fct_campaign_attribution, quality_jobs.source_freshness, customer_jobs.product_snapshot,
    customer_jobs.customer_account_snapshot, store_jobs.mart_sales_performance, web_jobs.fct_session,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_zone(spark, sf0001, job):
    before = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
