import pytest

from tillroll import reference_sql
from tillroll.store import jobs
from compare import assert_same_rows

STORE_QUERIES = [
    "order_items", "orders", "customers", "mart_sales_performance", "mart_sales_by_location",
    "mart_sales_by_category", "mart_customer_retention_cohorts", "mart_product_performance",
]


@pytest.mark.parametrize("name", STORE_QUERIES)
def test_store_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql.load("store", name))


@pytest.mark.parametrize("name", ["orders", "customers", "mart_sales_performance"])
def test_store_query_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, reference_sql.load("store", name))
