"""Erasure: who is erased, what stays for the books, and a second run that changes nothing."""

from tillroll.customers.erasure import closed_customers, erase_customers
from tillroll.sources import read_raw

TABLES = ["raw_customers", "raw_customer_accounts", "raw_marketing_events", "raw_sessions", "raw_web_events", "raw_orders", "raw_checkouts"]


def test_only_customers_without_an_open_account_are_erased(spark):
    rows = [
        ("a1", "closed", "closed", "2024-01-02T00:00:00"), ("a1", "closed", "active", None), ("a1", "", "active", "2024-01-01T00:00:00.5"),
        ("a2", "reopened", "closed", "2024-01-01T00:00:00"), ("a2", "reopened", "active", "2024-01-01T00:00:00.000001"),
        ("a3", "two", "closed", "2024-01-01T00:00:00"), ("a4", "two", None, "2024-01-01T00:00:00"),
        ("a5", "first owner", "active", "2024-01-01T00:00:00"), ("a5", "second owner", "closed", "2024-01-03T00:00:00"),
        ("a6", "case", "Closed", None), ("a7", None, "closed", None),
    ]
    accounts = spark.createDataFrame(rows, "id string, customer_id string, account_status string, updated_at string")
    assert {r.customer_id for r in closed_customers(accounts).collect()} == {"closed", "first owner", "second owner"}


def test_books_stay_and_a_second_run_changes_nothing(spark, odd_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = {r.table_name: r for r in erase_customers(spark, odd_dir, first).collect()}
    assert set(report) == set(TABLES) and report["raw_customers"].rows_removed > 0 and report["raw_checkouts"].rows_cleared > 0
    assert all(r.rows_removed == r.rows_cleared == 0 for r in erase_customers(spark, first, second).collect())
    for name in TABLES:
        assert read_raw(spark, first, name).exceptAll(read_raw(spark, second, name)).isEmpty()
    erased = closed_customers(read_raw(spark, odd_dir, "raw_customer_accounts"))
    before, after = (read_raw(spark, d, "raw_checkouts") for d in (odd_dir, first))
    changed = after.exceptAll(before)
    assert changed.where("coalesce(customer_id, shipping_line1, shipping_city, shipping_postal_code) IS NOT NULL").isEmpty()
    assert changed.count() == before.join(erased, "customer_id", "left_semi").count()
    books = ["id", "status", "shipping_region", "shipping_cost_cents", "started_at", "completed_at"]
    assert after.select(books).exceptAll(before.select(books)).isEmpty() and after.count() == before.count()
