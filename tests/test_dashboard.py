"""Dashboard findings and run health over made-up rows with known answers."""

import datetime as dt

from tillroll import runs
from tillroll.serving import dashboard

T0 = dt.datetime(2024, 3, 1)
D = dt.timedelta(days=1)
KPIS = "kpi string, value double, prior_value double, change_pct double"


def test_insights_rank_units_by_their_own_levels(spark):
    kpis = spark.createDataFrame([("revenue", 120.0, 100.0, 20.0), ("orders", 9.0, 10.0, -10.0), ("customers", 10.0, 10.0, 0.0), ("refund_rate", 0.4, None, None)], KPIS)
    campaigns = spark.createDataFrame([("c1", True, 12.0), ("c2", False, 99.0), ("c3", True, 1.4), ("c4", True, None)], "campaign_id string, is_active boolean, roas double")
    alerts = spark.createDataFrame([("low_stock", 4), ("failing_tests", 0), ("urgent_open_tickets", 32)], "alert string, open_count long")
    got = {(r.kind, r["rank"]): (r.finding, r.score) for r in dashboard.insights(kpis, campaigns, alerts).collect()}
    assert got == {
        ("opportunity", 1): ("Campaign c1 returns 12.0x its budget", 3.0), ("opportunity", 2): ("Revenue up 20.0% on the prior month", 2.0),
        ("risk", 1): ("32 open urgent_open_tickets", 5.0), ("risk", 2): ("Refund rate at 40.0%", 3.0), ("risk", 3): ("4 open low_stock", 2.0),
        ("trend", 1): ("revenue changed 20.0%", 2.0), ("trend", 2): ("orders changed -10.0%", 1.0),
    }


def test_health_grades_at_their_limits(spark):
    rows = [("revenue", 1.0, 1.0, 0.0), ("customers", 1.0, 1.0, -5.1), ("low_stock_positions", 3.0, None, None), ("payment_success_rate", 0.9, None, None),
            ("on_time_delivery_rate", None, None, None), ("refund_rate", 0.11, None, None)]
    catalogue = spark.createDataFrame([(True,), (True,), (True,), (False,)], "is_complete boolean")
    campaigns = spark.createDataFrame([(True, 50.0, 100.0), (True, 60.0, 10.0), (False, 0.0, 900.0)], "is_active boolean, attributed_revenue double, budget double")
    got = {r.area: r.grade for r in dashboard.business_health(spark.createDataFrame(rows, KPIS), catalogue, campaigns).collect()}
    assert got == {"sales": "Strong", "customers": "Attention", "stock": "Watch", "payments": "Watch", "delivery": None, "refunds": "Attention", "catalogue": "Watch", "campaigns": "Strong"}


def test_runs_and_models(spark):
    # (model, day of the run, seconds, status)
    made = [("a", 0, 10.0, "success"), ("a", 1, 2.0, "success"), ("a", 2, 4.0, "error"), ("b", 0, 1.0, "error"), ("b", 2, 1.0, "success"), ("c", 2, 7.0, "error"), ("other", 2, 99.0, "success")]
    results = spark.createDataFrame(
        [(f"{n}{d}", n, f"run{d}", n, "model", "table", s, 5, T0 + d * D, status) for n, d, s, status in made],
        "model_execution_id string, unique_id string, invocation_id string, name string, resource_type string, materialization string, "
        "execution_time double, rows_affected long, created_at timestamp_ntz, status string",
    )
    models = spark.createDataFrame([(n, "tillroll") for n in "abc"] + [("other", "elsewhere")], "unique_id string, package_name string")
    per_run = runs.model_runs(results, models)
    got = {r.name: (r.runs, r.errors, r.recent_avg_seconds, r.earlier_avg_seconds, r.status_trend) for r in runs.mart_model_performance(per_run, recent=2).collect()}
    assert got == {"a": (3, 1, 3.0, 10.0, "broken"), "b": (2, 1, 1.0, None, "recovered"), "c": (1, 1, 7.0, None, "failing")}
    slow = runs.slowest_models(per_run, since=T0 + D, n=2).collect()
    assert [(r.name, r.runs, r.avg_seconds) for r in slow] == [("c", 1, 7.0), ("a", 2, 3.0)]

    tests = spark.createDataFrame([("run0", "pass"), ("run0", "fail"), ("run0", "warn"), ("run2", "pass")], "invocation_id string, status string")
    invocations = spark.createDataFrame([(f"run{d}", "build", "prod", T0 + d * D) for d in range(4)], "invocation_id string, command string, target_name string, created_at timestamp_ntz")
    health = {r.invocation_id: (r.models_run, r.models_errored, r.tests_run, r.tests_failed, r.total_seconds, r.is_success) for r in runs.mart_run_health(results, tests, invocations).collect()}
    assert health == {"run0": (2, 1, 3, 1, 11.0, False), "run1": (1, 0, 0, 0, 2.0, True), "run2": (4, 2, 1, 0, 111.0, False), "run3": (0, 0, 0, 0, 0.0, True)}


def test_kpis_take_the_last_two_complete_months(spark):
    months = [(dt.date(2024, 1, 1), 100.0, 10, 5, 10.0, 0.5), (dt.date(2024, 3, 1), 150.0, 8, 5, 18.75, 0.4), (dt.date(2024, 4, 1), 1.0, 1, 1, 1.0, 0.1)]
    sales = spark.createDataFrame(months, "month date, revenue double, order_count long, customer_count long, avg_order_value double, gross_margin_pct double")
    checkouts = spark.createDataFrame([("completed",), ("failed",), ("completed",)], "status string")
    payments = spark.createDataFrame([("captured", 900, 90), ("declined", 0, 0)], "status string, captured_cents long, refunded_cents long")
    shipments = spark.createDataFrame([("delivered", False), ("delivered", True), ("in_transit", False)], "status string, is_late boolean")
    positions = spark.createDataFrame([(True,), (False,), (True,)], "needs_reorder boolean")
    rest = (checkouts, payments, shipments, positions, dt.date(2024, 4, 20))
    got = {r.kpi: (r.value, r.prior_value, r.change_pct) for r in dashboard.mart_ecommerce_kpis(sales, *rest).collect()}
    others = {"checkout_conversion_rate": (0.6667, None, None), "payment_success_rate": (0.5, None, None), "refund_rate": (0.1, None, None),
              "on_time_delivery_rate": (0.5, None, None), "low_stock_positions": (2.0, None, None)}
    assert got == {"revenue": (150.0, 100.0, 50.0), "orders": (8.0, 10.0, -20.0), "customers": (5.0, 5.0, 0.0), "average_order_value": (18.75, 10.0, 87.5),
                   "gross_margin_pct": (0.4, None, None), **others}
    one_month = dashboard.mart_ecommerce_kpis(sales.where("month >= DATE '2024-03-01'"), *rest).collect()
    assert {r.kpi for r in one_month} == set(others)


def test_alerts_and_items_that_need_action(spark):
    results = spark.createDataFrame(
        [("t1", "m", "fail", 3, T0, "run0"), ("t1", "m", "pass", 0, T0 + D, "run1"), ("t2", "m", "fail", 4, T0 + D, "run1"), ("t3", "m", "warn", 1, T0, "run0"), ("t4", "elsewhere", "fail", 9, T0, "run0")],
        "test_unique_id string, model_unique_id string, status string, failures long, created_at timestamp_ntz, invocation_id string",
    ).selectExpr("*", "'n' AS test_name", "'unique' AS test_sub_type", "'t' AS table_name", "'c' AS column_name", "'error' AS severity")
    quality = runs.mart_data_quality(results, spark.createDataFrame([("m", "tillroll")], "unique_id string, package_name string"))
    assert {r.test_unique_id: (r.test_kind, r.is_failing, r.is_warning) for r in quality.collect()} == {"t1": ("UNIQUE", False, False), "t2": ("UNIQUE", True, False), "t3": ("UNIQUE", False, True)}

    stock = spark.createDataFrame([("w", "p1", True, 2), ("w", "p2", False, 9)], "warehouse_id string, product_id string, needs_reorder boolean, quantity_on_hand long")
    payouts = spark.createDataFrame([("y1", False, -7), ("y2", True, 0)], "payout_id string, is_reconciled boolean, discrepancy_cents long")
    tickets = spark.createDataFrame([(False, "high"), (False, "low"), (True, "urgent"), (False, None)], "is_resolved boolean, priority string")
    alerts = {r.alert: r.open_count for r in dashboard.alert_summary(quality, stock, payouts, tickets).collect()}
    assert alerts == {"failing_tests": 1, "low_stock": 1, "unreconciled_payouts": 1, "urgent_open_tickets": 1}

    reviews = spark.createDataFrame([("v1", 1, 0, None), ("v2", 2, 1, "p1"), ("v3", 5, 0, "p1")], "review_id string, rating long, response_count long, product_id string")
    listings = spark.createDataFrame([("p1", True), ("p2", False)], "product_id string, is_complete boolean")
    returns = spark.createDataFrame([("r1", 1, 2, "damaged"), ("r2", 2, 2, "size")], "return_id string, resellable_items long, inspected_items long, reason string")
    got = {(r.area, r.item_id, r.detail) for r in dashboard.attention_list(reviews, listings, stock, payouts, returns, quality).collect()}
    assert got == {("unanswered_negative_review", "v1", "rating 1 on ?"), ("catalogue_gap", "p2", "incomplete listing"), ("reorder", "w/p1", "on hand 2"),
                   ("unreconciled_payout", "y1", "off by -7 cents"), ("unsellable_return", "r1", "damaged"), ("failing_test", "t2", "4 failures")}
