"""The customer view, acquisition, campaigns, the session funnel and retention on rows with known answers."""

import datetime as dt
from decimal import Decimal

from tillroll import marketing, serving, web
from tillroll.customers.c360 import mart_customer_360
from tillroll.operators.incremental import sync_columns

T0 = dt.datetime(2024, 3, 1, 8)
D = dt.timedelta(days=1)


def customers(spark):
    return spark.createDataFrame(
        [("u1", 3, Decimal("10.00"), Decimal("11.00"), T0), ("u2", 0, None, None, None)],
        "customer_id string, count_lifetime_orders long, lifetime_spend_pretax decimal(18,2), lifetime_spend decimal(18,2), last_ordered_at timestamp_ntz",
    ).selectExpr("*", "'n' AS customer_name", "'new' AS customer_type", "last_ordered_at AS first_ordered_at")


def test_customer_with_several_accounts_stays_one_row(spark):
    accounts = spark.createDataFrame([("u1", "a3", "open", True), ("u1", "a2", "closed", True), ("u1", "a1", "open", False)], "customer_id string, account_id string, account_status string, is_current boolean").selectExpr(
        "*", "'web' AS account_type"
    )
    acquired = spark.createDataFrame([("u1", "ads", T0), ("u1", "friend", T0 - D)], "customer_id string, acquisition_channel string, acquired_at timestamp_ntz")
    tickets = spark.createDataFrame([("u1", True), ("u1", False), (None, False)], "customer_id string, is_resolved boolean")
    reviews = spark.createDataFrame([("u1", 5), ("u1", 4), ("u1", None)], "customer_id string, rating long")
    view = mart_customer_360(customers(spark), accounts, acquired, tickets, reviews, as_of=dt.date(2024, 3, 11))
    got = {r.customer_id: (r.account_id, r.account_status, r.current_accounts, r.acquisition_channel, r.support_tickets, r.open_tickets,
                           r.reviews, r.avg_rating_given, r.average_order_value, r.days_since_last_order) for r in view.collect()}
    assert got == {"u1": ("a2", "closed", 2, "friend", 2, 1, 3, 4.5, 3.33, 10), "u2": (None, None, 0, "unknown", 0, 0, 0, None, None, None)}
    assert view.count() == 2


def test_acquisition_per_channel_and_month(spark):
    acquired = spark.createDataFrame([("u1", "ads", T0), ("u2", "ads", T0 + D), ("u9", "friend", T0)], "customer_id string, acquisition_channel string, acquired_at timestamp_ntz")
    got = {r.acquisition_channel: tuple(r)[1:] for r in marketing.mart_customer_acquisition(acquired, customers(spark)).collect()}
    assert got == {"ads": (dt.date(2024, 3, 1), 2, 1, 11, 5.5), "friend": (dt.date(2024, 3, 1), 1, 0, 0, 0.0)}


def test_campaigns_without_touches_or_budget(spark):
    events = spark.createDataFrame([("c1", "click"), ("c1", "clicked"), ("c1", "sent"), ("c9", "click")], "campaign_id string, event_type string")
    attributed = spark.createDataFrame([("k1", "u1", "c1", Decimal("30.00")), ("k2", "u1", "c1", Decimal("20.00")), ("k3", "u2", "c2", Decimal("5.00"))],
                                       "checkout_id string, customer_id string, campaign_id string, gross_revenue decimal(18,2)")
    campaigns = spark.createDataFrame([("c1", Decimal("25.00")), ("c2", Decimal("0.00")), ("c3", None)], "campaign_id string, budget decimal(18,2)").selectExpr(
        "*", "'n' AS campaign_name", "'mail' AS campaign_type", "true AS is_active"
    )
    got = {r.campaign_id: (r.touches, r.clicks, r.attributed_checkouts, r.attributed_customers, r.attributed_revenue, r.roas)
           for r in marketing.mart_campaign_performance(events, attributed, campaigns).collect()}
    assert got == {"c1": (3, 2, 2, 1, 50, 2.0), "c2": (0, 0, 1, 1, 5, None), "c3": (0, 0, 0, 0, 0, None)}


def test_funnel_rates(spark):
    flags = ["has_product_view", "has_add_to_cart", "has_cart", "has_checkout", "has_paid"]
    rows = [("phone", True, True, True, True, True), ("phone", True, True, False, False, False), ("phone", False, False, True, False, False), ("desk", False, False, False, False, False)]
    funnel = spark.createDataFrame(rows, "device_type string, " + ", ".join(f"{c} boolean" for c in flags))
    (whole,) = web.funnel_conversion(funnel).collect()
    assert tuple(whole) == (4, 2, 3, 1, 1, 0.5, 0.75, 0.25, 0.25)
    by_device = {r.device_type: tuple(r)[1:6] for r in web.funnel_conversion(funnel, ["device_type"]).collect()}
    assert by_device == {"phone": (3, 2, 3, 1, 1), "desk": (1, 0, 0, 0, 0)}


def test_retention_matrix_leaves_missing_months_empty(spark):
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    cohorts = spark.createDataFrame([(march, 4, 0, 1.0), (march, 4, 2, 0.5), (april, 2, 0, 1.0)], "cohort_month date, cohort_size long, month_index int, retention_rate double")
    matrix = serving.retention_matrix(cohorts)
    assert matrix.columns == ["cohort_month", "cohort_size", "0", "2"]
    assert [tuple(r) for r in matrix.collect()] == [(march, 4, 1.0, 0.5), (april, 2, 1.0, None)]


def test_target_follows_the_columns_of_a_batch(spark):
    target = spark.createDataFrame([("a", 1, "gone")], "id string, n long, old string")
    synced = sync_columns(target, spark.createDataFrame([], "fresh double, n long, id string"))
    assert synced.dtypes == [("fresh", "double"), ("n", "bigint"), ("id", "string")] and [tuple(r) for r in synced.collect()] == [(None, 1, "a")]
