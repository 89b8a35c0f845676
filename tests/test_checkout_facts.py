"""Checkouts with their steps, taxes, coupons and payments, and the marts above them."""

import datetime as dt
from decimal import Decimal

from tillroll import checkout, payments
from tillroll.functions import surrogate_key
from tillroll.serving import dashboard

T0 = dt.datetime(2024, 3, 1, 8)
S = dt.timedelta(seconds=1)
ITEMS = "checkout_id string, quantity long, unit_price_cents long"


def test_checkout_steps_and_failures(spark):
    checkouts = spark.createDataFrame([("k1", "completed", 500, T0, T0 + 90 * S), ("k2", "failed", None, T0, None)],
                                      "checkout_id string, status string, shipping_cost_cents long, started_at timestamp_ntz, completed_at timestamp_ntz").selectExpr(
        "*", "'c' AS cart_id", "'u' AS customer_id", "'post' AS shipping_method", "'n' AS shipping_region"
    )
    items = spark.createDataFrame([("k1", 2, 100), ("k1", 1, 50)], ITEMS)
    events = spark.createDataFrame([("k1", "address_entered", T0 + 20 * S), ("k1", "address_entered", T0 + 5 * S), ("k1", "opened", T0)],
                                   "checkout_id string, event_type string, occurred_at timestamp_ntz")
    failures = spark.createDataFrame([("k2", "card"), ("k2", "stock")], "checkout_id string, failure_reason string")
    got = {r.checkout_id: (r.subtotal_cents, r.total_cents, r.item_quantity, r.address_entered_at, r.shipping_selected_at, r.failure_count, r.last_failure_reason, r.seconds_to_complete)
           for r in checkout.fct_checkout(checkouts, items, events, failures).collect()}
    assert got == {"k1": (250, 750, 3, T0 + 5 * S, None, 0, None, 90), "k2": (0, 0, 0, None, None, 2, "stock", None)}


def test_tax_of_a_region_with_two_rates(spark):
    checkouts = spark.createDataFrame([("k1", "n"), ("k2", "s"), ("k3", "?"), ("k4", None)], "checkout_id string, shipping_region string")
    rates = spark.createDataFrame([("n", Decimal("0.05")), ("n", Decimal("0.07")), ("s", Decimal("0.10")), (None, Decimal("0.50"))], "region string, tax_rate decimal(9,6)")
    items = spark.createDataFrame([("k1", 1, 150), ("k2", 1, 25), ("k3", 1, 100), ("k4", 1, 100)], ITEMS)
    got = [(r.checkout_id, r.taxable_subtotal_cents, float(r.tax_rate), r.tax_cents) for r in checkout.fct_checkout_tax(checkouts, rates, items).collect()]
    assert sorted(got) == [("k1", 150, 0.07, 11), ("k2", 25, 0.1, 3), ("k3", 100, 0.0, 0), ("k4", 100, 0.0, 0)]


def test_redemptions_per_promotion(spark):
    redemptions = spark.createDataFrame([("r1", "c1", "k1", "u1", 100), ("r2", "c1", "k2", "u1", 50), ("r3", "gone", "k3", None, 10)],
                                        "redemption_id string, coupon_id string, checkout_id string, customer_id string, discount_amount_cents long").selectExpr(
        "*", "CAST(discount_amount_cents / 100 AS DECIMAL(18,2)) AS discount_amount", "TIMESTAMP_NTZ '2024-03-01' AS redeemed_at"
    )
    coupons = spark.createDataFrame([("c1", "p1", "SPRING")], "coupon_id string, promotion_id string, code string")
    promotions = spark.createDataFrame([("p1", "Spring", "percent")], "promotion_id string, promotion_name string, promotion_type string")
    facts = checkout.fct_coupon_redemption(redemptions, coupons, promotions)
    assert {r.redemption_id: (r.code, r.promotion_name) for r in facts.collect()} == {"r1": ("SPRING", "Spring"), "r2": ("SPRING", "Spring"), "r3": (None, None)}
    revenue = spark.createDataFrame([("k1", 900)], "checkout_id string, gross_revenue_cents long")
    got = {r.coupon_id: (r.code, r.redemptions, r.customers, r.discount_given, r.gross_revenue) for r in dashboard.mart_promotions(facts, revenue).collect()}
    assert got == {"c1": ("SPRING", 2, 1, Decimal("1.50"), Decimal("9.00")), "gone": (None, 1, 0, Decimal("0.10"), Decimal("0.00"))}


def test_ledger_signs_and_open_refunds(spark):
    auths = spark.createDataFrame([("u1", "a1", 1000, T0)], "authorization_id string, payment_attempt_id string, amount_cents long, authorized_at timestamp_ntz")
    captures = spark.createDataFrame([("c1", "u1", 900, T0 + S), ("c2", "gone", 5, T0)], "capture_id string, authorization_id string, amount_cents long, captured_at timestamp_ntz")
    refunds = spark.createDataFrame([("r1", "c1", "completed", 300, T0 + 2 * S, None), ("r2", "c1", "requested", 600, T0, None)],
                                    "refund_id string, capture_id string, status string, amount_cents long, requested_at timestamp_ntz, refunded_at timestamp_ntz")
    attempts = spark.createDataFrame([("a1", "k1")], "payment_attempt_id string, checkout_id string")
    ledger = payments.fct_payment_transaction(auths, captures, refunds, attempts)
    got = {r.source_id: (r.transaction_type, r.checkout_id, r.signed_amount_cents, r.transacted_at) for r in ledger.collect()}
    assert got == {"u1": ("authorization", "k1", 1000, T0), "c1": ("capture", "k1", 900, T0 + S), "c2": ("capture", None, 5, T0), "r1": ("refund", "k1", -300, T0 + 2 * S)}
    assert ledger.where(ledger.transaction_id != surrogate_key("transaction_type", "source_id")).isEmpty()


def test_profitability_per_month(spark):
    cents = ["item_subtotal_cents", "discount_cents", "refunded_cents", "tax_cents", "fee_cents", "gross_revenue_cents", "net_revenue_cents"]
    rows = [(T0, 1000, 100, 0, 80, 30, 900, 870), (T0 + S, 500, 0, 500, 40, 15, 0, -15), (dt.datetime(2024, 4, 1), 100, 100, 0, 0, 0, 0, 0)]
    revenue = spark.createDataFrame(rows, "completed_at timestamp_ntz, " + ", ".join(f"{c} long" for c in cents))
    got = {r.month: (r.checkouts, r.item_subtotal, r.refunds, r.gross_revenue, r.net_revenue, r.net_margin_pct) for r in payments.mart_revenue_profitability(revenue).collect()}
    assert got == {dt.date(2024, 3, 1): (2, 15, 5, 9, Decimal("8.55"), 0.95), dt.date(2024, 4, 1): (1, 1, 0, 0, 0, None)}


def test_payouts_in_dollars(spark):
    rows = [("p1", 1050, 1000, 50, False), ("p2", 0, 1, -1, True)]
    table = spark.createDataFrame(rows, "payout_id string, payout_cents long, expected_net_cents long, discrepancy_cents long, is_reconciled boolean").selectExpr(
        "*", "'paid' AS status", "DATE '2024-03-01' AS period_start", "DATE '2024-03-08' AS period_end", "DATE '2024-03-09' AS payout_date", "1L AS capture_count"
    )
    got = {r.payout_id: (r.payout_amount, r.expected_net_amount, r.discrepancy_amount, r.is_reconciled) for r in payments.mart_reconciliation(table).collect()}
    assert got == {"p1": (Decimal("10.50"), 10, Decimal("0.50"), False), "p2": (0, Decimal("0.01"), Decimal("-0.01"), True)}
