"""Facts and marts on small rows built here (all values made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal


from tillroll import checkout, payments, service, web
from tillroll.customers.addresses import int_customer_addresses
from tillroll.sources.jobs import dev_row_cap

T0 = dt.datetime(2024, 5, 6)


def test_payout_reconciliation_matches_brute_force(spark):
    rng = random.Random(1)
    payouts = []
    for i in range(20):
        start = T0 + dt.timedelta(days=7 * i)
        payouts.append((f"p{i}", "paid", start, start + dt.timedelta(days=7), start + dt.timedelta(days=9), rng.randint(0, 5000)))
    payouts.append(("empty", "paid", dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 8), dt.datetime(2030, 1, 9), 0))
    fees = [(f"c{i}", T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 7 * 20)), rng.randint(50, 500)) for i in range(400)]
    fees.append(("edge_start", T0, 100))  # exactly at a period start: inside
    fees.append(("edge_end", T0 + dt.timedelta(days=7 * 20), 100))  # exactly at the last period end: outside
    pdf = spark.createDataFrame(
        payouts, "payout_id string, status string, period_start timestamp_ntz, period_end timestamp_ntz, payout_date timestamp_ntz, amount_cents long"
    )
    fdf = spark.createDataFrame(fees, "capture_id string, captured_at timestamp_ntz, net_amount_cents long")
    got = {r.payout_id: (r.capture_count, r.expected_net_cents, r.is_reconciled)
           for r in payments.fct_payout_reconciliation(pdf, fdf).collect()}
    for pid, _, s, e, _, amount in payouts:
        inside = [n for _, t, n in fees if s <= t < e]
        assert got[pid] == (len(inside), sum(inside), abs(amount - sum(inside)) <= 1), pid
    assert got["empty"][0] == 0


def test_revenue_keeps_one_row_per_checkout_with_retried_payments(spark):
    checkouts = spark.createDataFrame(
        [("k1", "u1", "completed", T0), ("k2", "u2", "failed", None)],
        "checkout_id string, customer_id string, status string, completed_at timestamp_ntz",
    )
    facts = spark.createDataFrame([("k1", 2000, 500), ("k2", 100, 0)], "checkout_id string, subtotal_cents long, shipping_cost_cents long")
    tax = spark.createDataFrame([("k1", 160)], "checkout_id string, tax_cents long")
    pays = spark.createDataFrame(  # a declined try, then a capture with a refund
        [("a1", "k1", 0), ("a2", "k1", 300)], "payment_attempt_id string, checkout_id string, refunded_cents long"
    )
    reds = spark.createDataFrame([("k1", 200)], "checkout_id string, discount_amount_cents long")
    fees = spark.createDataFrame([("c2", 88)], "capture_id string, fee_cents long")
    attempts = spark.createDataFrame([("a1", "k1"), ("a2", "k1")], "payment_attempt_id string, checkout_id string")
    auths = spark.createDataFrame([("au2", "a2")], "authorization_id string, payment_attempt_id string")
    caps = spark.createDataFrame([("c2", "au2")], "capture_id string, authorization_id string")
    rows = payments.fct_revenue(checkouts, facts, tax, pays, reds, fees, attempts, auths, caps).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.gross_revenue_cents, r.net_revenue_cents, r.tax_cents) == (2000 + 500 - 200 - 300, 2000 + 500 - 200 - 300 - 88, 160)


def test_transaction_fee_rounds_half_away_from_zero(spark):
    caps = spark.createDataFrame([("c1", 2550, T0), ("c2", 50, T0), ("c3", None, T0)], "capture_id string, captured_amount_cents long, captured_at timestamp_ntz")
    cfg = spark.createDataFrame([("platform", Decimal("0.029000"), 30, T0)], "provider string, percentage_fee decimal(9,6), fixed_fee_cents long, effective_from timestamp_ntz")
    got = {r.capture_id: (r.fee_cents, r.net_amount_cents) for r in payments.fct_transaction_fee(caps, cfg).collect()}
    assert got == {"c1": (104, 2446), "c2": (31, 19), "c3": (None, None)}


def test_gift_card_ledger_balances(spark):
    cards = spark.createDataFrame([("g1", "u1", "active", 5000, 2500, T0, T0)],
                                  "gift_card_id string, purchased_by_customer_id string, status string, initial_balance_cents long, current_balance_cents long, issued_at timestamp_ntz, expires_at timestamp_ntz")
    tx = spark.createDataFrame(
        [("g1", "issue", 5000), ("g1", "redeem", -1500), ("g1", "redeem", -1000), ("g1", "refund_credit", 300), ("g1", "expire", -200)],
        "gift_card_id string, transaction_type string, amount_cents long",
    )
    r = service.fct_gift_card(cards, tx).collect()[0]
    assert (r.issued_cents, r.redeemed_cents, r.credited_cents, r.expired_cents, r.redemption_count) == (5000, 2500, 300, 200, 2)
    assert r.ledger_balance_cents == r.issued_cents - r.redeemed_cents + r.credited_cents - r.expired_cents


def test_order_status_breaks_ties_on_row_id_and_drops_orphans(spark):
    hist = spark.createDataFrame(
        [("s1", "o1", "placed", T0), ("s3", "o1", "processing", T0 + dt.timedelta(hours=1)),
         ("s2", "o1", "cancelled", T0 + dt.timedelta(hours=1)), ("s9", "ghost", "placed", T0)],
        "order_status_id string, order_id string, status string, occurred_at timestamp_ntz",
    )
    orders = spark.createDataFrame([("o1",), ("o1",)], "order_id string")
    rows = service.fct_order_status(hist, orders).collect()
    assert [(r.order_id, r.current_status, r.status_change_count, r.is_cancelled) for r in rows] == [("o1", "processing", 3, True)]


def test_cart_counts_only_active_lines(spark):
    items = spark.createDataFrame(
        [("i1", "c1", "P1", 2, 300, Decimal("3.00"), T0, None, False),
         ("i2", "c1", "P1", 1, 300, Decimal("3.00"), T0, T0, False),  # removed
         ("i3", "c1", "GONE", 0, 500, Decimal("5.00"), T0, None, True)],  # saved, zero quantity, unknown product
        "cart_item_id string, cart_id string, product_id string, quantity long, unit_price_cents long, unit_price decimal(18,2), "
        "added_at timestamp_ntz, removed_at timestamp_ntz, is_saved_for_later boolean",
    )
    day = dt.timedelta(days=1)
    products = spark.createDataFrame(
        [("P1", "Old", "merch", Decimal("2.00"), T0 - 2 * day, T0 - day), ("P1", "Then", "merch", Decimal("3.00"), T0 - day, T0 + day),
         ("P1", "New", "merch", Decimal("3.50"), T0 + day, None)],
        "product_id string, product_name string, product_type string, product_price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    lines = checkout.fct_cart_item(items, products)
    by_id = {r.cart_item_id: r for r in lines.collect()}
    assert len(by_id) == lines.count() == 3
    assert (by_id["i1"].product_name, by_id["i1"].price_when_added) == ("Then", Decimal("3.00")) and by_id["i3"].product_name is None
    assert by_id["i1"].price_drift == Decimal("0.50") and not by_id["i3"].is_in_catalogue
    carts = spark.createDataFrame([("c1", "u1", "s1", "abandoned", T0, T0), ("c2", None, None, "active", T0, T0)],
                                  "cart_id string, customer_id string, session_id string, status string, created_at timestamp_ntz, updated_at timestamp_ntz")
    got = {r.cart_id: (r.line_count, r.active_quantity, r.cart_subtotal_cents, r.saved_line_count, r.is_abandoned)
           for r in checkout.fct_cart(carts, lines).collect()}
    assert got == {"c1": (3, 2, 600, 1, True), "c2": (0, 0, 0, 0, False)}


def test_session_funnel_keeps_one_row_per_session(spark):
    sessions = spark.createDataFrame(
        [("s1", "u1", "d1", "direct", T0, True, False, True), ("s2", None, None, "email", T0, False, False, False)],
        "session_id string, customer_id string, device_id string, referrer_source string, started_at timestamp_ntz, "
        "has_product_view boolean, has_search boolean, has_add_to_cart boolean",
    )
    devices = spark.createDataFrame([("d1", "ios")], "device_id string, device_type string")
    carts = spark.createDataFrame([("c1", "s1"), ("c2", "s1")], "cart_id string, session_id string")
    checkouts = spark.createDataFrame([("k1", "c1"), ("k2", "c2")], "checkout_id string, cart_id string")
    pays = spark.createDataFrame([("k1", 0), ("k1", 900), ("k2", 0)], "checkout_id string, captured_cents long")
    got = {r.session_id: (r.device_type, r.has_cart, r.has_checkout, r.has_paid)
           for r in web.mart_session_funnel(sessions, devices, carts, checkouts, pays).collect()}
    assert got == {"s1": ("ios", True, True, True), "s2": ("unknown", False, False, False)}


def test_address_dedup_keeps_lowest_id(spark):
    rows = [("a2", "u1", "shipping", "1 Main", "X"), ("a1", "u1", "shipping", "1 Main", "Y"), ("a3", "u1", "billing", "1 Main", "Z")]
    df = spark.createDataFrame(rows, "address_id string, customer_id string, address_type string, address_line1 string, city string")
    got = sorted((r.address_id, r.city) for r in int_customer_addresses(df).collect())
    assert got == [("a1", "Y"), ("a3", "Z")]


def test_dev_row_cap_caps_only_outside_production(spark, sf001):
    whole = dev_row_cap(spark, sf001, target="prod")
    capped = dev_row_cap(spark, sf001, target="dev")
    n = whole.count()
    assert capped.count() == min(1000, n)
    assert capped.exceptAll(whole).count() == 0
