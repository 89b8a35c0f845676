"""Marts have the grain they promise; rows are made up so that every measure has a known value."""

import datetime as dt
from decimal import Decimal

from tillroll import marketing, operations, payments, serving
from tillroll.operators.versions import with_version_at

T0 = dt.datetime(2024, 3, 1, 8)
H = dt.timedelta(hours=1)


def test_versions_at_a_time(spark):
    """Bounds are half open, and times before the first version take that one."""
    versions = spark.createDataFrame([("p", "a", T0, T0 + H), ("p", "b", T0 + H, T0 + 2 * H), ("p", "c", T0 + 2 * H, None), ("q", "x", T0, T0 + H)],
                                     "k string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    times = {-5: "a", 0: "a", 1: "b", 2: "c", 99: "c"}
    rows = [("p", T0 + h * H, h) for h in times] + [("q", T0 + H, 200), ("r", T0, 300), (None, T0, 400)]
    got = with_version_at(spark.createDataFrame(rows, "k string, at timestamp_ntz, n int"), versions, "k", "at", ["name"]).collect()
    assert {r.n: r.name_then for r in got} == {**times, 200: None, 300: None, 400: None} and len(got) == len(rows)


def test_payments_are_summed_per_checkout(spark):
    """Two captures of one authorization, a refund that is still open, two disputes, and an attempt without any child."""
    attempts = spark.createDataFrame([("a1", "k1", "m", "declined", "x", T0, 900), ("a2", "k1", "m", "captured", None, T0 + H, 900), ("a3", "k2", "m", "error", None, T0, 50)],
                                     "payment_attempt_id string, checkout_id string, payment_method_id string, status string, decline_reason string, attempted_at timestamp_ntz, amount_cents long")
    auth = spark.createDataFrame([("u1", "a2", 1000)], "authorization_id string, payment_attempt_id string, amount_cents long")
    caps = spark.createDataFrame([("c1", "u1", 600), ("c2", "u1", 300)], "capture_id string, authorization_id string, amount_cents long")
    refunds = spark.createDataFrame([("r1", "c1", "completed", 100), ("r2", "c2", "requested", 300)], "refund_id string, capture_id string, status string, amount_cents long")
    disputes = spark.createDataFrame([("d1", "a2", "won", 70), ("d2", "a2", "chargeback", 30)], "dispute_id string, payment_attempt_id string, status string, amount_cents long")
    details = payments.payment_attempt_details(attempts, auth, caps, refunds, disputes)
    got = {r.checkout_id: r for r in payments.fct_payment(details).collect()}
    k1, k2 = got["k1"], got["k2"]
    assert (k1.attempts, k1.authorized_cents, k1.captured_cents, k1.refunded_cents, k1.disputed_cents, k1.net_cents) == (2, 1000, 900, 100, 100, 800)
    assert (k2.attempts, k2.authorized_cents, k2.captured_cents, k2.disputed_cents, k2.is_chargeback) == (1, 0, 0, 0, False) and len(got) == 2
    methods = spark.createDataFrame([("m", "card", "v")], "payment_method_id string, method_type string, card_brand string")
    (month,) = payments.mart_payments(details, methods).collect()
    assert (month.attempts, month.disputed_amount, month.captured_amount) == (3, Decimal("1.00"), Decimal("9.00"))


def test_fulfilment_per_warehouse_and_day(spark):
    day = T0.date()
    rows = [("w1", "W", day, 10, 20, 4, True, False, 2), ("w1", "W", day, 20, None, None, False, True, 1), ("w1", "W", day + dt.timedelta(1), 5, 5, 1, True, False, 7)]
    details = spark.createDataFrame(rows, "warehouse_id string, warehouse_name string, created_date date, picking_minutes long, packing_minutes long, hours_to_ship long, is_shipped boolean, is_cancelled boolean, item_quantity long")
    got = {r.day: r for r in operations.mart_fulfillment_performance(details).collect()}
    first = got[day]
    assert (first.orders, first.units, first.shipped_orders, first.cancelled_orders, first.avg_picking_minutes, first.avg_packing_minutes) == (2, 3, 1, 1, 15.0, 20.0)
    assert len(got) == 2
    (recent,) = operations.warehouse_throughput(details, since=day + dt.timedelta(1)).collect()
    assert recent.orders == 1


def test_shipping_per_carrier_and_month(spark):
    rows = [("c", "C", T0, True, False, 10, 1), ("c", "C", T0 + H, True, True, 30, 2), ("c", "C", T0, False, False, None, 0), ("c", "C", T0 + 1000 * H, True, False, 5, 1)]
    details = spark.createDataFrame(rows, "carrier_id string, carrier_name string, shipped_at timestamp_ntz, is_delivered boolean, is_late boolean, hours_to_deliver long, delivery_attempts long")
    got = {r.month: r for r in operations.mart_shipping_delivery(details).collect()}
    march = got[dt.date(2024, 3, 1)]
    assert (march.shipments, march.delivered, march.late, march.delivery_attempts, march.avg_hours_to_deliver, march.on_time_rate) == (3, 2, 1, 3, 20.0, 0.5)
    assert len(got) == 2
    (tiles,) = serving.shipping_headline(details).collect()
    assert (tiles.shipments, tiles.delivered_rate, tiles.on_time_rate, tiles.avg_hours_to_deliver) == (4, 0.75, 0.6667, 15.0)


def test_reconciliation_tiles(spark):
    schema = "payout_cents long, discrepancy_cents long, is_reconciled boolean"
    (tiles,) = serving.reconciliation_headline(spark.createDataFrame([(1000, 1, True), (500, -200, False), (700, 50, False)], schema)).collect()
    assert tuple(tiles) == (3, 0.3333, Decimal("22.00"), Decimal("2.50"))
    (none,) = serving.reconciliation_headline(spark.createDataFrame([], schema)).collect()
    assert tuple(none) == (0, None, Decimal("0.00"), Decimal("0.00"))


def test_attribution_by_campaign_and_summary(spark):
    rows = [("e", "c1", 0, Decimal("5")), ("e", "c2", 9, Decimal("7")), ("s", "c1", 168, None)]
    attributed = spark.createDataFrame(rows, "channel string, campaign_id string, hours_between_touch_and_checkout long, gross_revenue decimal(18,2)")
    got = {(r.channel, r.campaign_id): (r.attributed_checkouts, r.attributed_revenue) for r in marketing.mart_attribution(attributed).collect()}
    assert got == {("e", "c1"): (1, 5), ("e", "c2"): (1, 7), ("s", "c1"): (1, None)}
    found = {(r.kind, r.label): (r.bin, r.checkouts, r.revenue) for r in marketing.attribution_summary(attributed).collect()}
    assert found == {("channel", "e"): (None, 2, 12), ("channel", "s"): (None, 1, None), ("hours", "0-8h"): (0, 1, 5), ("hours", "8-16h"): (1, 1, 7), ("hours", "159-168h"): (19, 1, None)}
