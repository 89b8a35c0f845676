"""Outcomes of assertions are kept per run, and the monthly online mart counts each checkout once."""

import datetime as dt
from decimal import Decimal

from tillroll.payments.online import mart_online_sales
from tillroll.quality import CheckResult
from tillroll.quality.history import add_test_results, check_key

FIRST, SECOND = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def test_a_repeated_run_replaces_only_its_own_outcomes(spark, tmp_path):
    rows = lambda n: spark.range(n)
    checks = lambda a, b: [CheckResult("a", "error", rows(a)), CheckResult("b", "warn", rows(b))]
    history = str(tmp_path / "history")
    add_test_results(checks(0, 2), history, FIRST)
    add_test_results(checks(5, 0), history, SECOND)
    got = add_test_results(checks(1, 1), history, SECOND)
    assert {(r.run_at, r.check_name): (r.failures, r.status) for r in got.collect()} == {
        (FIRST, "a"): (0, "pass"), (FIRST, "b"): (2, "warn"), (SECOND, "a"): (1, "fail"), (SECOND, "b"): (1, "warn"),
    }


def test_key_check_counts_every_null_and_repeated_row(spark):
    keys = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), (None,), (None,)], "k string")
    assert check_key(keys, "k").count() == 5
    assert check_key(keys.where("k = 'y'"), "k").count() == 0


def test_online_sales_per_month(spark):
    """k1 was captured twice, k2 never; k3 has no completion time; k4 was not completed."""
    march = dt.datetime(2024, 3, 9)
    checkouts = spark.createDataFrame([("k1", "completed", march), ("k2", "completed", march), ("k3", "completed", None), ("k4", "failed", None)], "checkout_id string, status string, completed_at timestamp_ntz")
    of = spark.createDataFrame([("c1", "k1"), ("c2", "k1"), ("c3", "k3"), ("c4", "k4"), ("c5", "gone")], "capture_id string, checkout_id string")
    fees = spark.createDataFrame([("c1", 1000, 30, 970), ("c2", 500, 30, 470), ("c3", None, None, None), ("c4", 900, 30, 870), ("c5", 900, 30, 870)],
                                 "capture_id string, captured_amount_cents long, fee_cents long, net_amount_cents long")
    attribution = spark.createDataFrame([("k1",), ("k4",)], "checkout_id string")
    got = {r.month: tuple(r)[1:] for r in mart_online_sales(checkouts, of, fees, attribution).collect()}
    assert got == {dt.date(2024, 3, 1): (2, Decimal("15.00"), Decimal("0.60"), Decimal("14.40"), 1), None: (1, 0, 0, 0, 0)}
