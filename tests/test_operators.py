"""Operators checked against brute-force versions on small rows built here (all made up)."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.asof import asof_within
from tillroll.operators.history import (
    new_versions_by_check,
    new_versions_by_timestamp,
    with_validity,
)
from tillroll.operators.incremental import incremental_merge
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_many
from tillroll.operators.ranking import sequence_within

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def test_asof_boundaries_and_ties(spark):
    week = dt.timedelta(days=7)
    checkouts = spark.createDataFrame(
        [
            ("c1", "u1", T0),  # click exactly at the start
            ("c2", "u2", T0),  # click exactly 7 days before
            ("c3", "u3", T0),  # click 1 microsecond outside the window
            ("c4", "u4", T0),  # two clicks at the same latest time
            ("c5", None, T0),  # guest checkout matches nothing
            ("c6", "u6", T0),  # only a click after the start
            ("c7", "u7", T0),  # latest click lies in the previous week bucket
        ],
        "checkout_id string, customer_id string, started_at timestamp_ntz",
    )
    clicks = spark.createDataFrame(
        [
            ("m1", "u1", T0),
            ("m0", "u1", T0 - dt.timedelta(hours=1)),
            ("m2", "u2", T0 - week),
            ("m3", "u3", T0 - week - dt.timedelta(microseconds=1)),
            ("m5", "u4", T0 - dt.timedelta(days=2)),
            ("m4", "u4", T0 - dt.timedelta(days=2)),
            ("m6", "u6", T0 + dt.timedelta(seconds=1)),
            ("m7", "u7", T0 - dt.timedelta(days=6, hours=23)),
            ("m8", "", T0),
        ],
        "marketing_event_id string, customer_id string, touch_at timestamp_ntz",
    )
    got = asof_within(
        checkouts, clicks, "customer_id", "started_at", "touch_at", week, "marketing_event_id", []
    ).select("checkout_id", "marketing_event_id").collect()
    assert sorted(map(tuple, got)) == [("c1", "m1"), ("c2", "m2"), ("c4", "m4"), ("c7", "m7")]


def test_asof_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    week = dt.timedelta(days=7)
    left = [(f"l{i}", f"k{rng.randint(0, 3)}", T0 + dt.timedelta(hours=rng.randint(0, 24 * 40))) for i in range(300)]
    right = [(f"r{i:04d}", f"k{rng.randint(0, 3)}", T0 + dt.timedelta(hours=rng.randint(0, 24 * 40))) for i in range(400)]
    expected = {}
    for lid, k, t in left:
        cands = [(rt, rid) for rid, rk, rt in right if rk == k and t - week <= rt <= t]
        if cands:
            best_t = max(c[0] for c in cands)
            expected[lid] = min(rid for rt, rid in cands if rt == best_t)
    ldf = spark.createDataFrame(left, "id string, k string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp_ntz")
    got = asof_within(ldf, rdf, "k", "t", "rt", week, "rid", []).select("id", "rid").collect()
    assert dict(map(tuple, got)) == expected


def _disc_quantile(values, p):
    vals = sorted(v for v in values if v is not None)
    rank = math.ceil(Decimal(str(p)) * len(vals))
    return vals[max(rank, 1) - 1]


def test_exact_quantiles_with_hot_value_and_nulls(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 5000) for _ in range(3000)] + [42] * 1500 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v long")
    shares = [0.1, 0.5, 0.75, 0.99, 1.0]
    row = exact_quantiles(df, "v", shares, buckets=16).first()
    assert [row[f"q{i}"] for i in range(len(shares))] == [_disc_quantile(values, p) for p in shares]


def test_exact_quantiles_of_decimals(spark):
    values = [Decimal("1.10"), Decimal("2.20"), Decimal("2.20"), Decimal("9.99"), None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(28,2)")
    row = exact_quantiles(df, "v", [0.5, 0.75]).first()
    assert (row["q0"], row["q1"]) == (Decimal("2.20"), Decimal("2.20"))


def test_approx_quantiles_rank_within_one_percent(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 100000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    q = approx_quantiles(df, "v", [0.75]).first()["q0"]
    s = sorted(values)
    lo = sum(1 for v in s if v < q)
    hi = sum(1 for v in s if v <= q)
    target = math.ceil(0.75 * len(s))
    assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def test_sequence_within_equals_row_number(spark):
    rng = random.Random(11)
    rows = [
        (f"o{i:05d}", rng.choice(["hot", "hot", "hot", "a", "b", None]), dt.date(2024, 1, rng.randint(1, 28)))
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, day date")
    got = sequence_within(df, ["customer_id"], "day", ["order_id"], out="n")
    w = Window.partitionBy("customer_id").orderBy("day", "order_id")
    want = df.withColumn("n", F.row_number().over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_timestamp_history_is_idempotent_and_keeps_vanished_keys(spark):
    schema = "account_id string, email string, updated_at timestamp_ntz"
    b1 = spark.createDataFrame(
        [("a", "x", T0), ("a", "x", T0), ("b", "y", T0), ("c", None, None)], schema
    )
    v1 = new_versions_by_timestamp(None, b1, ["account_id"], "updated_at")
    assert v1.count() == 2
    again = new_versions_by_timestamp(v1, b1, ["account_id"], "updated_at")
    assert again.count() == 0
    b2 = spark.createDataFrame([("a", "z", T0 + dt.timedelta(days=1)), ("a", "old", T0 - dt.timedelta(days=1))], schema)
    v2 = v1.unionByName(new_versions_by_timestamp(v1, b2, ["account_id"], "updated_at"))
    hist = {(r.account_id, r.email): r.valid_to for r in with_validity(v2, ["account_id"]).collect()}
    assert hist == {("a", "x"): T0 + dt.timedelta(days=1), ("a", "z"): None, ("b", "y"): None}


def test_check_history_detects_changes_to_and_from_null(spark):
    schema = "product_id string, name string, price long"
    run1, run2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    b1 = spark.createDataFrame([("p1", "a", 1), ("p2", None, 2), ("p3", "c", 3), ("p4", "d", None)], schema)
    v1 = new_versions_by_check(None, b1, ["product_id"], None, run1)
    b2 = spark.createDataFrame([("p1", "a", 1), ("p2", "b", 2), ("p4", "d", None), ("p5", "e", 5)], schema)
    new = new_versions_by_check(v1, b2, ["product_id"], None, run2)
    assert sorted(r.product_id for r in new.collect()) == ["p2", "p5"]
    hist = with_validity(v1.unionByName(new), ["product_id"]).collect()
    open_keys = sorted(r.product_id for r in hist if r.valid_to is None)
    assert open_keys == ["p1", "p2", "p3", "p4", "p5"]
    assert new_versions_by_check(v1.unionByName(new), b2, ["product_id"], None, run2).count() == 0


def test_incremental_merge_high_water_mark_and_lookback(spark):
    schema = "event_id string, occurred_at timestamp_ntz, v long"
    target = spark.createDataFrame([("e1", T0, 1), ("e2", T0 + dt.timedelta(hours=1), 1)], schema)
    batch = spark.createDataFrame(
        [
            ("e2", T0 + dt.timedelta(hours=1), 1),  # at the high-water mark: not newer
            ("e3", T0 + dt.timedelta(hours=2), 1),
            ("e3", T0 + dt.timedelta(hours=2), 1),  # replay
            ("e4", T0 - dt.timedelta(days=1), 1),  # late
        ],
        schema,
    )
    out = incremental_merge(target, batch, "event_id", "occurred_at")
    assert sorted(r.event_id for r in out.collect()) == ["e1", "e2", "e3"]
    back = incremental_merge(target, batch, "event_id", "occurred_at", lookback=dt.timedelta(days=3))
    assert sorted(r.event_id for r in back.collect()) == ["e1", "e2", "e3", "e4"]
    empty = incremental_merge(None, batch, "event_id", "occurred_at")
    assert sorted(r.event_id for r in empty.collect()) == ["e2", "e3", "e4"]


def test_exact_quantiles_many_matches_single_column_version(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 40), Decimal(rng.randint(0, 99999)) / 100 if rng.random() > 0.1 else None) for _ in range(3000)]
    rows += [(7, Decimal("12.34"))] * 1000
    df = spark.createDataFrame(rows, "f long, m decimal(28,2)")
    q = exact_quantiles_many(df, {"f": [0.5, 0.75], "m": [0.75, 0.1]}, buckets=32)
    assert q["f"] == [_disc_quantile([r[0] for r in rows], p) for p in (0.5, 0.75)]
    assert q["m"] == [_disc_quantile([r[1] for r in rows], p) for p in (0.75, 0.1)]
    assert isinstance(q["f"][0], int)


def test_asof_with_coarse_and_fine_buckets_agree(spark):
    rng = random.Random(21)
    week = dt.timedelta(days=7)
    left = [(f"l{i}", f"k{rng.randint(0, 2)}", T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30))) for i in range(200)]
    right = [(f"r{i:04d}", f"k{rng.randint(0, 2)}", T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30))) for i in range(600)]
    right += [("r9999", "k0", left[0][2] - week)]  # exactly at the window's far end
    ldf = spark.createDataFrame(left, "id string, k string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp_ntz")
    results = []
    for m in (1, 7, 168, 1000):
        got = asof_within(ldf, rdf, "k", "t", "rt", week, "rid", [], buckets_per_lookback=m).select("id", "rid").collect()
        results.append(dict(map(tuple, got)))
    assert all(r == results[0] for r in results)
    expected = {}
    for lid, k, t in left:
        cands = [(rt, rid) for rid, rk, rt in right if rk == k and t - week <= rt <= t]
        if cands:
            best_t = max(c[0] for c in cands)
            expected[lid] = min(rid for rt, rid in cands if rt == best_t)
    assert results[0] == expected
