"""Scheduled builds are safe to rerun: tables are replaced, histories gain nothing, the fact is stable."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from tillroll.plans import builds
from tillroll.plans.graph import ModelGraph

from pyspark.sql import functions as F

RUN_AT = dt.datetime(2026, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_sales_rerun_replaces_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="build-")
    first = {k: _rows(v) for k, v in builds.store_sales_build(spark, sf0001, out, RUN_AT).items() if k != "test_results"}
    second = {k: _rows(v) for k, v in builds.store_sales_build(spark, sf0001, out, RUN_AT).items() if k != "test_results"}
    assert first == second
    assert len(first["orders"]) == len({r[0] for r in first["orders"]})


def test_history_rerun_adds_no_version(spark, sf0001):
    out = tempfile.mkdtemp(prefix="build-")
    a = builds.account_history_build(spark, sf0001, out, RUN_AT)
    n_acc, n_prod, dim = a["account_history"].count(), a["product_history"].count(), _rows(a["dim_customer"])
    b = builds.account_history_build(spark, sf0001, out, RUN_AT)
    assert (b["account_history"].count(), b["product_history"].count()) == (n_acc, n_prod)
    assert _rows(b["dim_customer"]) == dim
    open_versions = b["account_history"].filter("valid_to is null").groupBy("account_id").count()
    assert open_versions.filter("count != 1").count() == 0


def test_web_build_rerun_without_new_events_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="build-")
    a = builds.web_analytics_build(spark, sf0001, out)
    before = sorted(glob.glob(f"{out}/fct_web_event/**/*.parquet", recursive=True))
    fact, sessions = _rows(a["fct_web_event"].select(*sorted(a["fct_web_event"].columns))), _rows(a["fct_session"])
    b = builds.web_analytics_build(spark, sf0001, out)
    assert _rows(b["fct_web_event"].select(*sorted(b["fct_web_event"].columns))) == fact
    assert _rows(b["fct_session"]) == sessions
    assert sorted(glob.glob(f"{out}/fct_web_event/**/*.parquet", recursive=True)) == before


def test_command_line_runner_writes_the_models(spark, sf0001, capsys):
    from tillroll.plans.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-")
    main(["store_sales", "--input", sf0001, "--output", out])
    assert {"order_items", "orders", "customers", "mart_sales_performance"} <= set(os.listdir(out))
    assert "gross_margin_pct" in capsys.readouterr().out


def test_changed_product_gets_a_version_from_the_run_on(spark, sf0001, tmp_path):
    base, out = str(tmp_path / "raw"), str(tmp_path / "out")
    os.mkdir(base)
    for name in ("raw_customers", "raw_customer_accounts"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{base}/{name}.parquet")
    products = spark.read.parquet(f"{sf0001}/raw_products.parquet")
    products.write.parquet(f"{base}/raw_products.parquet")
    builds.account_history_build(spark, base, out, RUN_AT)
    sku = products.where("price IS NOT NULL").agg(F.min("sku")).first()[0]
    price = F.when(F.col("sku") == sku, F.col("price") + 1).otherwise(F.col("price"))
    products.withColumn("price", price).write.mode("overwrite").parquet(f"{base}/raw_products.parquet")
    later = RUN_AT + dt.timedelta(days=1)
    for run_at in (later, later + dt.timedelta(days=1)):
        history = builds.account_history_build(spark, base, out, run_at)["product_history"]
    assert history.count() == products.count() + 1
    key = next(c for c in ("product_id", "sku") if c in history.columns)
    got = sorted((r.valid_from, r.valid_to) for r in history.where(F.col(key) == sku).collect() if r.valid_to)
    assert got == [(RUN_AT, later)]


def test_a_tested_model_is_built_once_for_all_its_assertions(spark, sf0001):
    columns = {
        "order_items": ["order_item_id", "order_id"], "orders": ["order_id", "order_items_subtotal", "order_total"],
        "customers": ["customer_id", "lifetime_spend"], "fct_web_event": ["session_id", "product_id", "event_type"],
    }
    built = builds.built_models(ModelGraph(spark, sf0001))
    expected = {name: _rows(built[name].select(*wanted)) for name, wanted in columns.items()}
    with builds.tested_models(ModelGraph(spark, sf0001)) as models:
        kept = [models[name] for name in columns]
        assert all(model.storageLevel.useMemory for model in kept)
        assert {name: _rows(models[name].select(*wanted)) for name, wanted in columns.items()} == expected
    assert not any(model.storageLevel.useMemory for model in kept)
