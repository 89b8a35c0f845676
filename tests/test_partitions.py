"""Tables stored by partition: loads touch only their days, large days are split, and files are merged safely."""

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.sources import write_clustered
from tillroll.sources.partitions import merge_files, partition_files, read_partitions, unused_writes, was_written, write_partitions
from tillroll.web.loads import append_events, load_events, merge_event_files, read_events

BY = {"partition_by": "day", "cluster_by": "kind"}


def files(root):
    return set(glob.glob(f"{root}/data/**/*.parquet", recursive=True))


@pytest.fixture()
def rows(spark):
    return lambda *x: spark.createDataFrame(x, "day date, kind string, n int")


def day(k):
    return dt.date(2024, 1, k)


def stored(spark, root):
    return Counter((r.day, r.kind, r.n) for r in read_partitions(spark, root, "day").collect())


def test_a_write_replaces_only_the_partitions_it_touches(spark, rows, tmp_path):
    root = str(tmp_path / "t")
    assert read_partitions(spark, root, "day") is None
    write_partitions(rows((day(1), "a", 1), (day(2), "a", 2), (None, "a", 3)), root, **BY)
    before = files(root)
    write_partitions(rows((day(2), "b", 4), (None, "b", 5)), root, **BY)
    assert before < files(root)
    assert stored(spark, root) == Counter([(day(1), "a", 1), (day(2), "b", 4), (None, "b", 5)])
    write_partitions(rows((day(1), "a", 1)), root, replace="none", label="again", **BY)
    assert stored(spark, root)[(day(1), "a", 1)] == 2
    assert was_written(spark, root, "again") and not was_written(spark, root, "aga")
    assert unused_writes(spark, root).isEmpty()
    write_partitions(rows((day(3), "c", 6)), root, replace="all", **BY)
    assert stored(spark, root) == Counter([(day(3), "c", 6)]) and unused_writes(spark, root).count() == 3


def test_a_write_that_breaks_off_changes_nothing(spark, rows, tmp_path):
    root = str(tmp_path / "t")
    write_partitions(rows((day(1), "a", 1)), root, **BY)
    with pytest.raises(Exception, match="(?i)broken"):
        write_partitions(rows((day(1), "b", 2)).withColumn("n", F.raise_error(F.lit("broken")).cast("int")), root, **BY)
    assert stored(spark, root) == Counter([(day(1), "a", 1)])


def test_merging_leaves_single_files_alone(spark, rows, tmp_path):
    root = str(tmp_path / "t")
    for k in range(4):
        write_partitions(rows(*[(day(1), "ab"[n % 2], n) for n in range(100)], (day(2 + k), "a", k)), root, replace="none", **BY)
    before = stored(spark, root)
    alone = {f for f in files(root) if "day=2024-01-01" not in f}
    merge_files(spark, root, rows_per_file=150, **BY)
    counts = {r.day: (r.row_count, r.files) for r in partition_files(spark, root, "day").collect()}
    assert stored(spark, root) == before
    assert counts[day(1)][0] == 400 and 1 <= counts[day(1)][1] <= 3
    assert {f for f in files(root) if "day=2024-01-01" not in f} == alone
    settled = files(root)
    merge_files(spark, root, rows_per_file=150, **BY)
    assert files(root) == settled


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    """One day holds nine tenths of the rows; the advisory size is lowered so that small rows reach it."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        days = F.when(F.col("id") % 10 == 0, F.lit("2024-01-02")).otherwise("2024-01-01").cast("date")
        table = spark.range(0, 200_000, 1, 8).select(days.alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("kind"))
        write_clustered(table, str(tmp_path / "t"), **BY)
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(str(tmp_path / "t/day=2024-01-01/*.parquet"))) > 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


EVENTS = "event_id string, session_id string, product_id string, event_type string, page_url string, search_query string, occurred_at timestamp_ntz"


def test_event_loads_leave_other_days_alone(spark, tmp_path):
    at = lambda d, h=0: dt.datetime(2024, 1, d, h)
    batch = lambda *x: spark.createDataFrame([(i, "s", None, "search", None, None, t) for i, t in x], EVENTS)
    sessions = spark.createDataFrame([("s", "c", True)], "session_id string, customer_id string, is_authenticated boolean")
    fact = str(tmp_path / "fact")
    load_events(spark, fact, batch(("a", at(1)), ("b", at(2)), ("c", at(3))), sessions)
    before = files(fact)
    new = batch(("d", at(3, 5)), ("d", at(3, 5)), ("late", at(1, 1)), ("b2", at(2, 1)), ("c", at(3)))
    load_events(spark, fact, new, sessions)
    assert sorted(r.event_id for r in read_events(spark, fact).collect()) == ["a", "b", "c", "d"]
    assert before < files(fact) and all("event_date=2024-01-03" in f for f in files(fact) - before)
    load_events(spark, fact, new, sessions, lookback=dt.timedelta(days=2))
    assert sorted(r.event_id for r in read_events(spark, fact).collect()) == ["a", "b", "b2", "c", "d"]
    append_events(spark, fact, new, sessions)
    report = {r.event_date.day: tuple(r)[1:] for r in merge_event_files(spark, fact).collect()}
    assert report == {1: (2, 2, 1), 2: (2, 1, 1), 3: (2, 1, 1)}


def test_a_partition_is_one_file_without_adaptive_execution(spark, tmp_path):
    """As in the micro-batches of a stream with state."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(0, 1000, 1, 8).selectExpr("id % 5 AS day", "id AS kind")
        write_clustered(rows, str(tmp_path / "t"), "day", "kind")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 5
