"""Loading the event fact: full rebuilds, incremental loads and the merging of small files.

The fact is written partitioned by ``event_date`` with rows ordered by ``event_type``
inside each file, so day filters prune folders and type filters skip row groups. Loads
rewrite only the days they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import moved_short, with_short_ids
from tillroll.operators.incremental import high_water_mark, incremental_merge, latest_per_key, new_rows, upsert
from tillroll.operators.ranking import distinct_by
from tillroll.sources import checkpointed, write_clustered
from tillroll.sources.partitions import merge_files, partition_files, read_partitions, write_partitions
from tillroll.web import enrich_events

_LAYOUT = {"partition_by": "event_date", "cluster_by": "event_type"}


def write_event_fact(df: DataFrame, path: str) -> DataFrame:
    write_clustered(df, path, **_LAYOUT)
    return df.sparkSession.read.parquet(path)


def read_events(spark: SparkSession, fact: str) -> DataFrame | None:
    """The event fact as of its last load, or None before the first."""
    return read_partitions(spark, fact, "event_date")


def _same_days(spark: SparkSession, fact: str, rows: DataFrame) -> DataFrame | None:
    """The fact's rows on the days of ``rows``; only those days are read."""
    stored = read_events(spark, fact)
    days = [r[0] for r in rows.select("event_date").distinct().collect()]  # at most one per calendar day
    return stored.where(F.col("event_date").isin(days)) if stored is not None else None


def load_events(
    spark: SparkSession,
    fact: str,
    staged_batch: DataFrame,
    sessions: DataFrame,
    lookback: dt.timedelta | None = None,
    sync: bool = False,
    extra_columns=None,
) -> DataFrame:
    """Merge a batch of staged events into the fact and return the fact.

    Events newer than the fact's newest (less the ``lookback``) replace those with the same id;
    an empty fact takes all. An event keeps its time, so its earlier copy lies on the same day,
    and days without new events are neither read nor written. ``extra_columns`` maps names to
    expressions added to the batch; with ``sync`` the whole fact is rewritten with the batch's columns.
    """
    batch = enrich_events(staged_batch, sessions)
    for name, expr in (extra_columns or {}).items():
        batch = batch.withColumn(name, expr)
    target = read_events(spark, fact)
    if target is None or sync:
        write_partitions(incremental_merge(target, batch, "event_id", "occurred_at", lookback, sync), fact, replace="all", **_LAYOUT)
        return read_events(spark, fact)
    newest = high_water_mark(target, "occurred_at")
    rows = checkpointed(latest_per_key(new_rows(batch, "occurred_at", newest, lookback), "event_id", "occurred_at"))
    if rows.isEmpty():
        return target
    merged = upsert(_same_days(spark, fact, rows), rows, ["event_id"]).select(*target.columns)
    write_partitions(merged, fact, replace="touched", **_LAYOUT)
    return read_events(spark, fact)


def append_events(spark: SparkSession, fact: str, staged_batch: DataFrame, sessions: DataFrame) -> None:
    """Add every event whose id the fact does not hold yet, in files of its own."""
    rows = checkpointed(enrich_events(distinct_by(staged_batch, ["event_id"]), sessions))
    stored = _same_days(spark, fact, rows)
    if stored is not None:
        known = with_short_ids(stored.select("event_id"))
        rows = moved_short(rows, lambda new: new.join(known, "event_id", "left_anti"))
    write_partitions(rows, fact, replace="none", **_LAYOUT)


def merge_event_files(spark: SparkSession, fact: str, rows_per_file: int = 250_000) -> DataFrame:
    """Merge the small files of each day; one row per day with its events and files before and after."""
    before = checkpointed(partition_files(spark, fact, "event_date").select("event_date", F.col("files").alias("files_before")))
    merge_files(spark, fact, rows_per_file=rows_per_file, **_LAYOUT)
    after = partition_files(spark, fact, "event_date")
    return after.join(before, "event_date").select(
        "event_date", F.col("row_count").alias("event_count"), "files_before", F.col("files").alias("files_after")
    )
