"""Incremental loads into a keyed target: high-water mark, latest per key, upsert.

Parquet has no MERGE, so a load returns the new state of the target; the caller writes
it to a new location (never over the files being read) and points readers at it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal
from tillroll.functions.ids import moved_short


def high_water_mark(target: DataFrame | None, ts: str):
    """Largest ``ts`` in the target (one scalar), or None for an empty or missing target."""
    if target is None:
        return None
    row = target.agg(F.max(ts).alias("hw")).first()
    return row["hw"] if row is not None else None


def new_rows(batch: DataFrame, ts: str, hw, lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows strictly newer than the high-water mark (less a lookback); all rows when there is none."""
    if hw is None:
        return batch
    bound = hw - lookback if lookback else hw
    return batch.filter(F.col(ts) > ntz_literal(bound))


def latest_per_key(batch: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per key: the row with the largest ``ts`` (an aggregate with map-side combine)."""
    cols = [c for c in batch.columns if c != key]

    def latest(rows: DataFrame) -> DataFrame:
        picked = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_row"))
        return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*batch.columns)

    return moved_short(batch, latest)


def upsert(target: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``rows``, plus ``rows``: the state after an upsert."""
    if target is None:
        return rows
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target with exactly the batch's columns: new ones added as NULL, removed ones dropped."""
    cols = []
    tcols = set(target.columns)
    for f in batch.schema.fields:
        cols.append(F.col(f.name) if f.name in tcols else F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def incremental_merge(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    ts: str,
    lookback: dt.timedelta | None = None,
    sync: bool = False,
) -> DataFrame:
    """Keep batch rows newer than the target's newest, latest per key, then upsert by key.

    An empty target loads every row. With ``sync`` the result follows the batch's columns.
    """
    hw = high_water_mark(target, ts)
    rows = latest_per_key(new_rows(batch, ts, hw, lookback), key, ts)
    if target is not None and sync:
        target = sync_columns(target, rows)
    out = upsert(target, rows, [key])
    return out.select(*rows.columns) if sync or target is None else out.select(*target.columns)
