"""Type-2 history kept as an append-only table of versions.

The stored table holds one row per version: the key, ``valid_from`` and the tracked
columns. A run appends only new versions, never rewrites old files. ``valid_to`` is the
key's next ``valid_from``, derived when the history is read, so the newest version of
every key is the open one (``valid_to`` NULL) and versions never overlap.

Two ways to detect a new version:

- by timestamp: a row whose ``updated_at`` is newer than the key's newest version;
  every distinct newer (key, updated_at) becomes a version, so one batch holding many
  changes gives the same history as one run per change time;
- by check: a row whose tracked columns differ (NULL equal to NULL) from the key's open
  version, stamped with the run time.

New keys open a first version; keys missing from a batch stay open.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ntz_literal


def current_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The open (newest) version of each key, as one aggregate per key."""
    cols = [c for c in versions.columns if c not in keys]
    picked = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("valid_from")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def new_versions_by_timestamp(
    versions: DataFrame | None, batch: DataFrame, keys: Sequence[str], updated_at: str
) -> DataFrame:
    """Distinct batch rows newer than their key's newest version, with ``valid_from = updated_at``."""
    rows = batch.filter(F.col(updated_at).isNotNull()).dropDuplicates([*keys, updated_at])
    rows = rows.withColumn("valid_from", F.col(updated_at))
    if versions is None:
        return rows
    newest = versions.groupBy(*keys).agg(F.max("valid_from").alias("_newest"))
    j = rows.join(newest, list(keys), "left")
    return j.filter(F.col("_newest").isNull() | (F.col(updated_at) > F.col("_newest"))).select(*rows.columns)


def new_versions_by_check(
    versions: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    check_cols: Sequence[str] | None,
    run_at,
) -> DataFrame:
    """Batch rows whose tracked columns differ from their key's open version, stamped ``run_at``.

    ``check_cols`` None tracks every non-key column.
    """
    rows = batch.dropDuplicates(list(keys)).withColumn("valid_from", ntz_literal(run_at))
    if versions is None:
        return rows
    tracked = list(check_cols) if check_cols is not None else [c for c in batch.columns if c not in keys]
    cur = current_versions(versions, keys).select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    cur = cur.withColumn("_known", F.lit(True))
    j = rows.join(cur, list(keys), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in tracked])
    return j.filter(F.col("_known").isNull() | ~same).select(*rows.columns)


def with_validity(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Versions with ``valid_to`` = the key's next ``valid_from`` (NULL for the open one).

    The window spans one key's versions, which grow with its changes, not with the data.
    """
    w = Window.partitionBy(*keys).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w))


def append_versions(new: DataFrame, path: str) -> None:
    """Add new versions to the stored history (an append; existing files are untouched)."""
    new.write.mode("append").parquet(path)
