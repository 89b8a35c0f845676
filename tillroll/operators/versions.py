"""The version of a dimension row that was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_version_at(rows: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """``rows`` with columns of the version of ``key`` that was valid at the time ``at``; NULL for unknown keys.

    Versions of a key follow each other without overlap, from ``valid_from`` up to, not including,
    ``valid_to``. Times before the first version take that one. A row meets only the versions of its
    own key, of which there are few; a small dimension is broadcast, so popular keys do not matter.
    """
    first = F.lag("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).isNull()
    v = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", first.alias("_first"), *[F.col(c).alias(f"_at_{c}") for c in columns])
    time = F.col(at)
    valid = (F.col("_first") | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    joined = rows.join(v, (F.col(key) == F.col("_key")) & valid, "left")
    return joined.select(*rows.columns, *[F.col(f"_at_{c}").alias(f"{c}_then") for c in columns])
