"""Source and sink queries over raw tables in a folder: each takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import materialize, read_raw, scan_source, work_dir
from tillroll.staging import stg_locations


def dev_row_cap(spark: SparkSession, base_dir: str, target: str = "prod") -> DataFrame:
    """The web-event source as a model reads it: whole in production, at most 1000 rows elsewhere."""
    return scan_source(read_raw(spark, base_dir, "raw_web_events"), target=target, row_cap=1000)


def publish_locations(spark: SparkSession, base_dir: str, out_dir: str, kind: str = "table") -> DataFrame:
    """Publish the staged locations as ``locations`` (a table replaced whole, or a view)."""
    locs = stg_locations(read_raw(spark, base_dir, "raw_stores"))
    return materialize(locs, "locations", kind=kind, path=os.path.join(out_dir, "locations"))


def materialize_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the locations table twice in a row; the second run replaces the first."""
    out_dir = work_dir(spark, "published")
    publish_locations(spark, base_dir, out_dir)
    return publish_locations(spark, base_dir, out_dir)
