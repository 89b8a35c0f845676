"""Reading raw tables and publishing results.

Raw tables are Parquet (one folder or file per table) read with their declared
schema. Results are published either as a temporary view or as a table written whole
to a path, replacing what was there. Nothing here collects data to the Spark driver.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import moved_short
from tillroll.sources.schemas import RAW_COLUMNS, raw_schema


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is at ``path``, on whichever file system Spark reads it from."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of a table under a folder: ``<base>/<name>.parquet`` when present, else ``<base>/<name>``."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return path if path_exists(spark, path) else os.path.join(base_dir, name)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (column pruning and filters reach the scan)."""
    reader = spark.read
    if name in RAW_COLUMNS:
        reader = reader.schema(raw_schema(name))
    return reader.parquet(table_path(spark, base_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path`` (with a declared schema if given), or None when nothing is there.

    A table that is there and cannot be read is an error.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published Parquet table."""
    return spark.read.parquet(path)


def scan_source(df: DataFrame, target: str = "prod", row_cap: int = 1000, order_by: list[str] | None = None) -> DataFrame:
    """Whole source in production; at most ``row_cap`` of its rows in any other target.

    The cap is a development convenience only: production reads every row. With
    ``order_by`` the capped rows are the first by that order (a top-k, not a sort).
    """
    if target == "prod":
        return df
    if order_by:
        return df.orderBy(*order_by).limit(row_cap)
    return df.limit(row_cap)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint location of this session, made the context's checkpoint directory.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local session without one gets a private temporary folder, so
    that tests run; a cluster must name a shared location.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base[len("file:"):] if base.startswith("file:") else base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint location, lineage cut (for results read by several jobs)."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint location of this session."""
    return os.path.join(checkpoint_base(spark), *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Publish a result as a view or as a table written whole to ``path``.

    A table is replaced on every run (mode overwrite), so reruns never add rows. The
    returned DataFrame reads the published content back.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    if path is None:
        raise ValueError("a table needs a path")
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def write_clustered(df: DataFrame, path: str, partition_by: str, cluster_by: str, mode: str = "overwrite") -> None:
    """Write partitioned by one column with rows ordered by another inside each file.

    Rows are gathered by the partition column, so small partitions are one file each. Adaptive
    execution splits a partition above the advisory size over several tasks. Where it is off, as in
    the micro-batches of a stream with state, Spark ignores the hint for that.
    """
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    gathered = moved_short(df, lambda d: d.hint("rebalance", F.col(partition_by)) if adaptive else d.repartition(partition_by))
    (
        gathered.sortWithinPartitions(partition_by, cluster_by)
        .write.mode(mode)
        .partitionBy(partition_by)
        .parquet(path)
    )


def load_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Load header CSV files into a raw table with its declared schema, never inferring types.

    Text keeps leading zeros, case and blanks; an empty field loads as NULL. Files whose fields
    hold no line breaks can be read with ``multiline`` off, which lets tasks share a large file.
    """
    return (
        spark.read.schema(raw_schema(table))
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as header CSV: quoted where needed, ISO times, empty field for NULL."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_json(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Write rows as JSON lines: ISO times with microseconds, integers as numbers."""
    w = df.write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.json(path)


def append_json(spark: SparkSession, json_path: str, table: str, target_path: str) -> None:
    """Append one batch of JSON-lines rows to a raw table, read with the declared schema."""
    batch = (
        spark.read.schema(raw_schema(table))
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(json_path)
    )
    batch.write.mode("append").parquet(target_path)
