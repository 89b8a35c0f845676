"""Tables stored by partition, of which a write replaces or extends only the partitions it touches.

    <root>/data/write=<name>/<column>=<value>/   the files of one write
    <root>/lists/number=<n>/                     which writes hold each partition after the n-th write

Readers follow the newest list. It appears as one file once the write's data is complete, so they
see a partition's old files or its new ones, never both or neither. A write that breaks off leaves
files that no list names, and can be repeated. Files of partitions that were not touched stay as
they are. Replaced files stay, too, for readers that began before; ``unused_writes`` names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import moved_short
from tillroll.sources.io import checkpointed, read_if_exists, write_clustered

_LISTS = "value string, write string, number int"


def _newest_list(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The number of the last write (0 without any) and the (value, write) pairs that are read after it."""
    lists = read_if_exists(spark, f"{root}/lists", _LISTS)
    number = lists.agg(F.max("number")).first()[0] if lists is not None else None
    return (number, lists.where(F.col("number") == number).drop("number")) if number else (0, None)


def read_partitions(spark: SparkSession, root: str, partition_by: str, with_file: bool = False) -> DataFrame | None:
    """The table's rows as of its newest list, or None when it has none; ``with_file`` adds the path of each row's file."""
    _, live = _newest_list(spark, root)
    writes = [r["write"] for r in live.select("write").distinct().collect()] if live is not None else []
    if not writes:
        return None
    rows = spark.read.option("basePath", f"{root}/data").parquet(*[f"{root}/data/write={w}" for w in sorted(writes)])
    if with_file:
        rows = rows.withColumn("file", F.col("_metadata.file_path"))
    listed = (F.col("write") == F.col("_write")) & F.col(partition_by).cast("string").eqNullSafe(F.col("_value"))
    live = live.select(F.col("write").alias("_write"), F.col("value").alias("_value"))
    return rows.join(live, listed, "left_semi").drop("write")


def _list(spark: SparkSession, root: str, name: str, schema, partition_by: str, replace: str) -> None:
    """Make the finished write ``name`` part of the table."""
    number, live = _newest_list(spark, root)
    values = spark.read.schema(schema).parquet(f"{root}/data/write={name}").select(F.col(partition_by).cast("string").alias("value")).distinct()
    listed = values.withColumn("write", F.lit(name))
    if live is not None and replace != "all":
        touched = values.withColumnRenamed("value", "_value")
        kept = live if replace == "none" else live.join(touched, F.col("value").eqNullSafe(F.col("_value")), "left_anti")
        listed = listed.unionByName(kept)
    # Fails if another write was listed in the meantime; its rows would be lost otherwise.
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{root}/lists/number={number + 1}")


def write_partitions(
    rows: DataFrame, root: str, partition_by: str, cluster_by: str, replace: str = "touched", label: str = "write"
) -> None:
    """Write rows as one step: they replace the partitions they ``touched``, ``all`` of them, or ``none`` (an append)."""
    if replace not in ("touched", "all", "none"):
        raise ValueError(f"replace is {replace!r}")
    name = f"{label}-{uuid.uuid4().hex}"
    write_clustered(rows, f"{root}/data/write={name}", partition_by, cluster_by)
    _list(rows.sparkSession, root, name, rows.schema, partition_by, replace)


def was_written(spark: SparkSession, root: str, label: str) -> bool:
    """Whether a write with this label was ever listed, also if its files were replaced since."""
    lists = read_if_exists(spark, f"{root}/lists", _LISTS)
    return lists is not None and not lists.where(F.col("write").startswith(f"{label}-")).isEmpty()


def unused_writes(spark: SparkSession, root: str) -> DataFrame:
    """(write) of all writes that were read once and are no longer: folders that may be deleted when no old reader is left."""
    lists, (_, live) = read_if_exists(spark, f"{root}/lists", _LISTS), _newest_list(spark, root)
    return lists.select("write").distinct().join(live.select("write").distinct(), "write", "left_anti")


def partition_files(spark: SparkSession, root: str, partition_by: str) -> DataFrame:
    """Per partition value: its rows and the number of files that hold them."""
    rows = read_partitions(spark, root, partition_by, with_file=True)
    return rows.groupBy(partition_by, "file").agg(F.count("*").alias("n")).groupBy(partition_by).agg(
        F.sum("n").alias("row_count"), F.count("*").alias("files")
    )


def merge_files(spark: SparkSession, root: str, partition_by: str, cluster_by: str, rows_per_file: int = 250_000) -> None:
    """Rewrite the partitions with more files than one plus one per ``rows_per_file`` rows; others stay untouched.

    A large partition is dealt out to several tasks, each of which writes one of its files.
    """
    wanted = 1 + F.floor(F.col("row_count") / rows_per_file)
    due = partition_files(spark, root, partition_by).where(F.col("files") > wanted)
    due = checkpointed(due.select(F.col(partition_by).alias("_value"), wanted.alias("_wanted")))
    if due.isEmpty():
        return
    rows = read_partitions(spark, root, partition_by)
    dealt = rows.join(due, F.col(partition_by).eqNullSafe(F.col("_value"))).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), "_wanted"))
    gathered = moved_short(dealt.select(*rows.columns, "_file"), lambda d: d.repartition(partition_by, "_file"))
    merged = gathered.sortWithinPartitions(partition_by, cluster_by).select(*rows.columns)
    name = f"merge-{uuid.uuid4().hex}"
    merged.write.partitionBy(partition_by).parquet(f"{root}/data/write={name}")
    _list(spark, root, name, rows.schema, partition_by, "touched")
