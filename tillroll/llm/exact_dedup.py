"""Exact deduplication with a stateful stream.

Deliveries of documents arrive as small records: the text's digest and length, the
document's identifier and the locator of its content (file and row). A streaming
aggregation keeps one entry per digest, without expiry, in RocksDB state stores on the
executors' disks, backed up to the stream's checkpoint. Each delivery updates the entries
and writes the changed ones, so a restarted stream goes on where it stopped.

Digests decide which texts may be equal. Where a digest was hit more than once, the full
texts behind it are compared, and texts that differ are kept apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import shared_folder, stored

#: Keep state on disk; do not reserve disk space ahead, which many small stores would mostly waste.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Up to this many repeated digests are sent to every task, as hashes of 8 bytes each.
MOST_SENT = 2_000_000
#: What the stream reads of each document.
RECORD = "digest string, n_bytes bigint, doc_id bigint, file string, row bigint"
_ENTRY = "digest string, n_bytes bigint, stays struct<doc_id: bigint, file: string, row: bigint>, copies bigint"


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def sha256(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def _records(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return docs.select(
        digest(_text()).alias("digest"),
        F.octet_length(_text()).cast("long").alias("n_bytes"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        _text().alias("text"),
    )


def update_registry(spark: SparkSession, landing: str, registry: str, checkpoint: str) -> None:
    """Takes in all records that wait in ``landing`` and appends the changed entries to ``registry``.

    An entry has the digest, the number of copies seen so far and the copy that stays: the
    one with the largest identifier, then the largest locator.
    """
    records = spark.readStream.schema(RECORD).parquet(landing)
    entries = records.groupBy("digest", "n_bytes").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("stays"), F.count("*").alias("copies")
    )

    def append(changed: DataFrame, delivery: int) -> None:
        changed.write.mode("overwrite").parquet(f"{registry}/delivery={delivery}")

    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        writer = entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        writer.foreachBatch(append).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """The newest entry of every digest."""
    entries = spark.read.schema(_ENTRY).parquet(registry)
    # Copies only grow and the copy that stays only rises, so the largest values are the newest.
    return entries.groupBy("digest", "n_bytes").agg(F.max("stays").alias("stays"), F.max("copies").alias("copies"))


def hit_again(records: DataFrame, entries: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The records whose digest has several copies; only their texts need to be moved and compared.

    With more repeated digests than ``most_sent``, all records are returned: the comparison
    gives the same result for them.
    """
    repeated = entries.where("copies > 1").select(F.xxhash64("digest").alias("_hash"))
    if repeated.count() > most_sent:
        return records
    return records.withColumn("_hash", F.xxhash64("digest")).join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")


def colliding(records: DataFrame) -> DataFrame:
    """Digests (with n_bytes) that were hit more than once and behind which full texts differ.

    Each task first reduces its own rows to the distinct texts per digest, so a large group
    of copies is never in one place.
    """
    return (
        records.groupBy("digest", "n_bytes")
        .agg(F.collect_set("text").alias("texts"), F.count("*").alias("hits"))
        .where("hits > 1 AND size(texts) > 1")
        .select("digest", "n_bytes")
    )


def duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest, and the locator file and row.

    ``docs`` must read Parquet files. Texts are equal when all their bytes are; null counts
    as empty. Of equal texts the row with the largest doc_id stays; of repeated rows one
    stays. A null doc_id is below all others. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = shared_folder(spark)
    landing, registry = f"{base}/landing", f"{base}/registry"
    records = _records(docs, digest)
    records.drop("text").write.parquet(landing)
    update_registry(spark, landing, registry, f"{base}/checkpoint")

    # Both sides are plain tables here, so adaptive execution can split a digest with very many copies.
    entries = stored(read_registry(spark, registry))
    own = F.struct("doc_id", "file", "row")
    found = (
        spark.read.schema(RECORD)
        .parquet(landing)
        .join(entries, ["digest", "n_bytes"])
        .withColumn("kept", own.eqNullSafe(F.col("stays")))
    )
    collisions = stored(colliding(hit_again(records, entries)))
    if not collisions.isEmpty():
        same = Window.partitionBy("text")
        apart = (
            records.join(collisions, ["digest", "n_bytes"])
            .withColumns({"stays": F.max(own).over(same), "copies": F.count("*").over(same)})
            .withColumn("kept", own.eqNullSafe(F.col("stays")))
            .drop("text")
        )
        found = found.join(collisions, ["digest", "n_bytes"], "left_anti").unionByName(apart)
    return found.select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), "kept", "digest", "file", "row"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = duplicates(docs).where(~F.col("kept")).select(F.struct("file", "row").alias("_at"))
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(F.struct("*").alias("_row"), at.alias("_at"))
    return rows.join(dropped, "_at", "left_anti").select("_row.*")
