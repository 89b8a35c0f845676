"""Continuous append of arriving raw files to a raw table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources import raw_schema


def stream_ingest(
    spark: SparkSession,
    source_glob: str,
    table: str,
    target_path: str,
    checkpoint: str,
    file_format: str = "json",
    available_now: bool = True,
):
    """Append every newly arrived file under ``source_glob`` to the raw table at ``target_path``.

    Files are read with the table's declared schema. The file sink records each committed
    micro-batch and the checkpoint records which files were read, so after a stop the
    query resumes with the next unread file: each file's rows land exactly once.
    """
    reader = spark.readStream.schema(raw_schema(table)).option("maxFilesPerTrigger", 64)
    if file_format == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    stream = reader.format(file_format).load(source_glob)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start(target_path)
    if available_now:
        query.awaitTermination()
    return query
