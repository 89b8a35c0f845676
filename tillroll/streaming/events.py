"""The event fact maintained from the web-event stream.

Replayed ids are dropped with ``dropDuplicatesWithinWatermark`` (state for an id lives
until the watermark passes its event time plus the delay), rows older than the
watermark are dropped, and each event is enriched from the static sessions table. Rows are
appended to the event fact by day; progress and dedup state live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.partitions import was_written, write_partitions
from tillroll.staging import stage
from tillroll.web import WEB_EVENT_COLUMNS, enrich_events


def stream_web_events(raw_stream: DataFrame, sessions: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Deduplicated, enriched events from a stream of raw web events."""
    staged = stage(raw_stream, "stg_web_events").withColumn("_event_time", F.col("occurred_at").cast("timestamp"))
    deduped = staged.withWatermark("_event_time", watermark).dropDuplicatesWithinWatermark(["event_id"])
    return enrich_events(deduped.drop("_event_time"), sessions).select(*WEB_EVENT_COLUMNS)


def run_event_stream(stream: DataFrame, fact: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch to the fact as one write, by day; a repeated micro-batch adds nothing.

    ``tillroll.web.loads.merge_event_files`` merges the files that many micro-batches leave.
    """

    def append(rows: DataFrame, batch: int) -> None:
        label = f"batch{batch}"
        if not was_written(rows.sparkSession, fact, label):
            write_partitions(rows, fact, "event_date", "event_type", replace="none", label=label)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
