"""Resolve not-modified revisits in web archives.

A crawler that gets "not modified" (304) stores a revisit record without content. It stands
for the latest full response of the same address before it. That response is found by an
as-of join on the canonical address, accepted when the validators of both agree, and given
the headers that a 304 may renew. Contents stay where they are: the result names the record
that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored content or one connection; a 304 does not renew them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "transfer-encoding",
)


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, then path and query; scheme and fragment are dropped."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"#[\s\S]*$", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    rest = F.substr(plain, F.char_length(host) + 1)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.concat(F.regexp_replace(F.regexp_replace(F.lower(host), r"^www\.", ""), r":(80|443)$", ""), path)


def _headers(headers: Column) -> Column:
    """Headers as a map with lower-case names; of a name given twice the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key: string, value: string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.get(F.filter(entries, lambda e: F.lower(e["key"]) == name), 0)["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the first validator that both have agrees; null when they have none in common."""
    tag = lambda r: F.regexp_replace(F.get(F.filter(r["headers"], lambda e: e["key"] == "etag"), 0)["value"], "^W/", "")
    changed = lambda r: F.get(F.filter(r["headers"], lambda e: e["key"] == "last-modified"), 0)["value"]
    return F.coalesce(
        tag(revisit) == tag(response), changed(revisit) == changed(response), revisit["digest"] == response["digest"]
    )


def resolve(records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per revisit of ``records`` (record_id, url, captured_at, kind, status, headers, digest).

    ``kind`` is ``response`` or ``revisit``; only responses with status 200 hold a full
    content. Adds ``response_id``, ``outcome`` and the merged ``headers``. The outcome is
    ``resolved``, ``unchecked`` when the records have no validator in common, ``changed`` when
    theirs differ, or ``missing`` without an earlier response; the last two keep the
    revisit's own headers. Of responses at the same time the largest record_id counts. Rows
    without address or time match nothing. Repeated revisits give a row each.

    An address that fills much of the archive is spread over buckets of time; from one
    bucket to the next only the latest response is carried.
    """
    entries = F.sort_array(F.map_entries(_headers(F.col("headers"))))
    seconds = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = records.select(
        canonical_url(F.col("url")).alias("address"),
        "kind",
        F.struct(seconds.alias("time"), "record_id", "digest", entries.alias("headers")).alias("record"),
        F.struct("record_id", "url", "captured_at").alias("revisit"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"),
    ).withColumn("bucket", F.floor(F.col("record.time") / (bucket_seconds * 1_000_000)))
    rows = rows.withColumn("response", F.when(F.col("full") & F.col("record.time").isNotNull(), F.col("record")))

    buckets = rows.where("address IS NOT NULL AND bucket IS NOT NULL").groupBy("address", "bucket").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("address", "bucket", F.max("latest").over(before).alias("carried"))

    earlier = Window.partitionBy("address", "bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("time", F.col("record.time")).withColumn("inside", F.max("response").over(earlier))
    found = (
        inside.where("kind = 'revisit'")
        .join(carried, ["address", "bucket"], "left")
        .withColumn("found", F.when(F.col("time").isNotNull() & F.col("address").isNotNull(), F.coalesce("inside", "carried")))
    )
    agree = _agree(F.col("record"), F.col("found"))
    outcome = (
        F.when(F.col("found").isNull(), "missing")
        .when(agree.isNull(), "unchecked")
        .when(agree, "resolved")
        .otherwise("changed")
    )
    renewed = F.filter("record.headers", lambda e: ~e["key"].isin(*FIXED_HEADERS))
    names = F.transform(renewed, lambda e: e["key"])
    merged = F.concat(F.filter("found.headers", lambda e: ~F.array_contains(names, e["key"])), renewed)
    return found.withColumn("outcome", outcome).select(
        "revisit.*",
        F.col("found.record_id").alias("response_id"),
        "outcome",
        F.map_from_entries(
            F.when(F.col("outcome").isin("resolved", "unchecked"), merged).otherwise(F.col("record.headers"))
        ).alias("headers"),
    )
