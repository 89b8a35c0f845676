"""Number the rows of a table in order, without bringing them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Row numbers made while writing hold the partition above this bit and the row in it below.
_ROW_BITS = 33


def placed(rows: DataFrame, order: Sequence[Column], within: str | None = None) -> DataFrame:
    """Adds ``place`` (from 0, in ``order``) and ``total`` (number of rows), within each value of a column or overall.

    Rows are sorted into ranges of the whole order, so a value that holds most rows is spread over
    many tasks. Only the rows per range and value are added up afterwards. Rows that are equal in
    the order are numbered in any order; null is a value like others, before them.
    """
    group = F.lit(0) if within is None else F.col(within)
    ranges = [group.asc_nulls_first(), *order] if within else list(order)
    sorted_rows = rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges)
    sorted_rows = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("_part"), group.alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumns({"_before": before, "total": F.sum("_n").over(whole)})
    same = (part == counts["_part"]) & group.eqNullSafe(counts["_group"])
    return (
        sorted_rows.join(counts, same)
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
        .select(*rows.columns, "place", "total")
    )
