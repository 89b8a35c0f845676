"""Customer addresses deduplicated on their business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_KEY = ["customer_id", "address_type", "address_line1"]


def int_customer_addresses(addresses: DataFrame) -> DataFrame:
    """One address per (customer, type, first line); the lowest address id wins.

    Chosen with ``min_by`` in one aggregate, so duplicates never meet in a window.
    """
    cols = [c for c in addresses.columns if c not in ADDRESS_KEY]
    g = addresses.groupBy(*ADDRESS_KEY).agg(F.min_by(F.struct(*cols), F.col("address_id")).alias("_a"))
    return g.select(*[F.col(f"_a.{c}").alias(c) if c not in ADDRESS_KEY else F.col(c) for c in addresses.columns])
