"""Erase customers who have closed all their accounts from the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import checkpointed, read_raw

#: Tables whose rows go with the customer, and the column that names the customer.
REMOVED = {"raw_customers": "id", "raw_customer_accounts": "customer_id", "raw_marketing_events": "customer_id", "raw_sessions": "customer_id"}
#: Tables whose rows stay for the books: the customer's column, and what else is blanked.
CLEARED = {
    "raw_orders": ("customer", []),
    "raw_checkouts": ("customer_id", ["shipping_line1", "shipping_city", "shipping_postal_code"]),
}


def closed_customers(accounts: DataFrame) -> DataFrame:
    """(customer_id) of all who own an account and whose accounts are all closed, by raw account rows.

    An account belongs to every customer that any of its rows names. Its newest row tells its status;
    among rows of the same time, one that is not closed counts.
    """
    is_open = ~F.coalesce(F.col("account_status") == "closed", F.lit(False))
    newest = F.max(F.struct(F.col("updated_at").try_cast("timestamp_ntz").alias("at"), is_open.alias("is_open")))
    owned = accounts.groupBy("id").agg(newest.alias("newest"), F.collect_set(F.nullif("customer_id", F.lit(""))).alias("owners"))
    owners = owned.select(F.explode("owners").alias("customer_id"), "newest.is_open")
    return owners.groupBy("customer_id").agg(F.max("is_open").alias("is_open")).where("NOT is_open").select("customer_id")


def _naming(rows: DataFrame, column: str, customers: DataFrame, how: str) -> DataFrame:
    return rows.join(customers.withColumnRenamed("customer_id", "_erased"), F.col(column) == F.col("_erased"), how)


def cleaned_tables(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """Every table without the erased customers; a session's web events go with it. Other rows stay as they are."""
    clean = {name: _naming(tables[name], column, erased, "left_anti") for name, column in REMOVED.items()}
    sessions = _naming(tables["raw_sessions"], "customer_id", erased, "left_semi").select(F.col("id").alias("session_id"))
    clean["raw_web_events"] = tables["raw_web_events"].join(sessions, "session_id", "left_anti").select(*tables["raw_web_events"].columns)
    for name, (column, others) in CLEARED.items():
        rows = _naming(tables[name], column, erased, "left")
        blank = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in [column, *others]}
        clean[name] = rows.withColumns(blank).select(*tables[name].columns)
    return clean


def erase_customers(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write a cleaned copy of every table that names customers to ``out_dir``, a new folder, and report per table.

    The report has rows_before, rows_removed and rows_cleared (kept without their customer). It is an
    error if a written table still names an erased customer. Account rows that name nobody stay.
    """
    tables = {name: read_raw(spark, base_dir, name) for name in [*REMOVED, *CLEARED, "raw_web_events"]}
    erased = checkpointed(closed_customers(tables["raw_customer_accounts"]))
    for name, rows in cleaned_tables(tables, erased).items():
        rows.write.parquet(f"{out_dir}/{name}.parquet")
    written = {name: read_raw(spark, out_dir, name) for name in tables}

    columns = REMOVED | {name: column for name, (column, _) in CLEARED.items()}
    named = [written[name].select(F.col(column).alias("customer_id")) for name, column in columns.items()]
    if not reduce(DataFrame.unionByName, named).join(erased, "customer_id", "left_semi").isEmpty():
        raise RuntimeError(f"a table in {out_dir} still names an erased customer")

    counts = [(name, "before", rows) for name, rows in tables.items()] + [(name, "after", rows) for name, rows in written.items()]
    counts += [(name, "cleared", _naming(tables[name], column, erased, "left_semi")) for name, (column, _) in CLEARED.items()]
    counted = [rows.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n") for name, kind, rows in counts]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    return reduce(DataFrame.unionByName, counted).groupBy("table_name").agg(
        of("before").alias("rows_before"), (of("before") - of("after")).alias("rows_removed"), of("cleared").alias("rows_cleared")
    )
