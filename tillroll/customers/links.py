"""Customer records that probably belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import short_id, with_id_texts, with_short_ids
from tillroll.operators.components import components


def linked_customers(customers: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every customer with its group: those joined by shared devices or account emails over any number of steps.

    Emails are compared without case, devices exactly; blank ones link nobody. Ids that are no
    known customer neither belong to a group nor connect one. A group is named by its smallest id.
    """
    devices = sessions.select("customer_id", F.concat(F.lit("device "), F.nullif("device_id", F.lit(""))).alias("shared"))
    emails = accounts.select("customer_id", F.concat(F.lit("email "), F.lower(F.nullif("account_email", F.lit("")))).alias("shared"))
    known = customers.select("customer_id").distinct()
    members = devices.unionByName(emails).where("shared IS NOT NULL").distinct().join(known, "customer_id", "left_semi")
    grouped = known.join(components(members, "customer_id", "shared"), "customer_id", "left")
    grouped = grouped.select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def account_state_at_order(orders: DataFrame, account_versions: DataFrame) -> DataFrame:
    """Each order with its customer's account as it stood at the time of the order, NULL where none was valid.

    A version is valid from its start up to, not including, its end. Of several valid accounts the
    lowest id counts. Orders need an exact time, and a customer has only few account versions.
    """
    orders = with_short_ids(orders, "order_id", "customer_id")
    v = account_versions.select(short_id(F.col("customer_id")).alias("_customer"), "account_id", "account_type", "account_status", "valid_from", "valid_to")
    at = F.col("ordered_at")
    valid = (F.col("customer_id") == F.col("_customer")) & (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    account = F.min(F.when(F.col("account_id").isNotNull(), F.struct("account_id", "account_type", "account_status")))
    found = orders.join(v, valid, "left").groupBy("order_id", "customer_id", "ordered_at").agg(account.alias("account"))
    return with_id_texts(found, "order_id", "customer_id").select("order_id", "customer_id", "ordered_at", "account.*")
