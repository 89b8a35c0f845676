"""The model graph: raw tables in, every model as a lazily built DataFrame.

``ModelGraph(spark, base_dir)`` reads raw tables from ``base_dir`` with their declared
schemas and builds each model once per graph, calling the model functions in
dependency order. Nothing is computed until an action runs; shared inputs appear once
in a plan and Spark reuses their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll import staging, store
from tillroll.sources import read_raw


class ModelGraph:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._raw: dict[str, DataFrame] = {}
        self._stg: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.base_dir, name)
        return self._raw[name]

    def stg(self, model: str) -> DataFrame:
        if model not in self._stg:
            self._stg[model] = staging.stage(self.raw(staging.raw_table_of(model)), model)
        return self._stg[model]

    # Store sales -----------------------------------------------------------------
    @cached_property
    def order_items(self) -> DataFrame:
        return store.order_items(
            self.stg("stg_order_items"), self.stg("stg_orders"), self.stg("stg_products"), self.stg("stg_supplies")
        )

    @cached_property
    def orders_core(self) -> DataFrame:
        """The orders model without the customer's order number, for models that do not read it."""
        return store.orders_core(self.stg("stg_orders"), self.order_items)

    @cached_property
    def orders(self) -> DataFrame:
        return store.with_customer_order_number(self.orders_core)

    @cached_property
    def customers(self) -> DataFrame:
        return store.customers(self.stg("stg_customers"), self.orders_core)
