"""A full first build of silver and gold from bronze history, as lazy plans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayside.entities import ALL, CATEGORIES, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS
from quayside.plans import gold
from quayside.plans.silver import DEFAULT_RUN_TS, build_silver


@dataclass
class FullBuild:
    """Silver and gold tables of one full build with a fixed run time.

    Each table is a lazy plan built on first use; nothing runs until a
    result is written or collected.
    """

    bronze: Mapping[str, DataFrame]
    run_ts: dt.datetime = DEFAULT_RUN_TS
    literal_unknown: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def _bronze(self, name: str) -> DataFrame:
        return self.bronze[name]

    @cached_property
    def silver_categories(self) -> DataFrame:
        return build_silver(self._bronze("categories"), CATEGORIES, self.run_ts)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return build_silver(self._bronze("customers"), CUSTOMERS, self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return build_silver(self._bronze("products"), PRODUCTS, self.run_ts)

    @cached_property
    def silver_shippers(self) -> DataFrame:
        return build_silver(self._bronze("shippers"), SHIPPERS, self.run_ts)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return build_silver(self._bronze("orders"), ORDERS, self.run_ts)

    @cached_property
    def silver_order_details(self) -> DataFrame:
        return build_silver(self._bronze("order_details"), ORDER_DETAILS, self.run_ts, products=self.silver_products)

    @cached_property
    def gold_dim_customers(self) -> DataFrame:
        return gold.gold_dim_customers(self.silver_customers, self.run_ts)

    @cached_property
    def gold_dim_products(self) -> DataFrame:
        return gold.gold_dim_products(self.silver_products, self.silver_categories, self.run_ts)

    @cached_property
    def gold_dim_shippers(self) -> DataFrame:
        return gold.gold_dim_shippers(self.silver_shippers, self.run_ts)

    @cached_property
    def gold_fact_order_details(self) -> DataFrame:
        return gold.gold_fact_order_details(
            self.silver_order_details, self.silver_orders, self.run_ts, self.literal_unknown
        )

    @cached_property
    def product_per_country(self) -> DataFrame:
        return gold.product_per_country(self.gold_fact_order_details, self.gold_dim_products, self.gold_dim_customers)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def without_rows(spark: SparkSession, name: str) -> DataFrame:
    """A silver or gold table as built from empty bronze tables; dimensions still have their unknown member."""
    return FullBuild({e.name: spark.createDataFrame([], e.bronze_schema) for e in ALL}).table(name)
