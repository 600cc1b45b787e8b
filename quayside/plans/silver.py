"""Silver models: the current row of each business key, renamed, with audit times.

A silver build reduces bronze history to one version per key (NULL is one
key): the greatest ``updated_at`` (NULL lowest), ties broken by the other
declared columns in declared order, descending, NULL lowest, so repeated
rows count once and input order never matters. Values are copied
unchanged. Order lines also take their product's price from the silver
products of the same run (NULL when the product is absent).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.entities import ORDER_DETAILS, Entity
from quayside.functions.time import UTC
from quayside.operators.dimensional import project_rename
from quayside.operators.incremental import changed_since, latest_per_key, with_audit

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 1, 0, tzinfo=UTC)


def current_versions(bronze: DataFrame, entity: Entity) -> DataFrame:
    """One version per key by the silver rule, declared columns only."""
    versions = bronze.select(*entity.columns)
    return latest_per_key(versions, [entity.key], ["updated_at", *entity.tie_columns])


def silver_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Current versions renamed to silver columns (no audit columns yet)."""
    return project_rename(current_versions(bronze, entity), entity.renames)


def attach_line_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Give each order line the current price of its product (left join)."""
    prices = products.where(F.col("code_product").isNotNull()).select(
        "code_product", F.col("nmb_price").alias("mtr_product_price")
    )
    price_type = products.schema["nmb_price"].dataType
    # Lines without a product skip the join (a NULL key never matches and
    # would otherwise gather in one task of a sort-merge join).
    matched = lines.where(F.col("code_product").isNotNull()).join(prices, on="code_product", how="left")
    unmatched = lines.where(F.col("code_product").isNull()).withColumn(
        "mtr_product_price", F.lit(None).cast(price_type)
    )
    return matched.select(*lines.columns, "mtr_product_price").unionByName(
        unmatched.select(*lines.columns, "mtr_product_price")
    )


def silver_delta(bronze: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Bronze rows changed after silver's mark; all rows on a first build."""
    return bronze if mark is None else changed_since(bronze, "updated_at", mark)


def build_silver(
    bronze: DataFrame,
    entity: Entity,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    products: DataFrame | None = None,
) -> DataFrame:
    """Silver rows of ``bronze`` stamped with ``run_ts``.

    ``products`` is the silver products table of the same run, needed for
    order lines only.
    """
    rows = silver_rows(bronze, entity)
    if entity is ORDER_DETAILS:
        if products is None:
            raise ValueError("order lines need the silver products of the same run")
        rows = attach_line_price(rows, products)
    return with_audit(rows, run_ts)
