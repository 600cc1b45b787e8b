"""Gold star schema: hashed-key dimensions, the order-line fact and the report view.

Dimensions key each member by the hash of its business key and add an
unknown member with the literal key '-1'. The fact has one row per
(order, product) and hashes its foreign keys itself, without reading the
dimensions; a missing key hashes the text '-1', so by default it does not
join the unknown member. ``literal_unknown=True`` gives missing keys the
literal '-1' instead, so they read as the unknown member.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import UNKNOWN_KEY_TEXT, foreign_key, surrogate_key, timestamp_key
from quayside.functions.measures import MONEY, allocate_evenly, line_amount
from quayside.operators.dimensional import with_unknown_member
from quayside.operators.incremental import latest_per_key, with_audit
from quayside.plans.silver import DEFAULT_RUN_TS

NA = "N/A"

CUSTOMER_DIM_COLUMNS = [
    "code_customer",
    "dsc_customer_name",
    "dsc_customer_contact_name",
    "dsc_customer_address",
    "dsc_customer_city",
    "dsc_customer_zip_code_prefix",
    "dsc_customer_country",
]

FACT_COLUMNS = [
    "dd_code_order",
    "sk_product",
    "sk_customer",
    "sk_shipper",
    "sk_date_order",
    "mtr_quantity",
    "mtr_product_price",
    "mtr_prod_total_amount",
    "mtr_order_total_value",
    "mtr_order_total_value_allocated",
    "mtr_items_per_order",
]
FACT_KEY = ["dd_code_order", "sk_product"]


def _unknown(columns: list[str], sk: str, code: str, overrides: dict | None = None) -> dict:
    values: dict[str, object] = {c: NA for c in columns}
    values[sk] = UNKNOWN_KEY_TEXT
    values[code] = -1
    values.update(overrides or {})
    return values


def dim_customers_rows(customers: DataFrame) -> DataFrame:
    rows = customers.select(surrogate_key("code_customer").alias("sk_customer"), *CUSTOMER_DIM_COLUMNS)
    return with_unknown_member(
        rows,
        _unknown(rows.columns, "sk_customer", "code_customer", {"dsc_customer_zip_code_prefix": UNKNOWN_KEY_TEXT}),
    )


def dim_products_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    names = categories.where(F.col("code_category").isNotNull()).select("code_category", "dsc_category_name")
    flat = products.join(names, on="code_category", how="left")
    rows = flat.select(
        surrogate_key("code_product").alias("sk_product"),
        "code_product",
        "dsc_product_name",
        "dsc_category_name",
        "dsc_unit",
    )
    return with_unknown_member(rows, _unknown(rows.columns, "sk_product", "code_product"))


def dim_shippers_rows(shippers: DataFrame) -> DataFrame:
    rows = shippers.select(surrogate_key("code_shipper").alias("sk_shipper"), "code_shipper", "dsc_shipper_name")
    return with_unknown_member(rows, _unknown(rows.columns, "sk_shipper", "code_shipper"))


def gold_dim_customers(customers: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Customer dimension from silver customers, with the unknown member."""
    return with_audit(dim_customers_rows(customers), run_ts)


def gold_dim_products(products: DataFrame, categories: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Product dimension with the category name flattened in."""
    return with_audit(dim_products_rows(products, categories), run_ts)


def gold_dim_shippers(shippers: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Shipper dimension; the phone is dropped."""
    return with_audit(dim_shippers_rows(shippers), run_ts)


def lines_per_product(lines: DataFrame) -> DataFrame:
    """One line per (order, product), NULL a value: the one with the highest id."""
    return latest_per_key(
        lines.select("code_order", "code_product", "code_order_detail", "mtr_quantity", "mtr_product_price"),
        ["code_order", "code_product"],
        ["code_order_detail"],
    )


def order_measures(kept: DataFrame) -> DataFrame:
    """Total value and number of non-NULL products of each non-NULL order.

    Aggregating, rather than a window per order, lets every task pre-reduce
    before the shuffle, so a very large order stays cheap.
    """
    return (
        kept.where(F.col("code_order").isNotNull())
        .groupBy("code_order")
        .agg(
            F.sum(line_amount("mtr_quantity", "mtr_product_price")).cast(MONEY).alias("mtr_order_total_value"),
            F.count("code_product").alias("mtr_items_per_order"),
        )
    )


def order_headers(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("code_order").isNotNull()).select(
        "code_order", "code_customer", "code_shipper", "dsc_order_date"
    )


def measured_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order, product) with the codes and measures of its order.

    A NULL order has no codes and NULL measures.
    """
    kept = lines_per_product(lines)
    # Lines without an order match nothing, so they bypass both joins: in a
    # sort-merge join every NULL key would land in the same task.
    with_order = (
        kept.where(F.col("code_order").isNotNull())
        .join(order_measures(kept), on="code_order", how="left")
        .join(order_headers(orders), on="code_order", how="left")
    )
    without_order = kept.where(F.col("code_order").isNull()).select(
        "*",
        F.lit(None).cast(MONEY).alias("mtr_order_total_value"),
        F.lit(None).cast("bigint").alias("mtr_items_per_order"),
        F.lit(None).cast("bigint").alias("code_customer"),
        F.lit(None).cast("bigint").alias("code_shipper"),
        F.lit(None).cast("timestamp").alias("dsc_order_date"),
    )
    return with_order.unionByName(without_order)


def _line_measures() -> list[Column]:
    return [
        F.col("mtr_quantity"),
        F.col("mtr_product_price").cast(MONEY).alias("mtr_product_price"),
        line_amount("mtr_quantity", "mtr_product_price").alias("mtr_prod_total_amount"),
        F.col("mtr_order_total_value"),
        allocate_evenly("mtr_order_total_value", "mtr_items_per_order").alias("mtr_order_total_value_allocated"),
        F.col("mtr_items_per_order"),
    ]


def fact_rows(lines: DataFrame, orders: DataFrame, literal_unknown: bool = False) -> DataFrame:
    """Fact rows (without audit columns) for the given silver order lines.

    Order measures are summed over the given lines only.
    """
    return measured_lines(lines, orders).select(*fact_columns(literal_unknown))


def fact_columns(literal_unknown: bool = False) -> list[Column]:
    """The fact's columns, worked out from measured lines."""
    return [
        F.col("code_order").alias("dd_code_order"),
        foreign_key("code_product", literal_unknown).alias("sk_product"),
        foreign_key("code_customer", literal_unknown).alias("sk_customer"),
        foreign_key("code_shipper", literal_unknown).alias("sk_shipper"),
        timestamp_key("dsc_order_date", literal_unknown).alias("sk_date_order"),
        *_line_measures(),
    ]


def gold_fact_order_details(
    lines: DataFrame,
    orders: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    literal_unknown: bool = False,
) -> DataFrame:
    """The sales fact of a full build from silver order lines and orders."""
    return with_audit(fact_rows(lines, orders, literal_unknown), run_ts)


def gold_dim_order_dates(orders: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Order dates with their calendar parts, under the keys the fact gives them.

    Each distinct order timestamp has one row, and a missing date has one as
    well, so every date key of the fact finds exactly one row.
    """
    dates = orders.where(F.col("dsc_order_date").isNotNull()).select("dsc_order_date").distinct()
    missing = orders.sparkSession.range(1).select(F.lit(None).cast("timestamp").alias("dsc_order_date"))
    date = F.col("dsc_order_date")
    rows = dates.unionByName(missing).select(
        timestamp_key(date).alias("sk_date_order"),
        date,
        F.to_date(date).alias("order_date"),
        F.year(date).alias("order_year"),
        F.quarter(date).alias("order_quarter"),
        F.month(date).alias("order_month"),
        (F.weekday(date) + 1).alias("order_weekday"),
    )
    return with_audit(rows, run_ts)


def gold_fact_orders(lines: DataFrame, orders: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row per order with its keys, total value and item count.

    Orders without lines have no total and no items; lines whose order has no
    header still form an order, with the keys of missing values.
    """
    joined = order_headers(orders).join(order_measures(lines_per_product(lines)), on="code_order", how="full_outer")
    rows = joined.select(
        F.col("code_order").alias("dd_code_order"),
        foreign_key("code_customer").alias("sk_customer"),
        foreign_key("code_shipper").alias("sk_shipper"),
        timestamp_key("dsc_order_date").alias("sk_date_order"),
        "mtr_order_total_value",
        F.coalesce("mtr_items_per_order", F.lit(0)).cast("bigint").alias("mtr_items_per_order"),
    )
    return with_audit(rows, run_ts)


def _look_up(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Add a dimension's key of each row's code, and whether the code was found, missing or an orphan."""
    code, key = f"code_{name}", f"sk_{name}"
    members = dimension.where(F.col(code).isNotNull() & (F.col(key) != UNKNOWN_KEY_TEXT)).select(code, key)
    status = F.when(F.col(code).isNull(), "missing").when(F.col(key).isNull(), "orphan").otherwise("found")
    return rows.join(members, on=code, how="left").withColumns(
        {f"{name}_match": status, key: F.coalesce(key, F.lit(UNKNOWN_KEY_TEXT))}
    )


def fact_from_dimensions(
    lines: DataFrame,
    orders: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    dim_shippers: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """The sales fact with its keys looked up in the dimensions.

    A code that is missing, or that its dimension lacks (an orphan), points at
    the unknown member, and the ``*_match`` columns tell which it is. So each
    key has exactly one dimension row.
    """
    rows = measured_lines(lines, orders)
    for name, dimension in (("product", dim_products), ("customer", dim_customers), ("shipper", dim_shippers)):
        rows = _look_up(rows, dimension, name)
    rows = rows.select(
        F.col("code_order").alias("dd_code_order"),
        "code_product",
        "sk_product",
        "product_match",
        "sk_customer",
        "customer_match",
        "sk_shipper",
        "shipper_match",
        timestamp_key("dsc_order_date").alias("sk_date_order"),
        *_line_measures(),
    )
    return with_audit(rows, run_ts)


def whole_key(name: str) -> Column:
    """The hashed key of a row from :func:`product_per_country` with ``short_keys``."""
    return F.coalesce(f"sk_{name}", surrogate_key(f"code_{name}"))


def _label(rows: DataFrame, dimension: DataFrame, name: str, label: str, short_keys: bool) -> DataFrame:
    """Add a column of the dimension, looked up by the hashed key."""
    key, code = f"sk_{name}", f"code_{name}"
    members = dimension.where(F.col(key).isNotNull())
    if not short_keys:
        return rows.join(members.select(key, label), on=key, how="left")
    # The unknown member's key is no hash of its code.
    hashed = F.when(F.col(key) == surrogate_key(code), F.col(code)).alias(code)
    labelled = rows.join(members.select(key, hashed, label), on=key, how="left")
    return labelled.withColumn(key, F.when(F.col(code).isNull(), F.col(key)))


def product_per_country(
    fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, keep: Sequence[str] = (), short_keys: bool = False
) -> DataFrame:
    """Product name, unit price and customer country for every fact row, after the fact columns to ``keep``.

    Two left lookups on the hashed keys; no aggregation, so the row count
    equals the fact's. A key without a dimension row shows NULL.

    With ``short_keys`` the columns ``code_product`` and ``code_customer``
    follow those to keep, and a key that is the hash of its code is NULL:
    hashes do not compress, so such rows take far less to shuffle and store.
    :func:`whole_key` gives the key back.
    """
    rows = fact.select(*dict.fromkeys(["sk_product", "sk_customer", "mtr_product_price", *keep]))
    rows = _label(rows, dim_products, "product", "dsc_product_name", short_keys)
    rows = _label(rows, dim_customers, "customer", "dsc_customer_country", short_keys)
    codes = ["code_product", "code_customer"] if short_keys else []
    return rows.select(*keep, *codes, "dsc_product_name", "mtr_product_price", "dsc_customer_country")


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish a report as a view that is evaluated each time it is read."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
