"""Sales reports over the gold star schema.

Reports pre-aggregate the fact to the grain they need (usually one row per
order and group) before looking up dimensions, so joins see reduced rows,
every aggregate combines partially before its shuffle, and a hot key (the
guest customer, the best-selling product) only adds one partial row per
task. Distinct order counts come from that per-order pre-aggregation, not
from a distinct aggregate over the raw fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import MONEY
from quayside.functions.text import normalize_country
from quayside.functions.time import month_start
from quayside.plans.oracle_sql import gold_ctes

TOP_PRODUCTS = 5


def _customer_country(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.where(F.col("sk_customer").isNotNull()).select(
        "sk_customer", normalize_country("dsc_customer_country").alias("country_norm")
    )


def _per_order(fact: DataFrame, *group: str) -> DataFrame:
    """Fact measures summed per (group..., order), one row per order and group."""
    return fact.groupBy(*group, "dd_code_order").agg(
        F.sum("mtr_prod_total_amount").alias("revenue"),
        F.sum("mtr_quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def _roll_up(per_order: DataFrame, *group: str) -> DataFrame:
    return per_order.groupBy(*group).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count("dd_code_order").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def revenue_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, units, orders and lines per normalised customer country."""
    per_order = _per_order(fact, "sk_customer")
    with_country = per_order.join(_customer_country(dim_customers), on="sk_customer", how="left")
    return _roll_up(with_country, "country_norm").select("country_norm", "revenue", "units", "orders", "lines")


def revenue_by_product(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, units and orders per fact product, with the product's name."""
    totals = _roll_up(_per_order(fact, "sk_product"), "sk_product")
    names = dim_products.where(F.col("sk_product").isNotNull()).select(
        "sk_product", "code_product", F.col("dsc_product_name").alias("product_name")
    )
    return totals.join(names, on="sk_product", how="left").select(
        "sk_product", "code_product", "product_name", "revenue", "units", "orders"
    )


def revenue_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, units and distinct products per category name."""
    per_product = fact.groupBy("sk_product").agg(
        F.sum("mtr_prod_total_amount").alias("revenue"), F.sum("mtr_quantity").alias("units")
    )
    category = dim_products.where(F.col("sk_product").isNotNull()).select(
        "sk_product", F.col("dsc_category_name").alias("category")
    )
    return (
        per_product.join(category, on="sk_product", how="left")
        .groupBy("category")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.count("sk_product").alias("products"),
        )
    )


def revenue_by_shipper(fact: DataFrame, dim_shippers: DataFrame) -> DataFrame:
    """Revenue, orders and lines per fact shipper, with the shipper's name."""
    totals = _roll_up(_per_order(fact, "sk_shipper"), "sk_shipper")
    names = dim_shippers.where(F.col("sk_shipper").isNotNull()).select(
        "sk_shipper", F.col("dsc_shipper_name").alias("shipper_name")
    )
    return totals.join(names, on="sk_shipper", how="left").select(
        "sk_shipper", "shipper_name", "revenue", "orders", "lines"
    )


def monthly_revenue(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, orders and units per calendar month of the order date."""
    per_order = _per_order(fact)
    dates = orders.where(F.col("code_order").isNotNull()).select(
        F.col("code_order").alias("dd_code_order"), month_start("dsc_order_date").alias("month")
    )
    dated = per_order.join(dates, on="dd_code_order", how="left")
    return _roll_up(dated, "month").select("month", "revenue", "orders", "units")


def top_products_per_country(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The five products with the most revenue in each customer country.

    The rank filter lets Spark keep only the top rows of each country in
    every task before the shuffle, so a large country stays cheap.
    """
    per_pair = fact.groupBy("sk_customer", "sk_product").agg(F.sum("mtr_prod_total_amount").alias("revenue"))
    with_country = per_pair.join(_customer_country(dim_customers), on="sk_customer", how="left")
    totals = (
        with_country.groupBy("country_norm", "sk_product")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    order = Window.partitionBy("country_norm").orderBy(F.desc("revenue"), F.asc("sk_product"))
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PRODUCTS)
    names = dim_products.where(F.col("sk_product").isNotNull()).select(
        "sk_product", F.col("dsc_product_name").alias("product_name")
    )
    return top.join(names, on="sk_product", how="left").select(
        "country_norm", F.col("rank").cast("int").alias("rank"), "sk_product", "product_name", "revenue"
    )


def customer_lifetime_value(fact: DataFrame, orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and first and last order per customer."""
    per_order = _per_order(fact, "sk_customer")
    dates = orders.where(F.col("code_order").isNotNull()).select(
        F.col("code_order").alias("dd_code_order"), "dsc_order_date"
    )
    dated = per_order.join(dates, on="dd_code_order", how="left")
    per_customer = dated.groupBy("sk_customer").agg(
        F.count("dd_code_order").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("dsc_order_date").alias("first_order"),
        F.max("dsc_order_date").alias("last_order"),
    )
    codes = dim_customers.where(F.col("sk_customer").isNotNull()).select("sk_customer", "code_customer")
    avg = F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
    return per_customer.join(codes, on="sk_customer", how="left").select(
        "sk_customer", "code_customer", "orders", "revenue", avg.alias("avg_order_value"), "first_order", "last_order"
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each number of distinct products, and their units."""
    per_order = _per_order(fact).where(F.col("dd_code_order").isNotNull())
    return per_order.groupBy(F.col("lines").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    )


def product_pairs_in_orders(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    Baskets are the distinct non-NULL products of each non-NULL order.
    Products in fewer than ``min_orders`` orders cannot be in a qualifying
    pair and are pruned before pairing. Pairs are formed per order by a
    self-join on the order key (one shuffle, reused by both sides) and
    counted with partial aggregation, so the best seller's many pairs are
    combined in every task before the shuffle.
    """
    baskets = (
        lines.where(F.col("code_order").isNotNull() & F.col("code_product").isNotNull())
        .select("code_order", "code_product")
        .distinct()
    )
    support = baskets.groupBy("code_product").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("code_product"), on="code_product", how="left_semi")
    a = kept.select("code_order", F.col("code_product").alias("product_a"))
    b = kept.select("code_order", F.col("code_product").alias("product_b"))
    pairs = (
        a.join(b, on="code_order")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    sa = frequent.select(F.col("code_product").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = frequent.select(F.col("code_product").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(sa, on="product_a").join(sb, on="product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


def repeat_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per first-order month, and the share who ordered in a later month."""
    dated = orders.where(F.col("code_customer").isNotNull() & F.col("dsc_order_date").isNotNull())
    per_customer = dated.groupBy("code_customer").agg(
        F.min(month_start("dsc_order_date")).alias("cohort"),
        F.max(month_start("dsc_order_date")).alias("last_month"),
    )
    return per_customer.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("last_month") > F.col("cohort")).alias("returning"),
    ).withColumn("rate", F.col("returning").cast("double") / F.col("customers"))


def product_performance_monthly(fact: DataFrame, orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly sales and customers of each product, their growth, and its share and rank within its category.

    Sales first shrink to one row per product, month and customer, then to one
    per product and month; only these few rows are compared with each other.
    """
    dates = orders.where(F.col("code_order").isNotNull() & F.col("dsc_order_date").isNotNull()).select(
        F.col("code_order").alias("dd_code_order"), "code_customer", month_start("dsc_order_date").alias("month")
    )
    per_customer = (
        _per_order(fact.where(F.col("dd_code_order").isNotNull()), "sk_product")
        .join(dates, on="dd_code_order")
        .groupBy("sk_product", "month", "code_customer")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"))
    )
    monthly = per_customer.groupBy("sk_product", "month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("orders").alias("orders"),
        F.count("code_customer").alias("customers"),
    )
    names = dim_products.where(F.col("sk_product").isNotNull()).select(
        "sk_product", F.col("dsc_product_name").alias("product_name"), F.col("dsc_category_name").alias("category")
    )
    by_month = Window.partitionBy("sk_product").orderBy("month")
    category = Window.partitionBy("category", "month")
    follows = F.lag("month").over(by_month) == F.col("month") - F.expr("INTERVAL 1 MONTH")
    ratio = lambda of: F.when(of != 0, F.col("revenue").cast("double") / of.cast("double"))
    return monthly.join(names, on="sk_product", how="left").select(
        "sk_product", "month", "product_name", "category", "revenue", "units", "orders", "customers",
        (ratio(F.when(follows, F.lag("revenue").over(by_month))) - 1).alias("growth"),
        ratio(F.sum("revenue").over(category)).alias("category_share"),
        F.when(F.col("revenue").isNotNull(), F.rank().over(category.orderBy(F.desc_nulls_last("revenue"))))
        .cast("bigint").alias("category_rank"),
    )


def revenue_by_country_at_order(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Revenue, orders and lines by the customer's country when ordering and today's.

    ``addresses`` holds each customer's countries with the time in which they
    held (:func:`quayside.plans.history.country_intervals`), so an order
    matches one at most.
    """
    headers = orders.where(F.col("code_order").isNotNull()).select(
        F.col("code_order").alias("dd_code_order"), "code_customer", "dsc_order_date"
    )
    sales = _per_order(fact).join(headers, on="dd_code_order", how="left")
    # Sales without a customer have no country; they skip the lookups, where all would meet in one task.
    known = F.col("code_customer").isNotNull()
    today = customers.where(known).select("code_customer", normalize_country("dsc_customer_country").alias("country_now"))
    date = F.col("dsc_order_date")
    held = (
        (F.col("code_customer") == F.col("address_of"))
        & (F.col("valid_from").isNull() | (date >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (date < F.col("valid_to")))
        & date.isNotNull()
    )
    placed = sales.where(known).join(today, on="code_customer", how="left").join(
        addresses.withColumnRenamed("code_customer", "address_of"), held, "left"
    )
    rows = placed.withColumn("country_then", normalize_country("country")).unionByName(
        sales.where(~known), allowMissingColumns=True
    )
    return _roll_up(rows, "country_then", "country_now").select("country_then", "country_now", "revenue", "orders", "lines")


# Reference SQL (DuckDB) ---------------------------------------------------------

_NORM = "lower(trim(c.dsc_customer_country))"

REVENUE_BY_COUNTRY_SQL = gold_ctes() + f"""
SELECT {_NORM} AS country_norm, CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(f.mtr_quantity) AS BIGINT) AS units, count(DISTINCT f.dd_code_order) AS orders, count(*) AS lines
FROM gold_fact_order_details f LEFT JOIN gold_dim_customers c ON f.sk_customer = c.sk_customer
GROUP BY 1"""

REVENUE_BY_PRODUCT_SQL = gold_ctes() + """
SELECT f.sk_product, any_value(p.code_product) AS code_product, any_value(p.dsc_product_name) AS product_name,
       CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue, CAST(sum(f.mtr_quantity) AS BIGINT) AS units,
       count(DISTINCT f.dd_code_order) AS orders
FROM gold_fact_order_details f LEFT JOIN gold_dim_products p ON f.sk_product = p.sk_product
GROUP BY f.sk_product"""

REVENUE_BY_CATEGORY_SQL = gold_ctes() + """
SELECT p.dsc_category_name AS category, CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(f.mtr_quantity) AS BIGINT) AS units, count(DISTINCT f.sk_product) AS products
FROM gold_fact_order_details f LEFT JOIN gold_dim_products p ON f.sk_product = p.sk_product
GROUP BY 1"""

REVENUE_BY_SHIPPER_SQL = gold_ctes() + """
SELECT f.sk_shipper, any_value(s.dsc_shipper_name) AS shipper_name,
       CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
       count(DISTINCT f.dd_code_order) AS orders, count(*) AS lines
FROM gold_fact_order_details f LEFT JOIN gold_dim_shippers s ON f.sk_shipper = s.sk_shipper
GROUP BY f.sk_shipper"""

MONTHLY_REVENUE_SQL = gold_ctes() + """
SELECT date_trunc('month', o.dsc_order_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month,
       CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
       count(DISTINCT f.dd_code_order) AS orders, CAST(sum(f.mtr_quantity) AS BIGINT) AS units
FROM gold_fact_order_details f LEFT JOIN silver_orders o ON f.dd_code_order = o.code_order
GROUP BY 1"""

TOP_PRODUCTS_PER_COUNTRY_SQL = gold_ctes() + f"""
SELECT t.country_norm, CAST(t.rank AS INTEGER) AS rank, t.sk_product, p.dsc_product_name AS product_name, t.revenue
FROM (SELECT *, row_number() OVER (PARTITION BY country_norm ORDER BY revenue DESC, sk_product ASC) AS rank
      FROM (SELECT {_NORM} AS country_norm, f.sk_product,
                   CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue
            FROM gold_fact_order_details f LEFT JOIN gold_dim_customers c ON f.sk_customer = c.sk_customer
            GROUP BY 1, 2) WHERE revenue IS NOT NULL) t
LEFT JOIN gold_dim_products p ON t.sk_product = p.sk_product
WHERE t.rank <= 5"""

CUSTOMER_LIFETIME_VALUE_SQL = gold_ctes() + """
SELECT x.sk_customer, c.code_customer, x.orders, x.revenue,
       CASE WHEN x.orders > 0 THEN CAST(x.revenue AS DOUBLE) / x.orders END AS avg_order_value,
       x.first_order, x.last_order
FROM (SELECT f.sk_customer, count(DISTINCT f.dd_code_order) AS orders,
             CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
             min(o.dsc_order_date) AS first_order, max(o.dsc_order_date) AS last_order
      FROM gold_fact_order_details f LEFT JOIN silver_orders o ON f.dd_code_order = o.code_order
      GROUP BY f.sk_customer) x
LEFT JOIN gold_dim_customers c ON x.sk_customer = c.sk_customer"""

BASKET_SIZE_DISTRIBUTION_SQL = gold_ctes() + """
SELECT basket_size, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM (SELECT dd_code_order, count(*) AS basket_size, sum(mtr_quantity) AS units
      FROM gold_fact_order_details WHERE dd_code_order IS NOT NULL GROUP BY 1)
GROUP BY 1"""

PRODUCT_PAIRS_IN_ORDERS_SQL = gold_ctes() + """
, b AS (SELECT DISTINCT code_order, code_product FROM silver_order_details
        WHERE code_order IS NOT NULL AND code_product IS NOT NULL),
s AS (SELECT code_product, count(*) AS n FROM b GROUP BY 1)
SELECT x.code_product AS product_a, y.code_product AS product_b, count(*) AS orders_together,
       any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b
FROM b x JOIN b y ON x.code_order = y.code_order AND x.code_product < y.code_product
JOIN s sa ON sa.code_product = x.code_product JOIN s sb ON sb.code_product = y.code_product
GROUP BY 1, 2 HAVING count(*) >= 2"""

REPEAT_CUSTOMER_COHORTS_SQL = gold_ctes() + """
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE last_month > cohort) AS returning,
       CAST(count(*) FILTER (WHERE last_month > cohort) AS DOUBLE) / count(*) AS rate
FROM (SELECT code_customer,
             min(date_trunc('month', dsc_order_date AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS cohort,
             max(date_trunc('month', dsc_order_date AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS last_month
      FROM silver_orders WHERE code_customer IS NOT NULL AND dsc_order_date IS NOT NULL GROUP BY 1)
GROUP BY 1"""


PRODUCT_PERFORMANCE_MONTHLY_SQL = gold_ctes() + """
, m AS (SELECT f.sk_product, date_trunc('month', o.dsc_order_date AT TIME ZONE 'UTC') AS month,
               CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue, CAST(sum(f.mtr_quantity) AS BIGINT) AS units,
               count(DISTINCT f.dd_code_order) AS orders, count(DISTINCT o.code_customer) AS customers
        FROM gold_fact_order_details f JOIN silver_orders o ON f.dd_code_order = o.code_order
        WHERE o.dsc_order_date IS NOT NULL GROUP BY 1, 2),
n AS (SELECT m.*, p.dsc_product_name AS product_name, p.dsc_category_name AS category
      FROM m LEFT JOIN gold_dim_products p ON m.sk_product = p.sk_product)
SELECT n.sk_product, n.month AT TIME ZONE 'UTC' AS month, n.product_name, n.category, n.revenue, n.units, n.orders, n.customers,
       CAST(n.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) - 1 AS growth,
       CAST(n.revenue AS DOUBLE) / nullif((SELECT CAST(sum(x.revenue) AS DOUBLE) FROM n x
           WHERE x.month = n.month AND x.category IS NOT DISTINCT FROM n.category), 0) AS category_share,
       CASE WHEN n.revenue IS NOT NULL THEN 1 + (SELECT count(*) FROM n x WHERE x.month = n.month
           AND x.category IS NOT DISTINCT FROM n.category AND x.revenue > n.revenue) END AS category_rank
FROM n LEFT JOIN m b ON b.sk_product = n.sk_product AND b.month = n.month - INTERVAL 1 MONTH"""

REVENUE_BY_COUNTRY_AT_ORDER_SQL = gold_ctes() + """
, v AS (SELECT CustomerID, updated_at, Country FROM (
          SELECT *, row_number() OVER (PARTITION BY CustomerID, updated_at ORDER BY CustomerName DESC NULLS LAST,
                 ContactName DESC NULLS LAST, Address DESC NULLS LAST, City DESC NULLS LAST, PostalCode DESC NULLS LAST,
                 Country DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
          FROM bronze_customers WHERE CustomerID IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
o AS (SELECT o.code_order, lower(trim(c.dsc_customer_country)) AS country_now,
             (SELECT lower(trim(v.Country)) FROM v WHERE v.CustomerID = o.code_customer AND o.dsc_order_date IS NOT NULL
              ORDER BY v.updated_at <= o.dsc_order_date DESC,
                       abs(epoch_us(v.updated_at) - epoch_us(o.dsc_order_date)) LIMIT 1) AS country_then
      FROM silver_orders o LEFT JOIN silver_customers c ON c.code_customer = o.code_customer)
SELECT country_then, country_now, CAST(sum(f.mtr_prod_total_amount) AS DECIMAL(38,9)) AS revenue,
       count(DISTINCT f.dd_code_order) AS orders, count(*) AS lines
FROM gold_fact_order_details f LEFT JOIN o ON o.code_order = f.dd_code_order GROUP BY 1, 2"""
