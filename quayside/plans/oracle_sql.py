"""Reference SQL (DuckDB dialect) for the silver and gold models.

Each constant states, over the bronze tables registered as views, what a
model returns for a full build at 2025-01-01 01:00 UTC. Tests run it in
DuckDB and compare with the Spark plans. Times are compared in UTC.
"""

from __future__ import annotations

from quayside.entities import ALL, CATEGORIES, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS, Entity

RUN_TS_SQL = "TIMESTAMPTZ '2025-01-01 01:00:00+00'"


def latest_sql(entity: Entity, source: str | None = None) -> str:
    cols = ", ".join(entity.columns)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", *entity.tie_columns])
    src = source or entity.bronze_table
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {entity.key} "
        f"ORDER BY {order}) AS rn FROM (SELECT DISTINCT {cols} FROM {src})) WHERE rn = 1"
    )


def silver_sql(entity: Entity) -> str:
    renamed = ", ".join(f"{a} AS {b}" for a, b in entity.renames)
    body = f"SELECT {renamed} FROM ({latest_sql(entity)})"
    if entity is ORDER_DETAILS:
        return (
            f"SELECT l.*, p.nmb_price AS mtr_product_price, {RUN_TS_SQL} AS audit_created_at, "
            f"{RUN_TS_SQL} AS audit_updated_at FROM ({body}) l "
            f"LEFT JOIN silver_products p ON l.code_product = p.code_product"
        )
    return f"SELECT *, {RUN_TS_SQL} AS audit_created_at, {RUN_TS_SQL} AS audit_updated_at FROM ({body})"


def key_sql(expr: str) -> str:
    return f"to_base64(unhex(sha256({expr})))"


_TS_TEXT = (
    "strftime(({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN (epoch_us({c}) % 1000000 + 1000000) % 1000000 = 0 THEN '' "
    "WHEN (epoch_us({c}) % 1000000 + 1000000) % 1000 = 0 THEN '.' || lpad(CAST(((epoch_us({c}) % 1000000 + 1000000) % 1000000) // 1000 AS VARCHAR), 3, '0') "
    "ELSE '.' || lpad(CAST((epoch_us({c}) % 1000000 + 1000000) % 1000000 AS VARCHAR), 6, '0') END || '+00'"
)

DIM_CUSTOMERS_SQL = (
    f"SELECT '-1' AS sk_customer, CAST(-1 AS BIGINT) AS code_customer, 'N/A' AS dsc_customer_name, "
    f"'N/A' AS dsc_customer_contact_name, 'N/A' AS dsc_customer_address, 'N/A' AS dsc_customer_city, "
    f"'-1' AS dsc_customer_zip_code_prefix, 'N/A' AS dsc_customer_country, "
    f"{RUN_TS_SQL} AS audit_created_at, {RUN_TS_SQL} AS audit_updated_at "
    f"UNION ALL SELECT {key_sql('CAST(code_customer AS VARCHAR)')}, code_customer, dsc_customer_name, "
    f"dsc_customer_contact_name, dsc_customer_address, dsc_customer_city, dsc_customer_zip_code_prefix, "
    f"dsc_customer_country, audit_created_at, audit_updated_at FROM silver_customers"
)

DIM_PRODUCTS_SQL = (
    f"SELECT '-1' AS sk_product, CAST(-1 AS BIGINT) AS code_product, 'N/A' AS dsc_product_name, "
    f"'N/A' AS dsc_category_name, 'N/A' AS dsc_unit, {RUN_TS_SQL} AS audit_created_at, "
    f"{RUN_TS_SQL} AS audit_updated_at "
    f"UNION ALL SELECT {key_sql('CAST(p.code_product AS VARCHAR)')}, p.code_product, p.dsc_product_name, "
    f"c.dsc_category_name, p.dsc_unit, p.audit_created_at, p.audit_updated_at FROM silver_products p "
    f"LEFT JOIN silver_categories c ON p.code_category = c.code_category"
)

DIM_SHIPPERS_SQL = (
    f"SELECT '-1' AS sk_shipper, CAST(-1 AS BIGINT) AS code_shipper, 'N/A' AS dsc_shipper_name, "
    f"{RUN_TS_SQL} AS audit_created_at, {RUN_TS_SQL} AS audit_updated_at "
    f"UNION ALL SELECT {key_sql('CAST(code_shipper AS VARCHAR)')}, code_shipper, dsc_shipper_name, "
    f"audit_created_at, audit_updated_at FROM silver_shippers"
)

# Exact half-away-from-zero division of a decimal(38,9) total by a count.
_ALLOCATED = (
    "CASE WHEN om.items = 0 OR om.total IS NULL THEN NULL ELSE "
    "CAST(sign(om.total) * ((2 * CAST(abs(om.total) * 1000000000 AS HUGEINT) + om.items) // (2 * om.items)) "
    "AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) END"
)


def fact_sql(
    lines: str = "silver_order_details",
    orders: str = "silver_orders",
    literal_unknown: bool = False,
    run_ts: str = RUN_TS_SQL,
) -> str:
    def fk(expr: str) -> str:
        if literal_unknown:
            return f"CASE WHEN {expr} IS NULL THEN '-1' ELSE {key_sql(f'CAST({expr} AS VARCHAR)')} END"
        return key_sql(f"COALESCE(CAST({expr} AS VARCHAR), '-1')")

    ts_text = _TS_TEXT.format(c="o.dsc_order_date")
    if literal_unknown:
        date_key = f"CASE WHEN o.dsc_order_date IS NULL THEN '-1' ELSE {key_sql(ts_text)} END"
    else:
        date_key = key_sql(f"COALESCE({ts_text}, '-1')")
    return f"""
SELECT d.code_order AS dd_code_order,
       {fk('d.code_product')} AS sk_product,
       {fk('o.code_customer')} AS sk_customer,
       {fk('o.code_shipper')} AS sk_shipper,
       {date_key} AS sk_date_order,
       d.mtr_quantity,
       d.mtr_product_price,
       CAST(d.mtr_quantity * d.mtr_product_price AS DECIMAL(38,9)) AS mtr_prod_total_amount,
       om.total AS mtr_order_total_value,
       CAST({_ALLOCATED} AS DECIMAL(38,9)) AS mtr_order_total_value_allocated,
       om.items AS mtr_items_per_order,
       {run_ts} AS audit_created_at, {run_ts} AS audit_updated_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY code_order, code_product
      ORDER BY code_order_detail DESC NULLS LAST) rn FROM {lines}) WHERE rn = 1) d
LEFT JOIN (SELECT * FROM {orders} WHERE code_order IS NOT NULL) o ON d.code_order = o.code_order
LEFT JOIN (SELECT code_order, CAST(sum(mtr_quantity * mtr_product_price) AS DECIMAL(38,9)) AS total,
                  count(code_product) AS items
           FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY code_order, code_product
                 ORDER BY code_order_detail DESC NULLS LAST) rn FROM {lines}) WHERE rn = 1)
           WHERE code_order IS NOT NULL GROUP BY code_order) om ON d.code_order = om.code_order
"""


def gold_ctes(literal_unknown: bool = False) -> str:
    """WITH clause defining every silver and gold table of a full build."""
    parts = [
        f"{e.silver_table} AS MATERIALIZED ({silver_sql(e)})" for e in (CATEGORIES, CUSTOMERS, PRODUCTS, SHIPPERS, ORDERS)
    ]
    parts.append(f"silver_order_details AS MATERIALIZED ({silver_sql(ORDER_DETAILS)})")
    parts.append(f"gold_dim_customers AS MATERIALIZED ({DIM_CUSTOMERS_SQL})")
    parts.append(f"gold_dim_products AS MATERIALIZED ({DIM_PRODUCTS_SQL})")
    parts.append(f"gold_dim_shippers AS MATERIALIZED ({DIM_SHIPPERS_SQL})")
    parts.append(f"gold_fact_order_details AS MATERIALIZED ({fact_sql(literal_unknown=literal_unknown)})")
    return "WITH " + ",\n".join(parts) + "\n"


PRODUCT_PER_COUNTRY_BODY = (
    "SELECT p.dsc_product_name, f.mtr_product_price, c.dsc_customer_country "
    "FROM gold_fact_order_details f "
    "LEFT JOIN gold_dim_products p ON f.sk_product = p.sk_product "
    "LEFT JOIN gold_dim_customers c ON f.sk_customer = c.sk_customer"
)

SILVER_SQL = {e.silver_table: gold_ctes() + f"SELECT * FROM {e.silver_table}" for e in ALL}
GOLD_DIM_CUSTOMERS_SQL = gold_ctes() + "SELECT * FROM gold_dim_customers"
GOLD_DIM_PRODUCTS_SQL = gold_ctes() + "SELECT * FROM gold_dim_products"
GOLD_DIM_SHIPPERS_SQL = gold_ctes() + "SELECT * FROM gold_dim_shippers"
GOLD_FACT_ORDER_DETAILS_SQL = gold_ctes() + "SELECT * FROM gold_fact_order_details"
PRODUCT_PER_COUNTRY_SQL = gold_ctes() + PRODUCT_PER_COUNTRY_BODY
PRODUCT_PER_COUNTRY_LITERAL_UNKNOWN_SQL = gold_ctes(literal_unknown=True) + PRODUCT_PER_COUNTRY_BODY

GOLD_DIM_ORDER_DATES_SQL = gold_ctes() + f"""
SELECT {key_sql(f"COALESCE({_TS_TEXT.format(c='dsc_order_date')}, '-1')")} AS sk_date_order, dsc_order_date,
       CAST(dsc_order_date AT TIME ZONE 'UTC' AS DATE) AS order_date,
       year(dsc_order_date AT TIME ZONE 'UTC') AS order_year, quarter(dsc_order_date AT TIME ZONE 'UTC') AS order_quarter,
       month(dsc_order_date AT TIME ZONE 'UTC') AS order_month, isodow(dsc_order_date AT TIME ZONE 'UTC') AS order_weekday,
       {RUN_TS_SQL} AS audit_created_at, {RUN_TS_SQL} AS audit_updated_at
FROM (SELECT dsc_order_date FROM silver_orders UNION SELECT NULL)"""

# Order measures repeat on every fact row of an order.
GOLD_FACT_ORDERS_SQL = gold_ctes() + f"""
SELECT code_order AS dd_code_order,
       {key_sql("COALESCE(CAST(o.code_customer AS VARCHAR), '-1')")} AS sk_customer,
       {key_sql("COALESCE(CAST(o.code_shipper AS VARCHAR), '-1')")} AS sk_shipper,
       {key_sql(f"COALESCE({_TS_TEXT.format(c='o.dsc_order_date')}, '-1')")} AS sk_date_order,
       f.total AS mtr_order_total_value, COALESCE(f.items, 0) AS mtr_items_per_order,
       {RUN_TS_SQL} AS audit_created_at, {RUN_TS_SQL} AS audit_updated_at
FROM (SELECT code_order FROM silver_orders UNION SELECT code_order FROM silver_order_details)
LEFT JOIN silver_orders o USING (code_order)
LEFT JOIN (SELECT dd_code_order AS code_order, any_value(mtr_order_total_value) AS total,
                  any_value(mtr_items_per_order) AS items
           FROM gold_fact_order_details GROUP BY 1) f USING (code_order)
WHERE code_order IS NOT NULL"""


def _looked_up(name: str, code: str) -> str:
    return (
        f"COALESCE({name}.sk_{name}, '-1') AS sk_{name}, CASE WHEN {code} IS NULL THEN 'missing' "
        f"WHEN {name}.sk_{name} IS NULL THEN 'orphan' ELSE 'found' END AS {name}_match"
    )


def _members(name: str, code: str) -> str:
    return f"LEFT JOIN (SELECT * FROM gold_dim_{name}s WHERE sk_{name} <> '-1') {name} ON {name}.code_{name} = {code}"


FACT_FROM_DIMENSIONS_SQL = gold_ctes() + f"""
SELECT f.dd_code_order, l.code_product, {_looked_up("product", "l.code_product")},
       {_looked_up("customer", "o.code_customer")}, {_looked_up("shipper", "o.code_shipper")},
       f.* EXCLUDE (dd_code_order, sk_product, sk_customer, sk_shipper)
FROM (SELECT DISTINCT code_order, code_product FROM silver_order_details) l
JOIN gold_fact_order_details f ON f.dd_code_order IS NOT DISTINCT FROM l.code_order
     AND f.sk_product = {key_sql("COALESCE(CAST(l.code_product AS VARCHAR), '-1')")}
LEFT JOIN silver_orders o ON o.code_order = l.code_order
{_members("product", "l.code_product")} {_members("customer", "o.code_customer")} {_members("shipper", "o.code_shipper")}"""
