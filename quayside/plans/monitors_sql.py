"""Reference SQL (DuckDB dialect) for the monitors and history views.

Bronze tables are registered as views under their names; times are UTC.
"""

from __future__ import annotations

from quayside.entities import ALL, CUSTOMERS, ORDERS, PRODUCTS
from quayside.plans.oracle_sql import gold_ctes


def _union(template: str) -> str:
    return "\nUNION ALL\n".join(
        template.format(t=e.bronze_table, k=e.key, cols=", ".join(e.columns)) for e in ALL
    )


HIGH_WATER_MARKS_SQL = _union(
    "SELECT '{t}' AS table_name, COALESCE(max(updated_at), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark, "
    "date_trunc('second', COALESCE(max(updated_at), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS mark_seconds, "
    "count(*) AS rows FROM {t}"
)

DAILY_CHANGE_VOLUME_SQL = _union(
    "SELECT '{t}' AS table_name, r.landed_at, r.rows, COALESCE(k.keys, 0) AS keys, COALESCE(k.new_keys, 0) AS new_keys, "
    "COALESCE(k.keys, 0) - COALESCE(k.new_keys, 0) AS updated_keys, r.null_keys FROM "
    "(SELECT landed_at, count(*) AS rows, count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t} GROUP BY 1) r "
    "LEFT JOIN (SELECT landed_at, count(*) AS keys, count(*) FILTER (WHERE landed_at = first_landed) AS new_keys "
    "FROM (SELECT DISTINCT {k}, landed_at, min(landed_at) OVER (PARTITION BY {k}) AS first_landed FROM {t} "
    "WHERE {k} IS NOT NULL) GROUP BY 1) k ON r.landed_at = k.landed_at"
)

REPLAYED_DUPLICATE_ROWS_SQL = _union(
    "SELECT '{t}' AS table_name, COALESCE(sum(n), 0) AS rows, count(*) AS distinct_rows, "
    "COALESCE(sum(n), 0) - count(*) AS extra_copies, count(*) FILTER (WHERE n > 1) AS repeated_groups "
    "FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t})"
)

NULL_BUSINESS_KEYS_SQL = _union(
    "SELECT '{t}' AS table_name, COALESCE(sum(n), 0) AS null_key_rows, count(*) AS null_key_distinct, "
    "max(landed_at) AS latest_landed_at FROM (SELECT landed_at, count(*) AS n FROM {t} WHERE {k} IS NULL "
    "GROUP BY ALL_COLUMNS_{t})"
)

UNEXTRACTABLE_CHANGES_SQL = _union(
    "SELECT '{t}' AS table_name, reason, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys FROM "
    "(SELECT {k}, CASE WHEN updated_at IS NULL THEN 'null_updated_at' "
    "WHEN updated_at <= TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'at_or_before_floor' END AS reason FROM {t}) "
    "WHERE reason IS NOT NULL GROUP BY reason"
)

_DUE = (
    "CASE WHEN updated_at < TIMESTAMPTZ '2024-01-02 01:00:00+00' THEN TIMESTAMPTZ '2024-01-02 01:00:00+00' "
    "ELSE (date_trunc('day', (updated_at AT TIME ZONE 'UTC') - INTERVAL 1 HOUR) "
    "+ INTERVAL 1 DAY + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' END"
)

LATE_ARRIVALS_SQL = _union(
    "SELECT '{t}' AS table_name, landed_at, count(*) AS late_rows, "
    "max(CAST(floor((epoch_us(landed_at) - epoch_us(due)) / 86400000000) AS BIGINT)) AS max_days_late "
    f"FROM (SELECT landed_at, {_DUE} AS due FROM {{t}} WHERE updated_at IS NOT NULL) WHERE landed_at > due "
    "GROUP BY landed_at"
)

MISSED_SILVER_CHANGES_SQL = _union(
    "SELECT '{t}' AS table_name, landed_at, count(*) AS missed_rows, count(DISTINCT {k}) AS missed_keys FROM {t} "
    "WHERE landed_at > TIMESTAMPTZ '2024-01-02 01:00:00+00' AND landed_at <= TIMESTAMPTZ '2024-12-31 01:00:00+00' "
    "AND updated_at IS NOT NULL AND updated_at <= landed_at - INTERVAL 23 HOUR GROUP BY landed_at"
)

KEY_VERSION_COUNTS_SQL = _union(
    "SELECT '{t}' AS table_name, versions, count(*) AS keys FROM (SELECT {k}, count(*) AS versions FROM "
    "(SELECT DISTINCT {cols} FROM {t} WHERE {k} IS NOT NULL) GROUP BY 1) GROUP BY versions"
)

SAME_TIME_CONFLICTS_SQL = _union(
    "SELECT '{t}' AS table_name, {k} AS key_value, updated_at, count(*) AS versions FROM "
    "(SELECT DISTINCT {cols} FROM {t} WHERE {k} IS NOT NULL AND updated_at IS NOT NULL) v "
    "WHERE updated_at = (SELECT max(updated_at) FROM {t} x WHERE x.{k} = v.{k}) "
    "GROUP BY {k}, updated_at HAVING count(*) > 1"
)


def _expand_all_columns(sql: str) -> str:
    for e in ALL:
        sql = sql.replace(f"ALL_COLUMNS_{e.bronze_table}", ", ".join([*e.columns, "landed_at"]))
    return sql


REPLAYED_DUPLICATE_ROWS_SQL = _expand_all_columns(REPLAYED_DUPLICATE_ROWS_SQL)
NULL_BUSINESS_KEYS_SQL = _expand_all_columns(NULL_BUSINESS_KEYS_SQL)

COUNTRY_SPELLING_VARIANTS_SQL = gold_ctes() + """
SELECT lower(trim(dsc_customer_country)) AS country_norm, count(DISTINCT dsc_customer_country) AS spellings,
       count(*) AS customers
FROM silver_customers WHERE dsc_customer_country IS NOT NULL GROUP BY 1 HAVING count(DISTINCT dsc_customer_country) >= 2"""

ORPHAN_REFERENCES_SQL = gold_ctes() + """
SELECT 'order_details.code_order' AS relation, code_order AS missing_key, count(*) AS referencing_rows
FROM silver_order_details WHERE code_order IS NOT NULL AND code_order NOT IN (SELECT code_order FROM silver_orders WHERE code_order IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_details.code_product', code_product, count(*) FROM silver_order_details
WHERE code_product IS NOT NULL AND code_product NOT IN (SELECT code_product FROM silver_products WHERE code_product IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'orders.code_customer', code_customer, count(*) FROM silver_orders
WHERE code_customer IS NOT NULL AND code_customer NOT IN (SELECT code_customer FROM silver_customers WHERE code_customer IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'orders.code_shipper', code_shipper, count(*) FROM silver_orders
WHERE code_shipper IS NOT NULL AND code_shipper NOT IN (SELECT code_shipper FROM silver_shippers WHERE code_shipper IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'products.code_category', code_category, count(*) FROM silver_products
WHERE code_category IS NOT NULL AND code_category NOT IN (SELECT code_category FROM silver_categories WHERE code_category IS NOT NULL) GROUP BY 2"""


def _quality_sql() -> str:
    from quayside.plans.monitors import QUALITY_CHECKS

    parts = []
    for table, checks in QUALITY_CHECKS.items():
        for col, check in checks:
            if check == "not_null":
                failures = f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
            else:
                failures = (
                    f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                    f"GROUP BY 1 HAVING count(*) > 1))"
                )
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{check}' AS check_name, "
                f"{failures} AS failures, {failures} = 0 AS passed"
            )
    return gold_ctes() + "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_sql()

_AS_OF = "TIMESTAMPTZ '2024-09-30 23:59:59.999999+00'"
_C_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", *CUSTOMERS.tie_columns])

CUSTOMERS_AS_OF_SQL = f"""
SELECT CustomerID, CustomerName, ContactName, Address, City, PostalCode, Country, updated_at AS valid_since
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY {_C_ORDER}) AS rn
      FROM (SELECT DISTINCT {', '.join(CUSTOMERS.columns)} FROM bronze_customers
            WHERE CustomerID IS NOT NULL AND updated_at IS NOT NULL AND updated_at <= {_AS_OF} AND landed_at <= {_AS_OF}))
WHERE rn = 1"""

_ATTRS = CUSTOMERS.columns[:7]
_SCD_ORDER = "updated_at, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _ATTRS[1:])

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT {', '.join(_ATTRS)}, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       row_number() OVER w AS version_no
FROM (SELECT DISTINCT {', '.join(_ATTRS)}, updated_at FROM bronze_customers
      WHERE CustomerID IS NOT NULL AND updated_at IS NOT NULL)
WINDOW w AS (PARTITION BY CustomerID ORDER BY {_SCD_ORDER})"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT ProductID, updated_at AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END AS pct_change
FROM (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n
      FROM (SELECT ProductID, updated_at, max(Price) AS price FROM bronze_products
            WHERE ProductID IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY ProductID ORDER BY updated_at))
WHERE n > 1 AND price IS DISTINCT FROM old_price"""

_SOLD = {
    "before": "s.sold >= c.changed_at - INTERVAL 28 DAYS AND s.sold < c.changed_at",
    "after": "s.sold >= c.changed_at AND s.sold < c.changed_at + INTERVAL 28 DAYS",
}
PRICE_CHANGE_EFFECT_SQL = gold_ctes() + f"""
SELECT c.ProductID, c.changed_at, c.old_price, c.new_price,
       {", ".join(f"COALESCE(sum(s.quantity) FILTER (WHERE {when}), 0) AS units_{side}" for side, when in _SOLD.items())},
       {", ".join(f"count(DISTINCT s.code_order) FILTER (WHERE {when}) AS orders_{side}" for side, when in _SOLD.items())}
FROM ({PRODUCT_PRICE_HISTORY_SQL}) c
LEFT JOIN (SELECT l.code_product, l.code_order, l.mtr_quantity AS quantity, o.dsc_order_date AS sold
           FROM silver_order_details l JOIN silver_orders o ON l.code_order = o.code_order
           WHERE o.dsc_order_date IS NOT NULL) s ON s.code_product = c.ProductID
GROUP BY ALL"""

_L = "OrderDetailID, OrderID, ProductID, Quantity, created_at, updated_at"
_P_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in PRODUCTS.tie_columns)

ORDER_LINE_PRICE_AS_OF_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderDetailID ORDER BY updated_at DESC NULLS LAST,
         OrderID DESC NULLS LAST, ProductID DESC NULLS LAST, Quantity DESC NULLS LAST, created_at DESC NULLS LAST) rn
         FROM (SELECT DISTINCT {_L} FROM bronze_order_details)) WHERE rn = 1),
pv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductID, updated_at ORDER BY {_P_TIE}) rn
         FROM (SELECT DISTINCT {', '.join(PRODUCTS.columns)} FROM bronze_products
               WHERE ProductID IS NOT NULL AND updated_at IS NOT NULL)) WHERE rn = 1)
SELECT l.OrderDetailID AS code_order_detail, l.OrderID AS code_order, l.ProductID AS code_product,
       l.Quantity AS mtr_quantity, l.updated_at AS line_time,
       (SELECT arg_max_null(Price, updated_at) FROM pv WHERE pv.ProductID = l.ProductID AND pv.updated_at <= l.updated_at) AS price_as_of,
       CAST(l.Quantity * (SELECT arg_max_null(Price, updated_at) FROM pv WHERE pv.ProductID = l.ProductID AND pv.updated_at <= l.updated_at) AS DECIMAL(38,9)) AS amount_as_of
FROM lines l"""

_O_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in ORDERS.tie_columns)

ORDER_REVISIONS_SQL = f"""
SELECT OrderID, count(*) AS versions, arg_min_null(ShipperID, n) AS first_shipper, arg_max_null(ShipperID, n) AS last_shipper,
       bool_or(n > 1 AND ShipperID IS DISTINCT FROM prev_shipper) AS shipper_changed,
       bool_or(n > 1 AND OrderDate IS DISTINCT FROM prev_date) AS date_changed, max(updated_at) AS last_change
FROM (SELECT *, row_number() OVER w AS n, lag(ShipperID) OVER w AS prev_shipper, lag(OrderDate) OVER w AS prev_date
      FROM (SELECT DISTINCT {', '.join(ORDERS.columns)} FROM bronze_orders WHERE OrderID IS NOT NULL AND updated_at IS NOT NULL)
      WINDOW w AS (PARTITION BY OrderID ORDER BY updated_at, {_O_TIE}))
GROUP BY OrderID HAVING count(*) >= 2"""
