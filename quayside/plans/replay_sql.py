"""Reference SQL (DuckDB dialect) for the two-night incremental scenarios.

Night 1 (loads up to 2024-07-01 01:00, run 02:00) is a full build; night 2
(loads up to 2024-07-02 01:00, run 02:00) upserts a delta: matching
non-NULL keys are replaced keeping audit_created_at, other rows inserted.
"""

from __future__ import annotations

from quayside.entities import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, Entity
from quayside.plans.oracle_sql import fact_sql, key_sql, latest_sql

LOAD_1 = "TIMESTAMPTZ '2024-07-01 01:00:00+00'"
RUN_1 = "TIMESTAMPTZ '2024-07-01 02:00:00+00'"
LOAD_2 = "TIMESTAMPTZ '2024-07-02 01:00:00+00'"
RUN_2 = "TIMESTAMPTZ '2024-07-02 02:00:00+00'"


def _renamed(entity: Entity, source: str) -> str:
    cols = ", ".join(f"{a} AS {b}" for a, b in entity.renames)
    return f"SELECT {cols} FROM ({latest_sql(entity, source)})"


def _upsert(target: str, delta: str, keys: list[str], run: str) -> str:
    on = " AND ".join(f"d.{k} = t.{k}" for k in keys)
    present = " AND ".join(f"d.{k} IS NOT NULL" for k in keys)
    t_present = " AND ".join(f"t.{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT d.* REPLACE (COALESCE(t.audit_created_at, {run}) AS audit_created_at, {run} AS audit_updated_at) "
        f"FROM {delta} d LEFT JOIN (SELECT * FROM {target} t WHERE {t_present}) t ON {on} "
        f"UNION ALL SELECT t.* FROM {target} t WHERE NOT EXISTS "
        f"(SELECT 1 FROM {delta} d WHERE {present} AND {on})"
    )


def _silver_two_nights(entity: Entity, prefix: str, priced_by: str | None = None, cursor: str = "time") -> list[str]:
    """CTEs {prefix}1 (after night 1) and {prefix}2 (after night 2)."""
    b1 = f"(SELECT * FROM {entity.bronze_table} WHERE landed_at <= {LOAD_1})"
    if cursor == "batch":
        b2 = (
            f"(SELECT * FROM {entity.bronze_table} WHERE landed_at <= {LOAD_2} AND landed_at NOT IN "
            f"(SELECT landed_at FROM {entity.bronze_table} WHERE landed_at <= {LOAD_1}))"
        )
    else:
        b2 = (
            f"(SELECT * FROM {entity.bronze_table} WHERE landed_at <= {LOAD_2} AND updated_at > "
            f"(SELECT COALESCE(max(audit_updated_at), TIMESTAMPTZ '2000-01-01 00:00:00+00') FROM {prefix}1))"
        )
    ctes = []
    for n, src, run in ((1, b1, RUN_1), (2, b2, RUN_2)):
        rows = _renamed(entity, src)
        if priced_by:
            rows = (
                f"SELECT l.*, p.nmb_price AS mtr_product_price FROM ({rows}) l "
                f"LEFT JOIN {priced_by}{n} p ON l.code_product = p.code_product"
            )
        stamped = f"SELECT *, {run} AS audit_created_at, {run} AS audit_updated_at FROM ({rows})"
        if n == 1:
            ctes.append(f"{prefix}1 AS MATERIALIZED ({stamped})")
        else:
            ctes.append(f"{prefix}d AS MATERIALIZED ({stamped})")
            ctes.append(f"{prefix}2 AS MATERIALIZED ({_upsert(f'{prefix}1', f'{prefix}d', [entity.silver_key], RUN_2)})")
    return ctes


SILVER_CUSTOMERS_INCREMENTAL_SQL = "WITH " + ",\n".join(_silver_two_nights(CUSTOMERS, "c")) + "\nSELECT * FROM c2"
SILVER_CUSTOMERS_BATCH_CURSOR_SQL = (
    "WITH " + ",\n".join(_silver_two_nights(CUSTOMERS, "c", cursor="batch")) + "\nSELECT * FROM c2"
)


def _fact_two_nights(order_scope: bool, cursor: str = "time", literal_unknown: bool = False) -> str:
    ctes = _silver_two_nights(PRODUCTS, "p", cursor=cursor) + _silver_two_nights(ORDERS, "o", cursor=cursor)
    ctes += _silver_two_nights(ORDER_DETAILS, "l", priced_by="p", cursor=cursor)
    ctes.append(f"f1 AS MATERIALIZED ({fact_sql('l1', 'o1', literal_unknown, RUN_1)})")
    changed = f"(SELECT * FROM l2 WHERE audit_updated_at > {RUN_1})"
    if order_scope:
        changed = (
            f"(SELECT * FROM l2 WHERE code_order IN (SELECT code_order FROM {changed} WHERE code_order IS NOT NULL) "
            f"UNION ALL SELECT * FROM {changed} WHERE code_order IS NULL)"
        )
    ctes.append(f"fd AS MATERIALIZED ({fact_sql(changed, 'o2', literal_unknown, RUN_2)})")
    ctes.append(f"f2 AS MATERIALIZED ({_upsert('f1', 'fd', ['dd_code_order', 'sk_product'], RUN_2)})")
    return "WITH " + ",\n".join(ctes) + "\n"


GOLD_FACT_INCREMENTAL_SQL = _fact_two_nights(False) + "SELECT * FROM f2"
GOLD_FACT_ORDER_SCOPE_SQL = _fact_two_nights(True) + "SELECT * FROM f2"
# The same two runs with all corrections, four loads apart.
REFRESH_AFTER_OUTAGE_SQL = (
    (_fact_two_nights(True, "batch", literal_unknown=True) + "SELECT * FROM f2")
    .replace("2024-07-01", "2024-12-27")
    .replace("2024-07-02", "2024-12-31")
)
# The reporting view after a first build and one more night; names and countries are the current ones.
PUBLISH_GOLD_TABLES_SQL = (
    "WITH " + ",\n".join(_silver_two_nights(CUSTOMERS, "c")) + ",\n" + _fact_two_nights(False).removeprefix("WITH ")
    + "SELECT p.dsc_product_name, f.mtr_product_price, c.dsc_customer_country FROM f2 f "
    + f"LEFT JOIN p2 p ON f.sk_product = {key_sql('CAST(p.code_product AS VARCHAR)')} "
    + f"LEFT JOIN c2 c ON f.sk_customer = {key_sql('CAST(c.code_customer AS VARCHAR)')}"
).replace("2024-07-01", "2024-12-29").replace("2024-07-02", "2024-12-31")
FACT_GRAIN_CHECK_SQL = _fact_two_nights(False) + (
    "SELECT dd_code_order, sk_product, count(*) AS copies FROM f2 GROUP BY 1, 2 HAVING count(*) > 1"
)


def _drift_sql() -> str:
    ctes = _fact_two_nights(False)
    rebuilt = []
    for entity, name in ((PRODUCTS, "rp"), (ORDERS, "ro"), (ORDER_DETAILS, "rl")):
        rows = _renamed(entity, f"(SELECT * FROM {entity.bronze_table} WHERE landed_at <= {LOAD_2})")
        if entity is ORDER_DETAILS:
            rows = (
                f"SELECT l.*, p.nmb_price AS mtr_product_price FROM ({rows}) l "
                f"LEFT JOIN rp p ON l.code_product = p.code_product"
            )
        rebuilt.append(f"{name} AS MATERIALIZED ({rows})")
    rebuilt.append(f"rb AS MATERIALIZED ({fact_sql('rl', 'ro', run_ts=RUN_2)})")
    measures = [
        "mtr_quantity",
        "mtr_product_price",
        "mtr_order_total_value",
        "mtr_order_total_value_allocated",
        "mtr_items_per_order",
    ]
    differs = " OR ".join(f"i.{m} IS DISTINCT FROM r.{m}" for m in measures)
    return (
        ctes.rstrip()
        + ",\n"
        + ",\n".join(rebuilt)
        + f"""
SELECT COALESCE(i.dd_code_order, r.dd_code_order) AS dd_code_order, COALESCE(i.sk_product, r.sk_product) AS sk_product,
       i.mtr_order_total_value AS incremental_total, r.mtr_order_total_value AS rebuilt_total,
       i.mtr_items_per_order AS incremental_items, r.mtr_items_per_order AS rebuilt_items,
       CASE WHEN r.sk_product IS NULL THEN 'only_incremental' WHEN i.sk_product IS NULL THEN 'only_rebuild'
            ELSE 'changed' END AS status
FROM f2 i FULL OUTER JOIN rb r ON i.dd_code_order IS NOT DISTINCT FROM r.dd_code_order AND i.sk_product = r.sk_product
WHERE r.sk_product IS NULL OR i.sk_product IS NULL OR {differs}"""
    )


# The rebuild of night 2 is a full build over bronze landed by the second load.
FACT_DRIFT_AFTER_INCREMENTAL_SQL = _drift_sql()
