"""Gold kept current equals a full build of each refresh, worked out row by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.entities import ORDER_DETAILS, ORDERS, PRODUCTS
from quayside.functions.time import UTC
from quayside.jobs import raw_bronze
from quayside.plans.kept_current import gold_kept_current, refresh_current
from quayside.plans.silver import current_versions
from quayside.sources.raw import landed_until
from tests.oracle import canonical

LOADS = [dt.datetime(2024, month, 28, 1, tzinfo=UTC) for month in (3, 4, 9)]


def current(bronze, entity, load):
    rows = bronze[entity.name] if load == LOADS[-1] else landed_until(bronze[entity.name], load)
    return {r[0]: tuple(r) for r in current_versions(rows, entity).collect()}


def expected(bronze):
    lines, priced, fact = {}, {}, {}
    for load in LOADS:
        run = load + dt.timedelta(hours=1)
        prices = {key: row[5] for key, row in current(bronze, PRODUCTS, load).items() if key is not None}
        orders, before = current(bronze, ORDERS, load), lines
        lines = current(bronze, ORDER_DETAILS, load)
        priced = {k: priced[k] if k in before and before[k] == row else prices.get(row[2]) for k, row in lines.items()}
        kept = {}
        for key in sorted(lines, key=lambda k: (k is not None, k or 0)):
            kept[lines[key][1:3]] = (lines[key][3], priced[key])
        rows = {}
        for (order, product), (quantity, price) in kept.items():
            of_order = [(p, q, v) for (o, p), (q, v) in kept.items() if o == order] if order is not None else []
            amounts = [q * v for _, q, v in of_order if q is not None and v is not None]
            total, items = (sum(amounts) if amounts else None), sum(p is not None for p, *_ in of_order)
            header = orders.get(order, (None,) * 4)[1:4] if order is not None else (None,) * 3
            values = (quantity, price, total, items if order is not None else None, header)
            created, updated, old = fact.get((order, product), (run, run, None))
            rows[order, product] = (created, updated if old == values else run, values)
        fact = rows
    return [(*key, *values[:4], created, updated) for key, (created, updated, values) in fact.items()]


def test_refreshes_equal_full_builds(spark, small):
    bronze = raw_bronze(spark, small)
    # A small share of the orders, chosen by key, keeps the row-by-row version quick.
    some = lambda rows: rows.where("OrderID is null or OrderID % 4 = 1")
    bronze |= {name: some(bronze[name]) for name in ("orders", "order_details")}
    found = gold_kept_current(bronze, LOADS, "current_test")
    columns = ["dd_code_order", "code_product", "mtr_quantity", "mtr_product_price", "mtr_order_total_value", "mtr_items_per_order"]
    rows = found.select(*columns, "audit_created_at", "audit_updated_at").collect()
    assert canonical(rows) == canonical(expected(bronze))
    assert len({r.audit_updated_at for r in rows}) == 3
    assert found.where(F.col("dsc_category_name").isNull()).count() < found.count()
    assert spark.table("current_test.gold_fact_order_details").count() == len(rows)


def test_a_refresh_writes_only_what_changed(spark, small):
    bronze = raw_bronze(spark, small)
    spark.sql("CREATE DATABASE IF NOT EXISTS current_test")
    hour = dt.timedelta(hours=1)
    first = refresh_current(bronze, None, None, LOADS[1], LOADS[1] + hour, "current_test")
    second = refresh_current(bronze, first, LOADS[1], LOADS[2], LOADS[2] + hour, "current_test")
    fact = spark.table("current_test.gold_fact_order_details")
    changed = fact.where(F.col("audit_updated_at") == F.lit(LOADS[2] + hour)).count()
    written = second.fact.read(spark, second.fact.runs[-1:])
    assert 0 < changed < fact.count()
    assert written.where("here").count() == changed
