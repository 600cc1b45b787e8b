"""Data-quality alerts: how the checks' failures changed with each nightly load.

Nothing is checked night by night. A failure starts with one load and ends with
another, so each failing row adds one at its start and takes one off at its
end; the sum of these differences up to a night is what the checks of a full
build find on it. One pass over the history gives all nights.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.entities import ALL, ORDER_DETAILS, Entity
from quayside.operators.incremental import latest_per_key
from quayside.operators.quality import NOT_NULL
from quayside.plans.monitors import QUALITY_CHECKS, RELATIONS
from quayside.plans.warehouse import DIMENSIONS

REFERENCE = "reference"
CHECK = ["table_name", "column_name", "check_name"]
SILVER = {e.silver_table: e for e in ALL}


def chosen_over_time(history: DataFrame, entity: Entity) -> DataFrame:
    """Every version that silver would have shown, ``since`` the load that brought it ``until`` that of the next."""
    order = ["updated_at", *entity.tie_columns]
    # One row for each key and load: the best that it brought.
    loads = latest_per_key(history.select(*entity.columns, "landed_at"), [entity.key, "landed_at"], order)
    by_load = Window.partitionBy(entity.key).orderBy("landed_at")
    rank = F.struct(*order)
    best = loads.select("*", rank.alias("rank"), F.max(rank).over(by_load).alias("best"))
    best = best.withColumn("before", F.lag("best").over(by_load))
    shown = best.where(F.col("rank").eqNullSafe(F.col("best")) & ~F.col("best").eqNullSafe(F.col("before")))
    return shown.select(*entity.columns, F.col("landed_at").alias("since"), F.lead("landed_at").over(by_load).alias("until"))


def _events(rows: DataFrame, table: str, column: str, check: str, start: Column, end: Column | None = None) -> DataFrame:
    """One more failure at ``start`` for each row, and one less at ``end`` if that ever comes."""
    change = lambda night, by: F.struct(night.alias("night"), F.lit(by).cast("long").alias("change"))
    changes = [change(start, 1)] + ([] if end is None else [change(end, -1)])
    return (
        rows.select(F.explode(F.array(*changes)).alias("e")).where("e.night is not null")
        .groupBy("e.night").agg(F.sum("e.change").alias("change"))
        .select("night", F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), "change")
    )


def _orphans(versions: DataFrame, source: Entity, column: str, targets: DataFrame, target: Entity) -> DataFrame:
    """Rows that refer to a key, from their load until their next version or the key's first row."""
    key = next(raw for raw, silver in source.renames if silver == column)
    known = targets.where(F.col(target.key).isNotNull()).groupBy(F.col(target.key).alias("known")).agg(F.min("landed_at").alias("known_since"))
    rows = versions.where(F.col(key).isNotNull()).join(known, F.col(key) == F.col("known"), "left")
    rows = rows.where(F.col("known_since").isNull() | (F.col("since") < F.col("known_since")))
    return _events(rows, source.silver_table, column, REFERENCE, F.col("since"), F.least("until", "known_since"))


def _fact_rows_without_order(lines: DataFrame) -> DataFrame:
    """Fact rows with a NULL order: one for each product that any current line without an order has."""
    change = lambda night, by: F.struct(F.col(night).alias("night"), F.lit(by).alias("n"))
    some = lines.where("OrderID is null").select(
        "ProductID", F.explode(F.array(change("since", 1), change("until", -1))).alias("e")
    )
    changes = some.where("e.night is not null").groupBy("ProductID", "e.night").agg(F.sum("e.n").alias("n"))
    held = changes.withColumn("lines", F.sum("n").over(Window.partitionBy("ProductID").orderBy("night")))
    edges = held.withColumn("change", F.signum("lines") - F.signum(F.col("lines") - F.col("n")))
    start, end = F.when(F.col("change") > 0, F.col("night")), F.when(F.col("change") < 0, F.col("night"))
    return _events(edges, "gold_fact_order_details", "dd_code_order", NOT_NULL, start, end)


def quality_alerts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """The checks whose failures changed with a load, as full builds of each night would find them.

    One row per ``night`` (the load's time) and check, with
    ``previous_failures``, ``failures`` and ``alert``: 'new' (from none),
    'fixed' (to none), 'worse' or 'better'. Besides the post-build checks,
    'reference' counts current rows that refer to a key without a row.
    Silver has one row per key, so only its row without a key can fail.
    """
    without_key = {f"{e.silver_table}.{e.silver_key}": e for e in ALL}
    for name, (key, code) in DIMENSIONS.items():
        without_key[f"{name}.{key}"] = next(e for e in ALL if e.silver_key == code)
    events = []
    for table, checks in QUALITY_CHECKS.items():
        for column, check in checks:
            entity = without_key.get(f"{table}.{column}")
            if check == NOT_NULL and entity is not None:
                first = bronze[entity.name].where(F.col(entity.key).isNull()).agg(F.min("landed_at").alias("first"))
                events.append(_events(first, table, column, check, F.col("first")))
    versions = {e.name: chosen_over_time(bronze[e.name], e) for e in ALL}
    for _, table, column, referenced, _ in RELATIONS:
        source, target = SILVER[table], SILVER[referenced]
        events.append(_orphans(versions[source.name], source, column, bronze[target.name], target))
    events.append(_fact_rows_without_order(versions[ORDER_DETAILS.name]))
    # At most one row for each check and night.
    changes = reduce(DataFrame.unionByName, events).where("change <> 0")
    failures = F.sum("change").over(Window.partitionBy(*CHECK).orderBy("night"))
    rows = changes.withColumn("failures", failures).withColumn("previous_failures", F.col("failures") - F.col("change"))
    alert = (
        F.when(F.col("previous_failures") == 0, "new").when(F.col("failures") == 0, "fixed")
        .when(F.col("change") > 0, "worse").otherwise("better")
    )
    return rows.select("night", *CHECK, "previous_failures", "failures", alert.alias("alert"))
