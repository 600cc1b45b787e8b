"""Repair of changes that the nightly extraction skipped.

A load takes rows changed after the greatest change time that bronze holds.
A row committed late, with an older change time, is never taken, nor is one
without a change time. The repair adds such rows to bronze and lets silver
choose again for the keys they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.entities import ORDER_DETAILS, Entity
from quayside.functions.time import FLOOR_MARK, ts_literal
from quayside.operators.incremental import upsert, with_audit
from quayside.operators.dimensional import project_rename
from quayside.plans.silver import attach_line_price, current_versions
from quayside.plans.warehouse import Warehouse
from quayside.session import scratch_folder
from quayside.sources.bronze import RUN, BronzeTable
from quayside.sources.tables import run_id


def with_skipped(history: DataFrame) -> DataFrame:
    """Mark the rows (``skipped``) that their load's extraction could not take.

    A load's mark is the greatest change time of the loads before it, cut to
    whole seconds. The window runs over one row per load, and every task gets
    these few rows: a first load may hold most of the history.
    """
    loads = history.groupBy("landed_at").agg(F.max("updated_at").alias("latest"))
    before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    floor = ts_literal(FLOOR_MARK)
    marks = loads.select(
        "landed_at", F.greatest(floor, F.date_trunc("second", F.max("latest").over(before))).alias("mark")
    )
    taken = F.date_trunc("second", "updated_at") > F.col("mark")
    return history.join(F.broadcast(marks), on="landed_at").select(
        *history.columns, (~F.coalesce(taken, F.lit(False))).alias("skipped")
    )


def _written(rows: DataFrame, label: str) -> DataFrame:
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repair_skipped(
    wh: Warehouse, entity: Entity, bronze: BronzeTable, skipped: DataFrame, products: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Append skipped rows to bronze and upsert silver; returns silver as read back.

    Rows that bronze already holds are not added again. A key (NULL is one
    key) is written only if another version is chosen for it now, so
    repeating the repair changes nothing, and a late older version never
    replaces a newer one. ``products`` are the current silver products.
    """
    name, rid = entity.silver_table, run_id(run_ts)
    columns = [*entity.columns, "landed_at"]
    rows = skipped.select(*columns)
    touched = rows.select(F.col(entity.key).alias("touched")).distinct()
    held = bronze.read().where(F.col(RUN) != rid).select(*columns)
    held = held.join(touched, held[entity.key].eqNullSafe(touched["touched"]), "left_semi")
    # Written once, so that the whole of bronze is searched once and skipped rows are looked for once.
    held = _written(held, "held")
    added = _written(rows.exceptAll(held), "skipped")
    if not added.isEmpty():
        bronze.append(rid, added)
        before = current_versions(held, entity)
        late = added.select(*entity.columns)
        changed = current_versions(before.unionByName(late), entity).subtract(before)
        delta = project_rename(changed, entity.renames)
        if entity is ORDER_DETAILS:
            delta = attach_line_price(delta, products)
        repaired = upsert(wh.current(name), with_audit(delta, run_ts), [entity.silver_key], null_is_a_key=True)
        wh.replace(name, repaired, run_ts)
    return wh.current(name)
