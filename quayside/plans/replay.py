"""Replays of nightly runs: two-night scenarios and a full-year backfill.

Bronze as it stood at a past load is the rows landed by then, so any
sequence of nights can be replayed from the history alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.entities import ORDER_DETAILS, ORDERS, PRODUCTS, Entity
from quayside.functions.time import FIRST_RUN, UTC
from quayside.operators.incremental import AUDIT_CREATED, AUDIT_UPDATED, latest_per_key, resolve_latest
from quayside.plans.build import without_rows
from quayside.plans.warehouse import TIME_CURSOR, Warehouse
from quayside.sources.journal import Journal, is_written
from quayside.sources.raw import landed_until

# The two nights of the incremental scenarios: loads at 01:00, transforms at 02:00.
NIGHT_1_LOAD = dt.datetime(2024, 7, 1, 1, 0, tzinfo=UTC)
NIGHT_1_RUN = dt.datetime(2024, 7, 1, 2, 0, tzinfo=UTC)
NIGHT_2_LOAD = dt.datetime(2024, 7, 2, 1, 0, tzinfo=UTC)
NIGHT_2_RUN = dt.datetime(2024, 7, 2, 2, 0, tzinfo=UTC)
# A refresh after several loads whose own refreshes were missed.
OUTAGE_NIGHTS = tuple(
    (dt.datetime(2024, 12, day, 1, 0, tzinfo=UTC), dt.datetime(2024, 12, day, 2, 0, tzinfo=UTC)) for day in (27, 31)
)
TWO_NIGHTS = ((NIGHT_1_LOAD, NIGHT_1_RUN), (NIGHT_2_LOAD, NIGHT_2_RUN))


def _current(wh: Warehouse, name: str) -> DataFrame:
    """A table after a replay; without any changes it has its columns and no rows."""
    rows = wh.current(name)
    return without_rows(wh.spark, name) if rows is None else rows


def replay_silver(
    wh: Warehouse,
    entity: Entity,
    bronze: DataFrame,
    nights=TWO_NIGHTS,
    cursor: str = TIME_CURSOR,
) -> DataFrame:
    """Run one silver model night by night; returns the table after the last night."""
    for load, run in nights:
        wh.refresh_silver(entity, landed_until(bronze, load), run, cursor)
    return _current(wh, entity.silver_table)


def replay_fact(
    wh: Warehouse,
    bronze: Mapping[str, DataFrame],
    nights=TWO_NIGHTS,
    order_scope: bool = False,
    cursor: str = TIME_CURSOR,
    literal_unknown: bool = False,
) -> DataFrame:
    """Run products, orders, order lines and the fact night by night.

    The first night is a full build; ``order_scope`` applies to later nights.
    """
    for load, run in nights:
        for entity in (PRODUCTS, ORDERS, ORDER_DETAILS):
            wh.refresh_silver(entity, landed_until(bronze[entity.name], load), run, cursor)
        wh.refresh_fact(run, order_scope, literal_unknown)
    return _current(wh, "gold_fact_order_details")


def nightly_calendar(
    first_load: dt.datetime = FIRST_RUN, nights: int = 365, delay: dt.timedelta = dt.timedelta(hours=1)
) -> list[tuple[dt.datetime, dt.datetime]]:
    """(load time, transform run time) of each night, in run order."""
    return [(first_load + dt.timedelta(days=k), first_load + dt.timedelta(days=k) + delay) for k in range(nights)]


def _micros(t: dt.datetime) -> int:
    return round(t.timestamp() * 1_000_000)


@dataclass(frozen=True)
class Night:
    """A night that changes a silver table, as epoch microseconds: its run, and the mark it takes changes after."""

    run: int
    mark: int | None


def changing_nights(bronze: DataFrame, calendar: list[tuple[dt.datetime, dt.datetime]]) -> tuple[list[Night], DataFrame]:
    """The nights of a calendar that find changes, and which of them look at each load's rows.

    A night finds changes when some row landed by then has changed after
    silver's mark, the run time of the last night that wrote rows (the first
    takes every landed row). That needs only the greatest change time of each
    load, one small row per load, so all nights are known before any runs.
    The second result has one row for each load and night: ``landed``, ``run``
    and ``mark``. It leaves out nights whose mark is past the load's changes,
    so a load has a row or two.
    """
    # Times travel as epoch microseconds so no client time zone applies.
    loads = (
        bronze.groupBy(F.unix_micros("landed_at").alias("landed"))
        .agg(F.max(F.unix_micros("updated_at")).alias("latest"))
        .orderBy("landed")
        .collect()
    )
    nights: list[Night] = []
    looks: list[tuple[int, int, int | None]] = []
    for load_ts, run_ts in calendar:
        mark = nights[-1].run if nights else None
        # Loads that silver has not passed yet.
        landed = [r for r in loads if r["landed"] <= _micros(load_ts)]
        fresh = [r for r in landed if mark is None or (r["latest"] is not None and r["latest"] > mark)]
        if fresh:
            nights.append(Night(_micros(run_ts), mark))
            looks += [(r["landed"], _micros(run_ts), mark) for r in fresh]
    return nights, bronze.sparkSession.createDataFrame(looks, "landed long, run long, mark long")


def nightly_changes(bronze: DataFrame, entity: Entity, looks: DataFrame) -> DataFrame:
    """The silver rows that each night writes, for all nights in one job, with their audit times."""
    seen = bronze.join(looks, F.unix_micros("landed_at") == F.col("landed")).where(
        F.col("mark").isNull() | (F.unix_micros("updated_at") > F.col("mark"))
    )
    versions = latest_per_key(
        seen.select("run", *entity.columns), ["run", entity.key], ["updated_at", *entity.tie_columns]
    )
    run = F.timestamp_micros("run")
    names = [F.col(source).alias(target) for source, target in entity.renames]
    return versions.select(*names, run.alias(AUDIT_CREATED), run.alias(AUDIT_UPDATED))


def price_at_night(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Give each written line the price that its product had in silver after the same night's run."""
    following = Window.partitionBy("code_product").orderBy(AUDIT_UPDATED)
    prices = products.where("code_product is not null").select(
        F.col("code_product").alias("priced"), F.col("nmb_price").alias("mtr_product_price"),
        F.col(AUDIT_UPDATED).alias("since"), F.lead(AUDIT_UPDATED).over(following).alias("until"),
    )
    run = F.col(AUDIT_UPDATED)
    valid = (F.col("code_product") == F.col("priced")) & (run >= F.col("since"))
    columns = [c for c in lines.columns if c not in (AUDIT_CREATED, AUDIT_UPDATED)]
    return lines.join(prices, valid & (F.col("until").isNull() | (run < F.col("until"))), "left").select(
        *columns, "mtr_product_price", AUDIT_CREATED, AUDIT_UPDATED
    )


def replay_nightly_runs(
    wh: Warehouse,
    products: DataFrame,
    lines: DataFrame,
    calendar: list[tuple[dt.datetime, dt.datetime]] | None = None,
    nights_at_a_time: int = 120,
) -> DataFrame:
    """Backfill the silver products and order lines night by night.

    The marks of all nights follow from the loads, so the rows that many
    nights write are prepared in one job. The nights are then committed
    strictly in order, each by its entry in the warehouse's journal; silver
    holds the rows of committed nights only. A stopped backfill goes on after
    the last committed night and takes up rows that were already prepared.
    The current tables are written at the end, from where nightly refreshes
    continue.
    """
    calendar = calendar or nightly_calendar()
    journal = Journal(wh.spark, f"{wh.root}/_journal")
    _, product_looks = changing_nights(products, calendar)
    nights, looks = changing_nights(lines, calendar)
    product_changes = nightly_changes(products, PRODUCTS, product_looks)
    parts = []
    for first in range(0, len(nights), nights_at_a_time):
        some = nights[first : first + nights_at_a_time]
        folder = f"{wh.root}/_changes/{some[0].run}-{some[-1].run}"
        finished = journal.finished()
        if not is_written(wh.spark, folder):
            of_these = looks.where(F.col("run").between(some[0].run, some[-1].run))
            changes = price_at_night(nightly_changes(lines, ORDER_DETAILS, of_these), product_changes)
            changes.write.mode("overwrite").parquet(folder)
        for night in some:
            if str(night.run) not in finished:
                journal.finish(str(night.run))
        parts.append(wh.spark.read.parquet(folder))
    for entity, changes in ((PRODUCTS, [product_changes]), (ORDER_DETAILS, parts)):
        if changes:
            log = reduce(DataFrame.unionByName, changes)
            latest = log.agg(F.unix_micros(F.max(AUDIT_UPDATED))).first()[0]
            if latest is not None:
                run_ts = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=latest)
                wh.replace(entity.silver_table, resolve_latest(log, [entity.silver_key]), run_ts)
    return _current(wh, ORDER_DETAILS.silver_table)


def fact_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Fact rows where an incrementally maintained fact differs from a rebuild.

    Rows are matched on (order, product), NULL orders matching each other.
    ``status`` is 'changed' when order total, allocation, item count,
    quantity or price differ, 'only_incremental' for rows a rebuild no
    longer has (a line moved to another product), 'only_rebuild' for rows
    the nightly run never produced.
    """
    measures = [
        "mtr_quantity",
        "mtr_product_price",
        "mtr_order_total_value",
        "mtr_order_total_value_allocated",
        "mtr_items_per_order",
    ]
    inc = incremental.select(
        "dd_code_order", "sk_product", *[F.col(m).alias(f"inc_{m}") for m in measures], F.lit(True).alias("_inc")
    )
    full = rebuilt.select(
        F.col("dd_code_order").alias("_order"),
        F.col("sk_product").alias("_product"),
        *[F.col(m).alias(f"full_{m}") for m in measures],
        F.lit(True).alias("_full"),
    )
    on = inc["dd_code_order"].eqNullSafe(full["_order"]) & (inc["sk_product"] == full["_product"])
    joined = inc.join(full, on, "full_outer")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"inc_{m}").eqNullSafe(F.col(f"full_{m}"))
    status = (
        F.when(F.col("_full").isNull(), F.lit("only_incremental"))
        .when(F.col("_inc").isNull(), F.lit("only_rebuild"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(
        F.coalesce("dd_code_order", "_order").alias("dd_code_order"),
        F.coalesce("sk_product", "_product").alias("sk_product"),
        F.col("inc_mtr_order_total_value").alias("incremental_total"),
        F.col("full_mtr_order_total_value").alias("rebuilt_total"),
        F.col("inc_mtr_items_per_order").alias("incremental_items"),
        F.col("full_mtr_items_per_order").alias("rebuilt_items"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())
