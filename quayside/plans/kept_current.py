"""Gold in which every change counts.

The nightly refresh follows changed order lines only. Here each refresh looks
up, from every changed row, the orders that are built on it: the orders that a
changed line belongs to now or belonged to before, and those whose header was
edited. These orders are measured again as a whole, so their totals are
complete and rows that a moved line left behind are gone. All other rows stay
as they are and are not measured.

What a refresh leaves for the next are logs of changes, bucketed by the key that
looks them up. A refresh adds its own changes to them; it neither writes again
nor shuffles what earlier ones left.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.entities import CATEGORIES, ORDER_DETAILS, ORDERS, PRODUCTS, Entity
from quayside.functions.time import UTC, ts_literal
from quayside.operators.incremental import AUDIT_CREATED, AUDIT_UPDATED
from quayside.plans.gold import FACT_COLUMNS, fact_columns, gold_dim_products, measured_lines
from quayside.plans.nightly import publish_table
from quayside.plans.silver import silver_rows
from quayside.session import scratch_folder
from quayside.sources.raw import landed_until
from quayside.sources.tables import run_id

PRICE = "nmb_price"
GOLD_KEY = ["dd_code_order", "code_product"]
FACT = "gold_fact_order_details"
LINE = ["OrderDetailID", "ProductID", "Quantity"]
HEADER = ["CustomerID", "ShipperID", "OrderDate"]


@dataclass(frozen=True)
class ChangeLog:
    """A table bucketed by ``keys`` that holds the changes of each of ``runs``.

    What a refresh that failed has written is in none of the runs and isn't read.
    """

    name: str
    folder: str
    keys: tuple[str, ...]
    buckets: int
    runs: tuple[str, ...] = ()

    def add(self, rows: DataFrame, run: str) -> ChangeLog:
        writer = rows.withColumn("run", F.lit(run)).write.mode("append").option("compression", "zstd")
        writer.partitionBy("run").bucketBy(self.buckets, *self.keys).option("path", self.folder).saveAsTable(self.name)
        return replace(self, runs=(*self.runs, run))

    def read(self, spark: SparkSession, runs: Sequence[str] | None = None) -> DataFrame:
        return spark.table(self.name).where(F.col("run").isin(*(self.runs if runs is None else runs)))


@dataclass(frozen=True)
class Current:
    """What one refresh leaves for the next, and the product dimension.

    ``lines`` and ``orders`` hold chosen versions, ``order_lines`` the lines that
    joined or left an order, with their price, and ``fact`` the fact's changes.
    """

    lines: ChangeLog
    orders: ChangeLog
    order_lines: ChangeLog
    fact: ChangeLog
    products: DataFrame | None = None

    @staticmethod
    def without_rows(spark: SparkSession, database: str) -> Current:
        buckets, own = int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex[:12]
        log = lambda label, *keys: ChangeLog(f"{database}.{label}_{own}", scratch_folder(spark, label), keys, buckets)
        return Current(
            log("line_versions", "OrderDetailID"), log("order_versions", "OrderID"), log("order_lines", "OrderID"),
            log("fact_changes", "dd_code_order"),
        )


def _with_keys(log: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The log's rows whose key is among the others'; only these keys are moved and held in memory."""
    return log.join(others.select(key).hint("shuffle_hash"), key, "left_semi")


def add_newly_chosen(landed: DataFrame, log: ChangeLog, entity: Entity, run: str) -> ChangeLog:
    """Add the versions that are chosen now and were not before, given the rows landed since then.

    ``before`` is the version that was chosen until now, NULL for a new key.
    """
    key, version = entity.key, F.struct("updated_at", *entity.tie_columns).alias("version")
    rows = landed.select(key, version, F.lit(False).alias("held"))
    if log.runs:
        held = log.read(landed.sparkSession)
        # NULL is one key, which a join would not find.
        for part in (_with_keys(held, landed, key), held.where(F.col(key).isNull())):
            rows = rows.unionByName(part.select(key, version, F.lit(True).alias("held")))
    chosen = rows.groupBy(key).agg(F.max("version").alias("version"), F.max(F.when(F.col("held"), F.col("version"))).alias("before"))
    return log.add(chosen.where("not version <=> before").select(key, "version.*", "before"), run)


def refresh_current(
    bronze: Mapping[str, DataFrame], before: Current | None, since: dt.datetime | None, until: dt.datetime | None,
    run_ts: dt.datetime, database: str,
) -> Current:
    """Apply the rows landed after ``since`` up to ``until`` and publish the gold tables.

    A line keeps the price it was first written with, even NULL, until another
    version of it is chosen. ``audit_created_at`` tells since when a fact row
    has existed without a break, and ``audit_updated_at`` when it last changed.
    """
    spark = bronze["order_details"].sparkSession
    before = before or Current.without_rows(spark, database)
    run = f"{run_id(run_ts)}-{uuid.uuid4().hex[:12]}"
    upto = {name: rows if until is None else landed_until(rows, until) for name, rows in bronze.items()}
    new = {name: rows if since is None else rows.where(F.col("landed_at") > ts_literal(since)) for name, rows in upto.items()}
    products, categories = silver_rows(upto["products"], PRODUCTS), silver_rows(upto["categories"], CATEGORIES)
    dimension = gold_dim_products(products, categories, run_ts)
    dimension, lines, orders = _together(
        lambda: publish_table(spark, database, "gold_dim_products", dimension),
        lambda: add_newly_chosen(new["order_details"], before.lines, ORDER_DETAILS, run),
        lambda: add_newly_chosen(new["orders"], before.orders, ORDERS, run),
    )
    changed = lines.read(spark, [run])
    prices = products.where("code_product is not null").select(F.col("code_product").alias("ProductID"), PRICE)
    joined = changed.join(prices, "ProductID", "left").select("OrderID", *LINE, PRICE, F.lit(True).alias("here"))
    left = changed.where("before is not null and not before.OrderID <=> OrderID").select(
        "before.OrderID", "OrderDetailID", F.lit(False).alias("here")
    )
    moves = joined.unionByName(left, allowMissingColumns=True).repartition(before.order_lines.buckets, "OrderID")
    now = replace(before, lines=lines, orders=orders, order_lines=before.order_lines.add(moves, run), products=dimension)
    touched = now.order_lines.read(spark, [run]).select("OrderID").union(orders.read(spark, [run]).select("OrderID"))
    folder = scratch_folder(spark, "touched-orders")
    touched.where("OrderID is not null").distinct().write.parquet(folder)
    changes = _fact_changes(before, now, spark.read.schema("OrderID bigint").parquet(folder), run_ts)
    now = replace(now, fact=before.fact.add(changes, run))
    _publish_fact(spark, now.fact, database)
    return now


def _together(*jobs: Callable[[], object]) -> list:
    """Run jobs that do not need each other at the same time."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]


def _measured(state: Current, touched: DataFrame) -> DataFrame:
    """Measured lines of the touched orders, and of those without an order."""
    spark = touched.sparkSession

    def current_lines(log: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("ProductID", "Quantity", PRICE, "here"), "run").alias("line")
        return log.groupBy("OrderID", "OrderDetailID").agg(latest).where("line.here").select("OrderID", "OrderDetailID", "line.*")

    log = state.order_lines.read(spark)
    lines = current_lines(_with_keys(log, touched, "OrderID")).unionByName(current_lines(log.where("OrderID is null")))
    headers = _with_keys(state.orders.read(spark), touched, "OrderID")
    orders = headers.groupBy("OrderID").agg(F.max_by(F.struct(*HEADER), "run").alias("header")).select("OrderID", "header.*")
    rename = lambda rows, renames: rows.select(*(F.col(old).alias(name) for old, name in renames))
    return measured_lines(rename(lines, (*ORDER_DETAILS.renames, (PRICE, "mtr_product_price"))), rename(orders, ORDERS.renames))


def _fact_changes(before: Current, now: Current, touched: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact rows of the touched orders that are new, differ from before or are gone (not ``here``)."""
    # A missing code and -1 have the same key in the fact.
    codes = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("code_customer", "code_shipper")]
    measures = ["dsc_order_date", "mtr_quantity", "mtr_product_price", "mtr_order_total_value", "mtr_items_per_order"]
    values = F.struct(*codes, *measures).alias("row")
    rows = _measured(now, touched).select("code_order", "code_product", values, F.lit(True).alias("now"))
    if before.order_lines.runs:
        rows = rows.unionByName(_measured(before, touched).select("code_order", "code_product", values, F.lit(False).alias("now")))
    row_if = lambda condition, label: F.max(F.when(condition, F.col("row"))).alias(label)
    # Rows of an order stay together: they share most values, so they take less space.
    rows = rows.repartition(now.fact.buckets, "code_order")
    changed = rows.groupBy("code_order", "code_product").agg(row_if(F.col("now"), "row"), row_if(~F.col("now"), "old")).where("not row <=> old")
    stamp = ts_literal(run_ts)
    return changed.select("code_order", "code_product", "row.*", F.col("row").isNotNull().alias("here"), F.col("old").isNull().alias("new")).select(
        *fact_columns(), "code_product", "here", F.when(F.col("new"), stamp).alias(AUDIT_CREATED), stamp.alias(AUDIT_UPDATED)
    )


def _publish_fact(spark: SparkSession, log: ChangeLog, database: str) -> None:
    """Let the fact's name show the log's current rows; until then readers see those of the refresh before."""
    columns = [c for c in FACT_COLUMNS if c not in GOLD_KEY]
    spark.sql(
        f"""CREATE OR REPLACE VIEW {database}.{FACT} AS
        SELECT {", ".join(GOLD_KEY)}, {", ".join(f"latest.{c}" for c in columns)}, {AUDIT_CREATED}, {AUDIT_UPDATED}
        FROM (SELECT {", ".join(GOLD_KEY)}, max_by(struct(here, {", ".join(columns)}), run) AS latest,
                max({AUDIT_CREATED}) AS {AUDIT_CREATED}, max({AUDIT_UPDATED}) AS {AUDIT_UPDATED}
              FROM {log.name} WHERE run IN ({", ".join(f"'{run}'" for run in log.runs)}) GROUP BY {", ".join(GOLD_KEY)})
        WHERE latest.here"""
    )


def month_end_loads(lines: DataFrame) -> list[dt.datetime]:
    """The last load of each calendar month."""
    loads = lines.groupBy(F.date_trunc("month", "landed_at")).agg(F.unix_micros(F.max("landed_at")).alias("load"))
    epoch = dt.datetime.fromtimestamp(0, UTC)
    return sorted(epoch + dt.timedelta(microseconds=r["load"]) for r in loads.select("load").collect())


def gold_kept_current(bronze: Mapping[str, DataFrame], loads: Sequence[dt.datetime], database: str) -> DataFrame:
    """The fact, with its product's current category, after one refresh an hour after each load; the last sees all rows."""
    spark = bronze["order_details"].sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    current, since = None, None
    for load in loads or [dt.datetime(2000, 1, 1, tzinfo=UTC)]:
        until = None if not loads or load == loads[-1] else load
        current = refresh_current(bronze, current, since, until, load + dt.timedelta(hours=1), database)
        since = load
    categories = current.products.where("code_product is not null and sk_product <> '-1'").select("code_product", "dsc_category_name")
    return spark.table(f"{database}.{FACT}").join(categories, "code_product", "left").select(
        *GOLD_KEY, "dsc_category_name", *(c for c in FACT_COLUMNS if c not in GOLD_KEY), AUDIT_CREATED, AUDIT_UPDATED
    )
