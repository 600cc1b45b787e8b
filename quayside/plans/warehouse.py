"""The nightly warehouse refresh, maintained run by run.

Silver and gold tables live under one warehouse folder as run-log tables
(:mod:`quayside.sources.tables`): each run commits only the rows it
upserts, stamped with its run time, and the current table resolves the
latest version of every key. A table's mark (its greatest
``audit_updated_at``) is therefore the time of its last committed run and
needs no scan. A run that finds no changes commits nothing, so its mark
stays. Rerunning a run id sees the tables as they were before that run,
so a failed or stopped run can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.entities import ALL, CATEGORIES, CUSTOMERS, ORDER_DETAILS, PRODUCTS, SHIPPERS, Entity
from quayside.operators.incremental import AUDIT_CREATED, AUDIT_UPDATED, latest_per_key, resolve_latest, resolve_over_base, with_audit
from quayside.plans import gold
from quayside.plans.monitors import QUALITY_CHECKS, quality_report
from quayside.plans.silver import attach_line_price, silver_delta, silver_rows
from quayside.sources.tables import RunLogTable, run_id, run_time

SILVER_ORDER = ALL  # categories, customers, products, shippers, orders, order lines
TIME_CURSOR = "time"
BATCH_CURSOR = "batch"

DIMENSIONS = {
    "gold_dim_customers": ("sk_customer", "code_customer"),
    "gold_dim_products": ("sk_product", "code_product"),
    "gold_dim_shippers": ("sk_shipper", "code_shipper"),
}
FACT = "gold_fact_order_details"
SILVER_TABLES = [e.silver_table for e in SILVER_ORDER]
# Runs that a read may have to resolve before a refresh compacts them.
MOST_RUNS = 30
# Silver is partitioned by the hour in which its rows were last written.
UPDATED_HOUR = "updated_hour"

# The silver tables to refresh for a table; silver tables not listed need only themselves.
BUILT_FROM = {
    "silver_order_details": ("silver_products", "silver_order_details"),
    "gold_dim_customers": ("silver_customers",),
    "gold_dim_products": ("silver_categories", "silver_products"),
    "gold_dim_shippers": ("silver_shippers",),
    FACT: ("silver_products", "silver_orders", "silver_order_details"),
}


class Warehouse:
    """Silver and gold tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, RunLogTable] = {}

    # Tables -----------------------------------------------------------------------
    def table(self, name: str) -> RunLogTable:
        if name not in self._tables:
            hours = [UPDATED_HOUR] if name in SILVER_TABLES else []
            self._tables[name] = RunLogTable(self.spark, f"{self.root}/{name}", partition_by=hours)
        return self._tables[name]

    @staticmethod
    def keys(name: str) -> list[str]:
        if name in DIMENSIONS:
            return [DIMENSIONS[name][0]]
        if name == FACT:
            return list(gold.FACT_KEY)
        for e in ALL:
            if e.silver_table == name:
                return [e.silver_key]
        raise KeyError(name)

    def mark(self, name: str, before: str | None = None) -> dt.datetime | None:
        """Greatest audit_updated_at of the table: its last committed run's time."""
        runs = self.table(name).committed_runs(before)
        return run_time(runs[-1]) if runs else None

    def current(
        self, name: str, upto: str | None = None, since: dt.datetime | None = None, only: DataFrame | None = None,
        columns: Sequence[Column] | None = None,
    ) -> DataFrame | None:
        """Current rows of a table (as of run ``upto`` when given).

        With ``since``, only rows written after that time: a key's newest
        version after it is its newest of all, so older versions are left out
        before they are resolved. With ``only``, a table of keys, just the rows
        of these keys. With ``columns``, just these besides the keys and audit
        times, so that the others are neither read nor shuffled.
        """
        tbl = self.table(name)
        runs = tbl.committed_runs(upto=upto)
        log = tbl.read(runs)
        if log is None:
            return None
        if since is not None:
            log = log.where(F.col(AUDIT_UPDATED) > F.lit(since))
        if only is not None:
            log = log.join(only, on=self.keys(name), how="left_semi")
        if columns is not None:
            log = log.select("run", *self.keys(name), AUDIT_CREATED, AUDIT_UPDATED, *columns)
        if len(runs) == 1:
            # One run holds one row per key already (each run commits a
            # deduplicated delta); nothing to resolve.
            return log.drop("run", UPDATED_HOUR)
        if since is None and only is None:
            first = F.col("run") == runs[0]
            base, later = (log.where(part).drop("run", UPDATED_HOUR) for part in (first, ~first))
            return resolve_over_base(base, later, self.keys(name))
        return resolve_latest(log.drop("run", UPDATED_HOUR), self.keys(name))

    def compact(self, name: str, before: str | None = None) -> str | None:
        """Rewrite a table's current rows as one base run replacing its run log.

        The base takes the id of the last committed run, so the table's mark
        is unchanged; readers switch to it once its write commits. Keeps the
        number of folders a read lists bounded for long-lived tables. With
        ``before``, that run and later ones stay as they are.
        """
        tbl = self.table(name)
        runs = tbl.committed_runs(before)
        if len(runs) <= 1:
            return None
        rows, order = self._layout(name, self.current(name, upto=runs[-1]), self.keys(name))
        return tbl.commit(runs[-1], rows, cluster_by=order, base=True, by_range=True)

    def compact_long_logs(self, rid: str, most_runs: int) -> None:
        """Compact every table that more than ``most_runs`` runs wrote before the run ``rid``.

        The run itself is left out of the base, so it can still be run again.
        """
        for name in [*SILVER_TABLES, *DIMENSIONS, FACT]:
            runs = self.table(name).committed_runs(before=rid)
            if len(runs) <= most_runs:
                continue
            self.compact(name, before=rid)
            log = self.table(f"_batches_{name}")
            taken = log.committed_runs(upto=runs[-1])
            if len(taken) > 1:
                log.commit(taken[-1], log.read(taken).select("landed_at").distinct(), base=True)

    def replace(self, name: str, rows: DataFrame, run_ts: dt.datetime) -> None:
        """Replace a table's rows; readers see the old ones until the new ones are complete."""
        rows, order = self._layout(name, rows, self.keys(name))
        self.table(name).commit(run_id(run_ts), rows, cluster_by=order, base=True, by_range=True)

    @staticmethod
    def _layout(name: str, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
        """A table's rows with their partition column, and the columns that order them."""
        if name not in SILVER_TABLES:
            return rows, list(keys)
        return rows.withColumn(UPDATED_HOUR, F.date_format(AUDIT_UPDATED, "yyyy-MM-dd_HH")), [AUDIT_UPDATED, *keys]

    def _commit(
        self, name: str, rows: DataFrame, rid: str, cluster_by: Sequence[str], known_nonempty: bool = False,
        laid_out: bool = False,
    ) -> bool:
        """Commit a run's rows; a run without rows leaves no trace.

        The first build holds most rows, so each of its files gets its own
        slice of the keys. A night's delta is sorted within its tasks only,
        until a compaction lays the whole table out again. ``laid_out`` tells
        that the rows come in their slices already.
        """
        first = not laid_out and not self.table(name).committed_runs(before=rid)
        rows, order = self._layout(name, rows, cluster_by)
        if known_nonempty:
            self.table(name).commit(rid, rows, cluster_by=order, by_range=first)
            return True
        return self.table(name).commit_if_rows(rid, rows, cluster_by=order, by_range=first) > 0

    # Silver -------------------------------------------------------------------------
    def _consumed_batches(self, name: str, before: str) -> DataFrame | None:
        """Batches taken by silver's committed runs.

        A run records its batches before it writes its rows. Those of a run
        that stopped in between come after silver's last run and are open
        again; the next run takes and records them with its own.
        """
        done = self.table(name).committed_runs(before)
        log = self.table(f"_batches_{name}")
        df = log.read(log.committed_runs(upto=done[-1])) if done else None
        return None if df is None else df.select("landed_at")

    def refresh_silver(
        self,
        entity: Entity,
        bronze: DataFrame,
        run_ts: dt.datetime,
        cursor: str = TIME_CURSOR,
        known_nonempty: bool = False,
        products: DataFrame | None = None,
    ) -> bool:
        """Upsert one silver table from bronze; returns whether rows were written.

        With the time cursor the delta is bronze rows changed after silver's
        mark (its own last run time). With the batch cursor it is every
        bronze row of a landed batch silver has not consumed yet, whatever
        its change time; consumed batches are recorded with the run.
        ``known_nonempty`` skips the emptiness probe when the caller already
        knows the delta has rows; ``products`` passes current silver products
        the caller already holds.
        """
        name, rid = entity.silver_table, run_id(run_ts)
        if cursor == BATCH_CURSOR:
            consumed = self._consumed_batches(name, rid)
            source = bronze if consumed is None else bronze.join(consumed, on="landed_at", how="left_anti")
        else:
            source = silver_delta(bronze, self.mark(name, before=rid))
        rows = silver_rows(source, entity)
        if entity is ORDER_DETAILS:
            if products is None:
                products = self.current(PRODUCTS.silver_table, upto=rid)
            if products is None:
                rows = rows.withColumn("mtr_product_price", F.lit(None).cast(PRODUCTS.schema["Price"].dataType))
            else:
                rows = attach_line_price(rows, products)
        if cursor == BATCH_CURSOR:
            self.table(f"_batches_{name}").commit(rid, source.select("landed_at").distinct())
        return self._commit(name, with_audit(rows, run_ts), rid, [entity.silver_key], known_nonempty)

    # Gold -----------------------------------------------------------------------------
    def _dimension_delta(self, dim: str, silver: str, rid: str) -> DataFrame | None:
        rows = self.current(silver, upto=rid, since=self.mark(dim, before=rid))
        if rows is None:
            return None
        code = DIMENSIONS[dim][1]
        return latest_per_key(rows, [code], [AUDIT_UPDATED])

    def refresh_dimensions(self, run_ts: dt.datetime) -> None:
        """Upsert the three dimensions from silver rows newer than each one's mark.

        The unknown member is emitted on every run.
        """
        rid = run_id(run_ts)
        customers = self._dimension_delta("gold_dim_customers", CUSTOMERS.silver_table, rid)
        if customers is not None:
            self._commit("gold_dim_customers", gold.gold_dim_customers(customers, run_ts), rid, ["code_customer"])
        products = self._dimension_delta("gold_dim_products", PRODUCTS.silver_table, rid)
        if products is not None:
            categories = self.current(CATEGORIES.silver_table, upto=rid)
            if categories is None:
                categories = self.spark.createDataFrame([], "code_category bigint, dsc_category_name string")
            self._commit(
                "gold_dim_products", gold.gold_dim_products(products, categories, run_ts), rid, ["code_product"]
            )
        shippers = self._dimension_delta("gold_dim_shippers", SHIPPERS.silver_table, rid)
        if shippers is not None:
            self._commit("gold_dim_shippers", gold.gold_dim_shippers(shippers, run_ts), rid, ["code_shipper"])

    def refresh_fact(self, run_ts: dt.datetime, order_scope: bool = False, literal_unknown: bool = False) -> bool:
        """Upsert the fact from order lines changed after the fact's mark.

        By default only the changed lines are measured, so an order touched
        by one changed line gets totals over that line alone. With
        ``order_scope`` every current line of a touched order is measured
        again, so its totals cover the whole order.
        """
        rid = run_id(run_ts)
        mark = self.mark(FACT, before=rid)
        delta = self.current(ORDER_DETAILS.silver_table, upto=rid, since=mark)
        if delta is None:
            return False
        # A night's lines need the headers of their own orders only.
        needed = None if mark is None else delta.select("code_order").distinct()
        orders = self.current("silver_orders", upto=rid, only=needed)
        if orders is None:
            orders = self.spark.createDataFrame(
                [], "code_order bigint, code_customer bigint, code_shipper bigint, dsc_order_date timestamp"
            )
        if mark is not None and order_scope:
            touched = delta.where(F.col("code_order").isNotNull()).select("code_order").distinct()
            lines = self.current(ORDER_DETAILS.silver_table, upto=rid)
            delta = lines.join(touched, on="code_order", how="left_semi").unionByName(
                delta.where(F.col("code_order").isNull())
            )
        lines = gold.measured_lines(delta, orders)
        if mark is None:
            # The files' slices of orders are dealt out before the long hashed keys exist.
            lines = lines.repartitionByRange("code_order", "code_product")
        rows = with_audit(lines.select(*gold.fact_columns(literal_unknown)), run_ts)
        return self._commit(FACT, rows, rid, gold.FACT_KEY, laid_out=True)

    def refresh_table(self, name: str, bronze: Mapping[str, DataFrame], run_ts: dt.datetime) -> DataFrame | None:
        """Upsert one silver or gold table, after the silver tables it is built from.

        Returns its current rows as read back, or nothing if it has never had any.
        """
        needed = BUILT_FROM.get(name, (name,))
        for entity in SILVER_ORDER:
            if entity.silver_table in needed:
                self.refresh_silver(entity, bronze[entity.name], run_ts)
        if name in DIMENSIONS:
            self.refresh_dimensions(run_ts)
        elif name == FACT:
            self.refresh_fact(run_ts)
        return self.current(name)

    # The whole refresh -----------------------------------------------------------------
    def refresh(
        self,
        bronze: Mapping[str, DataFrame],
        run_ts: dt.datetime,
        models: Sequence[str] | None = None,
        cursor: str = TIME_CURSOR,
        order_scope: bool = False,
        literal_unknown: bool = False,
        most_runs: int = MOST_RUNS,
    ) -> DataFrame:
        """Apply a night's changes: six silver tables, three dimensions, the fact,
        the view, then the quality checks over the current tables.

        ``models`` limits the run to some silver tables (by entity name); the
        gold layer is refreshed only by a full run. Tables written by more than
        ``most_runs`` earlier runs are compacted.
        """
        selected = [e for e in SILVER_ORDER if models is None or e.name in models]
        for entity in selected:
            if entity.name in bronze:
                self.refresh_silver(entity, bronze[entity.name], run_ts, cursor)
        if models is None:
            self.refresh_dimensions(run_ts)
            self.refresh_fact(run_ts, order_scope, literal_unknown)
        self.compact_long_logs(run_id(run_ts), most_runs)
        if models is None:
            self.publish_report()
        return self.quality()

    def publish_report(self, name: str = "product_per_country") -> DataFrame | None:
        fact = self.current(FACT)
        products = self.current("gold_dim_products")
        customers = self.current("gold_dim_customers")
        if fact is None or products is None or customers is None:
            return None
        return gold.publish_view(self.spark, name, gold.product_per_country(fact, products, customers))

    def _presence(self, name: str) -> list[Column]:
        """Whether the checked columns have a value; the checks need the values of keys only."""
        checked = dict.fromkeys(column for column, _ in QUALITY_CHECKS[name])
        others = [c for c in checked if c not in (*self.keys(name), AUDIT_CREATED, AUDIT_UPDATED)]
        return [F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in others]

    def quality(self) -> DataFrame:
        """The post-build checks over every table that exists."""
        tables = {n: self.current(n, columns=self._presence(n)) for n in QUALITY_CHECKS}
        present = {n: t for n, t in tables.items() if t is not None}
        checks = {n: c for n, c in QUALITY_CHECKS.items() if n in present}
        return quality_report(present, checks) if checks else self.spark.createDataFrame(
            [], "table_name string, column_name string, check_name string, failures bigint, passed boolean"
        )
