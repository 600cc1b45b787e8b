"""Runnable jobs: each takes a Spark session and the folder of raw tables.

The folder holds the six ``bronze_*`` history tables and ``landing_lines``
as Parquet datasets (see :class:`quayside.sources.raw.RawZone`). Every job
returns a lazy DataFrame; the caller writes or collects it. Jobs that
maintain tables write under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quayside.entities import ALL, BY_NAME
from quayside.entities import CUSTOMERS as _CUSTOMERS
from quayside.entities import ORDER_DETAILS as _ORDER_DETAILS
from quayside.entities import ORDERS as _ORDERS
from quayside.functions.time import UTC as _UTC
from quayside.plans import alerts as _alerts
from quayside.plans import approx as _approx
from quayside.plans import gold as _gold
from quayside.plans import history as _history
from quayside.plans import kept_current as _kept_current
from quayside.plans import learning as _learning
from quayside.plans import maintenance as _maintenance
from quayside.plans import monitors as _monitors
from quayside.plans import nightly as _nightly
from quayside.plans import replay as _replay
from quayside.plans import reports as _reports
from quayside.plans.build import FullBuild
from quayside.plans.silver import DEFAULT_RUN_TS as _DEFAULT_RUN_TS
from quayside.plans.warehouse import BATCH_CURSOR, Warehouse
from quayside.session import scratch_folder, use_warehouse_time_zone
from quayside.sources import landing as _landing
from quayside.sources.raw import RawZone
from quayside.sources.raw import landed_until as _landed_until
from quayside.sources.bronze import CREATED_DAY as _CREATED_DAY
from quayside.sources.bronze import BronzeTable as _BronzeTable
from quayside.sources.tables import RunLogTable as _RunLogTable
from quayside.sources.tables import run_id as _run_id
from quayside.streaming import awaiting as _awaiting
from quayside.streaming import jobs as _streams


def raw_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six bronze histories of a raw folder, by entity name."""
    use_warehouse_time_zone(spark)
    zone = RawZone(spark, root)
    return {e.name: zone.bronze(e) for e in ALL}


def full_build(spark: SparkSession, root: str, literal_unknown: bool = False) -> FullBuild:
    """Lazy silver and gold tables of a full build over the raw folder."""
    return FullBuild(raw_bronze(spark, root), literal_unknown=literal_unknown)


def _table(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        bronze = raw_bronze(spark, root)
        written = _fresh_warehouse(spark).refresh_table(name, bronze, _DEFAULT_RUN_TS)
        # Without any row no table was written; the lazy build has its columns.
        return FullBuild(bronze).table(name) if written is None else written

    job.__name__ = name
    job.__doc__ = f"{name} built from the raw folder's bronze tables, written to a new warehouse and read back."
    return job


silver_categories = _table("silver_categories")
silver_customers = _table("silver_customers")
silver_products = _table("silver_products")
silver_shippers = _table("silver_shippers")
silver_orders = _table("silver_orders")
silver_order_details = _table("silver_order_details")
gold_dim_customers = _table("gold_dim_customers")
gold_dim_products = _table("gold_dim_products")
gold_dim_shippers = _table("gold_dim_shippers")
gold_fact_order_details = _table("gold_fact_order_details")


def gold_dim_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order dates with year, quarter, month and weekday, under the fact's date keys."""
    return _gold.gold_dim_order_dates(full_build(spark, root).silver_orders)


def gold_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its keys, total value and item count."""
    b = full_build(spark, root)
    return _gold.gold_fact_orders(b.silver_order_details, b.silver_orders)


def fact_from_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with keys looked up in the dimensions; missing codes and orphans are told apart."""
    b = full_build(spark, root)
    return _gold.fact_from_dimensions(
        b.silver_order_details, b.silver_orders, b.gold_dim_products, b.gold_dim_customers, b.gold_dim_shippers
    )


def product_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view of a full build, published as a view evaluated on read."""
    report = full_build(spark, root).product_per_country
    return _gold.publish_view(spark, "product_per_country", report)


def product_per_country_literal_unknown(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view where missing keys point at the unknown member ('N/A')."""
    report = full_build(spark, root, literal_unknown=True).product_per_country
    return _gold.publish_view(spark, "product_per_country_literal_unknown", report)

ENTITIES = BY_NAME


# Sales reports over a full build -----------------------------------------------


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, orders and lines per normalised customer country."""
    b = full_build(spark, root)
    return _reports.revenue_by_country(b.gold_fact_order_details, b.gold_dim_customers)


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and orders per product."""
    b = full_build(spark, root)
    return _reports.revenue_by_product(b.gold_fact_order_details, b.gold_dim_products)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and products per category name."""
    b = full_build(spark, root)
    return _reports.revenue_by_category(b.gold_fact_order_details, b.gold_dim_products)


def revenue_by_shipper(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and lines per shipper."""
    b = full_build(spark, root)
    return _reports.revenue_by_shipper(b.gold_fact_order_details, b.gold_dim_shippers)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and units per month of the order date."""
    b = full_build(spark, root)
    return _reports.monthly_revenue(b.gold_fact_order_details, b.silver_orders)


def product_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, customers and growth per product, with share and rank in its category."""
    b = full_build(spark, root)
    return _reports.product_performance_monthly(b.gold_fact_order_details, b.silver_orders, b.gold_dim_products)


def revenue_by_country_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the customer's country when ordering, beside today's."""
    b = full_build(spark, root)
    addresses = _history.country_intervals(b.bronze["customers"])
    return _reports.revenue_by_country_at_order(b.gold_fact_order_details, b.silver_orders, b.silver_customers, addresses)


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by revenue in each country."""
    b = full_build(spark, root)
    return _reports.top_products_per_country(b.gold_fact_order_details, b.gold_dim_customers, b.gold_dim_products)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, average order value and first and last order per customer."""
    b = full_build(spark, root)
    return _reports.customer_lifetime_value(b.gold_fact_order_details, b.silver_orders, b.gold_dim_customers)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units per number of distinct products in an order."""
    b = full_build(spark, root)
    return _reports.basket_size_distribution(b.gold_fact_order_details)


def product_pairs_in_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together in at least two orders, with support counts."""
    b = full_build(spark, root)
    return _reports.product_pairs_in_orders(b.silver_order_details)


def repeat_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per first-order month and the share who came back later."""
    b = full_build(spark, root)
    return _reports.repeat_customer_cohorts(b.silver_orders)


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per country."""
    b = full_build(spark, root)
    return _approx.approx_distinct_customers_by_country(b.gold_fact_order_details, b.gold_dim_customers)


def approx_order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    b = full_build(spark, root)
    return _approx.approx_order_value_percentiles(b.gold_fact_order_details)


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of current order lines."""
    b = full_build(spark, root)
    return _approx.approx_heavy_hitter_products(b.silver_order_details)


# Monitors and history ----------------------------------------------------------


def _bronze_by_table(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {f"bronze_{name}": df for name, df in raw_bronze(spark, root).items()}


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Greatest change time held by each bronze table, the floor for a missing one."""
    raw = RawZone(spark, root)
    return _monitors.high_water_marks(
        spark, {e.bronze_table: raw.bronze(e) if raw.has(e.bronze_table) else None for e in ALL}
    )


def daily_change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, new keys and updates landed per table and nightly run."""
    return _monitors.daily_change_volume(_bronze_by_table(spark, root))


def replayed_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per bronze table, from batches loaded twice."""
    return _monitors.replayed_duplicate_rows(_bronze_by_table(spark, root))


def null_business_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows without a business key, per table."""
    return _monitors.null_business_keys(_bronze_by_table(spark, root))


def unextractable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows the strict change-time extraction can never pick up."""
    return _monitors.unextractable_changes(_bronze_by_table(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Versions landed after the nightly run that was due to extract them."""
    return _monitors.late_arrivals(_bronze_by_table(spark, root))


def missed_silver_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes an incremental silver run skips by comparing with its own run time."""
    return _monitors.missed_silver_changes(_bronze_by_table(spark, root))


def key_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many keys have each number of distinct versions."""
    return _monitors.key_version_counts(_bronze_by_table(spark, root))


def same_time_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest change time is shared by differing versions."""
    return _monitors.same_time_conflicts(_bronze_by_table(spark, root))


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country values differing only in case or surrounding white space."""
    return _monitors.country_spelling_variants(full_build(spark, root).silver_customers)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Current rows pointing at keys with no current row."""
    b = full_build(spark, root)
    return _monitors.orphan_references({name: b.table(name) for name in _SILVER_NAMES})


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 27 column checks over the silver and gold tables of a full build."""
    b = full_build(spark, root)
    return _monitors.quality_report({name: b.table(name) for name in _monitors.QUALITY_CHECKS})


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The checks whose failures appeared, grew, shrank or vanished with each nightly load."""
    return _alerts.quality_alerts(raw_bronze(spark, root))


def customers_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's state as known at the end of 2024-09-30."""
    return _history.customers_as_of(raw_bronze(spark, root)["customers"])


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer version with its validity interval."""
    return _history.customer_history_scd2(raw_bronze(spark, root)["customers"])


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price changes per product with the relative change."""
    return _history.product_price_history(raw_bronze(spark, root)["products"])


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Units and orders in the four weeks before and after each price change."""
    b = full_build(spark, root)
    return _history.price_change_effect(product_price_history(spark, root), b.silver_order_details, b.silver_orders)


def order_line_price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines valued at the price in force when they last changed."""
    bronze = raw_bronze(spark, root)
    return _history.order_line_price_as_of(bronze["order_details"], bronze["products"])


def order_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Orders changed after creation: versions and what moved."""
    return _history.order_revisions(raw_bronze(spark, root)["orders"])


_SILVER_NAMES = [e.silver_table for e in ALL]
# The catalog database of the published gold tables, and the nights (load, refresh) published there.
_GOLD_DATABASE = "quayside_gold"
_CURRENT_DATABASE = "quayside_current"
_PUBLISHED_NIGHTS = tuple(
    (_dt.datetime(2024, 12, day, 1, 0, tzinfo=_UTC), _dt.datetime(2024, 12, day, 2, 0, tzinfo=_UTC)) for day in (29, 31)
)


# Incremental runs ------------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def silver_customers_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Customers after two nightly silver runs comparing change time with silver's own run time."""
    bronze = raw_bronze(spark, root)["customers"]
    return _replay.replay_silver(_fresh_warehouse(spark), _CUSTOMERS, bronze)


def silver_customers_batch_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Customers after two nightly runs where night 2 takes the newly landed batch."""
    bronze = raw_bronze(spark, root)["customers"]
    return _replay.replay_silver(_fresh_warehouse(spark), _CUSTOMERS, bronze, cursor=BATCH_CURSOR)


def gold_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The fact after a full build and one incremental night (changed lines only)."""
    return _replay.replay_fact(_fresh_warehouse(spark), raw_bronze(spark, root))


def gold_fact_order_scope(spark: SparkSession, root: str) -> DataFrame:
    """The fact after a full build and one night re-measuring whole touched orders."""
    return _replay.replay_fact(_fresh_warehouse(spark), raw_bronze(spark, root), order_scope=True)


def refresh_after_outage(spark: SparkSession, root: str) -> DataFrame:
    """The fact after missed nights: every load taken, whole orders measured, missing keys unknown."""
    return _replay.replay_fact(
        _fresh_warehouse(spark), raw_bronze(spark, root), _replay.OUTAGE_NIGHTS,
        order_scope=True, cursor=BATCH_CURSOR, literal_unknown=True,
    )


def publish_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view by name after two refreshes, of which the second is published over the first."""
    bronze = raw_bronze(spark, root)
    wh = _fresh_warehouse(spark)
    for load, run in _PUBLISHED_NIGHTS:
        wh.refresh({name: _landed_until(rows, load) for name, rows in bronze.items()}, run)
        _nightly.publish_gold(wh, _GOLD_DATABASE)
    return spark.table(f"{_GOLD_DATABASE}.product_per_country")


def gold_kept_current(spark: SparkSession, root: str) -> DataFrame:
    """The fact after monthly refreshes in which edited headers, renamed categories and moved lines count."""
    bronze = raw_bronze(spark, root)
    return _kept_current.gold_kept_current(bronze, _kept_current.month_end_loads(bronze["order_details"]), _CURRENT_DATABASE)


def fact_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """(order, product) pairs held by more than one fact row after an incremental night."""
    return _monitors.fact_grain_check(gold_fact_incremental(spark, root))


def replay_nightly_runs(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines after replaying every night of 2024 in order."""
    bronze = raw_bronze(spark, root)
    return _replay.replay_nightly_runs(_fresh_warehouse(spark), bronze["products"], bronze["order_details"])


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """A full nightly refresh of a new warehouse; returns its quality checks."""
    wh = _fresh_warehouse(spark)
    return wh.refresh(raw_bronze(spark, root), _DEFAULT_RUN_TS)


# Landing lines -------------------------------------------------------------------


def _landing_tables(spark: SparkSession, base: str) -> tuple[_RunLogTable, _RunLogTable]:
    """The bronze order lines and the quarantine that landed lines are loaded into."""
    return (
        _RunLogTable(
            spark, f"{base}/bronze_order_details", partition_by=["created_day"], schema=_streams.LANDED_BRONZE_SCHEMA
        ),
        _RunLogTable(spark, f"{base}/quarantine_landing_lines", schema=_streams.QUARANTINE_SCHEMA),
    )


def _load_landing(spark: SparkSession, root: str) -> tuple[_RunLogTable, _RunLogTable]:
    use_warehouse_time_zone(spark)
    bronze, quarantine = _landing_tables(spark, scratch_folder(spark, "landing"))
    classified = _landing.classify_lines(RawZone(spark, root).landing_lines())
    _landing.load_landing_batch(classified, _ORDER_DETAILS, bronze, quarantine, _run_id(_DEFAULT_RUN_TS))
    return bronze, quarantine


def load_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid order-line export lines, appended to bronze; invalid lines go to the quarantine."""
    return _load_landing(spark, root)[0].read().drop("created_day", "run")


def quarantine_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that do not parse under their entity's declared schema, as written to the quarantine."""
    return _load_landing(spark, root)[1].read().drop("run")


def refresh_from_landed_exports(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact of a full build over bronze and the landed export files of every entity."""
    bronze = raw_bronze(spark, root)
    base = scratch_folder(spark, "exports")
    landed = {e.name: _BronzeTable(spark, f"{base}/{e.bronze_table}", e) for e in ALL}
    classified = _landing.classify_lines(RawZone(spark, root).landing_lines())
    _landing.load_exports(classified, landed, _landing_tables(spark, base)[1], _run_id(_DEFAULT_RUN_TS))
    extended = {
        name: rows.unionByName(landed[name].read().select(*rows.columns)) for name, rows in bronze.items()
    }
    return FullBuild(extended).gold_fact_order_details


def landing_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed export file: lines, blank, quarantined and valid."""
    use_warehouse_time_zone(spark)
    return _landing.load_report(_landing.classify_lines(RawZone(spark, root).landing_lines()))


# Maintenance -------------------------------------------------------------------------


def compact_bronze(spark: SparkSession, root: str) -> DataFrame:
    """bronze_order_details rewritten without repeated rows, by creation day."""
    bronze = raw_bronze(spark, root)["order_details"]
    folder = f"{scratch_folder(spark, 'compaction')}/bronze_order_details"
    table = _RunLogTable(spark, folder, [_CREATED_DAY], _maintenance.history_schema(_ORDER_DETAILS))
    return _maintenance.compact_bronze(bronze, _ORDER_DETAILS, table, _DEFAULT_RUN_TS)


# Streaming ---------------------------------------------------------------------------


def stream_landing_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines streamed into bronze order lines, bad lines quarantined."""
    use_warehouse_time_zone(spark)
    base = scratch_folder(spark, "stream")
    lines = RawZone(spark, root).stream("landing_lines", _streams.LANDING_SCHEMA)
    return _streams.stream_landing_to_bronze(lines, *_landing_tables(spark, base), f"{base}/_checkpoint")


def stream_silver_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines kept up to date from streamed bronze versions."""
    use_warehouse_time_zone(spark)
    base = scratch_folder(spark, "stream")
    bronze = RawZone(spark, root).stream(_ORDER_DETAILS.bronze_table, _ORDER_DETAILS.bronze_schema)
    return _streams.stream_silver_order_details(
        bronze, _RunLogTable(spark, f"{base}/silver_order_details", schema=_ORDER_DETAILS.schema), f"{base}/_checkpoint"
    )


def stream_hourly_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streamed order-line changes and units per hour of change time."""
    use_warehouse_time_zone(spark)
    base = scratch_folder(spark, "stream")
    bronze = RawZone(spark, root).stream(_ORDER_DETAILS.bronze_table, _ORDER_DETAILS.bronze_schema)
    return _streams.stream_hourly_change_counts(bronze, f"{base}/hourly", f"{base}/_checkpoint")


def stream_daily_orders_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Streamed daily order changes, each day closed after two days of lateness."""
    use_warehouse_time_zone(spark)
    base = scratch_folder(spark, "stream")
    bronze = RawZone(spark, root).stream(_ORDERS.bronze_table, _ORDERS.bronze_schema)
    return _streams.stream_daily_orders_watermarked(bronze, f"{base}/daily", f"{base}/_checkpoint")


def stream_lines_await_orders(spark: SparkSession, root: str) -> DataFrame:
    """Streamed order lines with the header of their order, which may land up to five days later."""
    use_warehouse_time_zone(spark)
    lines, orders = (RawZone(spark, root).stream(e.bronze_table, e.bronze_schema) for e in (_ORDER_DETAILS, _ORDERS))
    return _awaiting.stream_lines_await_orders(lines, orders, scratch_folder(spark, "stream"), ended=True)


# Learned models ------------------------------------------------------------------------


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write what a model reads several times, so the full build behind it runs once."""
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily unit forecast per product for the 28 days after the last sale."""
    b = full_build(spark, root)
    daily = _learning.daily_product_units(b.silver_order_details, b.silver_orders)
    return _learning.forecast_demand(_written(daily, "daily-units"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers clustered on recency, frequency and spend."""
    b = full_build(spark, root)
    features = _learning.customer_features(b.gold_fact_order_details, b.silver_orders, b.gold_dim_customers)
    return _learning.segment_customers(_written(features, "customer-features"))


def fact_drift_after_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows where the second nightly run differs from a full rebuild of that night."""
    bronze = raw_bronze(spark, root)
    incremental = _replay.replay_fact(_fresh_warehouse(spark), bronze)
    night_two = {
        name: _landed_until(bronze[name], _replay.NIGHT_2_LOAD) for name in ("products", "orders", "order_details")
    }
    night = ((_replay.NIGHT_2_LOAD, _replay.NIGHT_2_RUN),)
    rebuilt = _replay.replay_fact(_fresh_warehouse(spark), night_two, nights=night)
    return _replay.fact_drift(incremental, rebuilt)
