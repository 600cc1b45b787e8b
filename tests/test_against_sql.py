"""Every model and report equals its reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from quayside import jobs
from quayside.plans import landing_sql, monitors_sql, oracle_sql, replay_sql, reports
from quayside.plans.maintenance import COMPACT_BRONZE_SQL
from quayside.streaming import oracle_sql as stream_sql
from tests.oracle import assert_same

CASES = {
    **{name: (getattr(jobs, name), sql) for name, sql in oracle_sql.SILVER_SQL.items()},
    "gold_dim_customers": (jobs.gold_dim_customers, oracle_sql.GOLD_DIM_CUSTOMERS_SQL),
    "gold_dim_products": (jobs.gold_dim_products, oracle_sql.GOLD_DIM_PRODUCTS_SQL),
    "gold_dim_shippers": (jobs.gold_dim_shippers, oracle_sql.GOLD_DIM_SHIPPERS_SQL),
    "gold_fact_order_details": (jobs.gold_fact_order_details, oracle_sql.GOLD_FACT_ORDER_DETAILS_SQL),
    "gold_dim_order_dates": (jobs.gold_dim_order_dates, oracle_sql.GOLD_DIM_ORDER_DATES_SQL),
    "gold_fact_orders": (jobs.gold_fact_orders, oracle_sql.GOLD_FACT_ORDERS_SQL),
    "fact_from_dimensions": (jobs.fact_from_dimensions, oracle_sql.FACT_FROM_DIMENSIONS_SQL),
    "product_per_country": (jobs.product_per_country, oracle_sql.PRODUCT_PER_COUNTRY_SQL),
    "product_per_country_literal_unknown": (
        jobs.product_per_country_literal_unknown,
        oracle_sql.PRODUCT_PER_COUNTRY_LITERAL_UNKNOWN_SQL,
    ),
    **{
        name: (getattr(jobs, name), getattr(reports, name.upper() + "_SQL"))
        for name in [
            "revenue_by_country",
            "revenue_by_product",
            "revenue_by_category",
            "revenue_by_shipper",
            "monthly_revenue",
            "product_performance_monthly",
            "revenue_by_country_at_order",
            "top_products_per_country",
            "customer_lifetime_value",
            "basket_size_distribution",
            "product_pairs_in_orders",
            "repeat_customer_cohorts",
        ]
    },
    **{
        name: (getattr(jobs, name), getattr(monitors_sql, name.upper() + "_SQL"))
        for name in [
            "high_water_marks",
            "daily_change_volume",
            "replayed_duplicate_rows",
            "null_business_keys",
            "unextractable_changes",
            "late_arrivals",
            "missed_silver_changes",
            "key_version_counts",
            "same_time_conflicts",
            "country_spelling_variants",
            "orphan_references",
            "quality_report",
            "customers_as_of",
            "customer_history_scd2",
            "product_price_history",
            "price_change_effect",
            "order_line_price_as_of",
            "order_revisions",
        ]
    },
    **{
        name: (getattr(jobs, name), getattr(replay_sql, name.upper() + "_SQL"))
        for name in [
            "silver_customers_incremental",
            "silver_customers_batch_cursor",
            "gold_fact_incremental",
            "gold_fact_order_scope",
            "fact_grain_check",
            "fact_drift_after_incremental",
            "refresh_after_outage",
            "publish_gold_tables",
        ]
    },
    # A first refresh builds the same tables as a full build, so its checks give the same report.
    "refresh_warehouse": (jobs.refresh_warehouse, monitors_sql.QUALITY_REPORT_SQL),
    "load_landing_lines": (jobs.load_landing_lines, landing_sql.LOAD_LANDING_LINES_SQL),
    "quarantine_landing_lines": (jobs.quarantine_landing_lines, landing_sql.QUARANTINE_LANDING_LINES_SQL),
    "refresh_from_landed_exports": (jobs.refresh_from_landed_exports, landing_sql.REFRESH_FROM_LANDED_EXPORTS_SQL),
    "landing_load_report": (jobs.landing_load_report, landing_sql.LANDING_LOAD_REPORT_SQL),
    "compact_bronze": (jobs.compact_bronze, COMPACT_BRONZE_SQL),
    "stream_silver_order_details": (jobs.stream_silver_order_details, stream_sql.STREAM_SILVER_ORDER_DETAILS_SQL),
    "stream_lines_await_orders": (jobs.stream_lines_await_orders, stream_sql.STREAM_LINES_AWAIT_ORDERS_SQL),
    "stream_hourly_change_counts": (jobs.stream_hourly_change_counts, stream_sql.STREAM_HOURLY_CHANGE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), small, sql)


ODD_CASES = sorted(set(CASES) - {"stream_silver_order_details", "stream_hourly_change_counts", "compact_bronze"})


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name", ["load_landing_lines", "quarantine_landing_lines"])
def test_landed_lines_of_the_large_tables(spark, data_root, name):
    """The smaller folders hold no valid order lines, so the load is also compared where it has some."""
    job, sql = CASES[name]
    folder = f"{data_root}/sf0.1"
    result = job(spark, folder)
    assert not result.isEmpty()
    assert_same(result, folder, sql)
