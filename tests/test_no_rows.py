"""Jobs over tables without rows return their columns and no rows."""

from __future__ import annotations

import pytest

from quayside import jobs
from quayside.entities import ALL


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for entity in ALL:
        spark.createDataFrame([], entity.bronze_schema).write.parquet(f"{folder}/{entity.bronze_table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [
    "compact_bronze", "customer_segments", "demand_forecast", "fact_drift_after_incremental", "fact_grain_check",
    "gold_fact_incremental", "gold_fact_order_scope", "gold_kept_current", "quality_alerts", "refresh_after_outage",
    "product_performance_monthly", "replay_nightly_runs", "revenue_by_country_at_order", "silver_customers_batch_cursor",
    "silver_customers_incremental", "stream_lines_await_orders",
])
def test_no_rows(spark, empty, name):
    found = getattr(jobs, name)(spark, empty)
    assert found.columns and found.collect() == []


def test_published_report_without_sales(spark, empty):
    found = jobs.publish_gold_tables(spark, empty)
    assert found.columns == ["dsc_product_name", "mtr_product_price", "dsc_customer_country"] and found.collect() == []
