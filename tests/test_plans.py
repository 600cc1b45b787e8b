"""Physical plans: pushed filters, partial aggregation, no Python in reports."""

from __future__ import annotations

import datetime as dt

from quayside import jobs
from quayside.entities import ORDER_DETAILS
from quayside.functions.time import UTC
from quayside.operators.incremental import changed_since
from quayside.plans.repair import with_skipped
from quayside.plans.silver import current_versions
from quayside.plans.warehouse import FACT, Warehouse
from quayside.session import scratch_folder
from quayside.sources.raw import RawZone, landed_until


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_filter_reaches_the_scan(spark, small):
    bronze = RawZone(spark, small).bronze(ORDER_DETAILS)
    mark = dt.datetime(2024, 6, 1, 12, 0, 0, 500000, tzinfo=UTC)
    plan = _plan(changed_since(bronze, "updated_at", mark, cut_to_seconds=True))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_dedup_combines_before_the_shuffle(spark, small):
    plan = _plan(current_versions(RawZone(spark, small).bronze(ORDER_DETAILS), ORDER_DETAILS))
    assert "partial_max" in plan


def test_reports_stay_on_the_jvm_and_prune_tables(spark, small):
    for job in (jobs.revenue_by_country, jobs.top_products_per_country, jobs.product_pairs_in_orders, jobs.quality_report):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan
    assert "bronze_customers" not in _plan(jobs.revenue_by_shipper(spark, small))


def test_checks_shuffle_only_what_they_need(spark, small):
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    night = dt.datetime(2024, 12, 1, 1, tzinfo=UTC)
    bronze = jobs.raw_bronze(spark, small)
    wh.refresh({name: landed_until(rows, night) for name, rows in bronze.items()}, night)
    checks = wh.refresh(bronze, night + dt.timedelta(days=1), cursor="batch")
    assert len(wh.table(FACT).committed_runs()) == 2
    resolved = [line for line in _plan(checks).splitlines() if "max(struct(" in line]
    assert not any("mtr_order_total_value" in line for line in resolved)
    assert checks.count() == 27


def test_marking_skipped_rows_does_not_gather_a_load_in_one_task(spark, small):
    history = RawZone(spark, small).bronze(ORDER_DETAILS)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for a table too large to be sent to every task
    try:
        plan = _plan(with_skipped(history))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
