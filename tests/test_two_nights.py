"""A hand-worked two-night example through ingestion, silver, gold and the view.

Night 1 loads a handful of rows with every awkward case; night 2 changes a
few of them. The expected values were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import jobs
from quayside.entities import BY_NAME
from quayside.functions.time import UTC
from quayside.plans.gold import product_per_country
from quayside.plans.warehouse import BATCH_CURSOR, Warehouse
from quayside.sources.tables import RunLogTable

RUN_1 = dt.datetime(2024, 1, 2, 1, 5, tzinfo=UTC)
RUN_2 = dt.datetime(2024, 1, 3, 1, 5, tzinfo=UTC)
T1 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)
DATE = dt.datetime(1996, 7, 4, tzinfo=UTC)


def night_1():
    return {
        "categories": [(1, "Drinks", "d", T1, T1)],
        "products": [
            (10, "Tea", 1, 1, "box", Decimal("10.00"), T1, T1),
            (11, "Coffee", 1, 1, "bag", Decimal("2.50"), T1, T1),
            (12, "Salt", 1, 99, "kg", Decimal("1.00"), T1, T1),
        ],
        "customers": [
            (1, "A", "a", "x", "c", "1000", "Portugal", T1, T1),
            (2, "B", "b", "y", "c", "2000", "Spain", T1, T1),
            (3, "C", "c", "z", "c", "3000", "Italy", T1, dt.datetime(2000, 1, 1, tzinfo=UTC)),
            (4, "D", "d", "w", "c", "4000", "Peru", T1, None),
        ],
        "shippers": [(1, "Swift", "555", T1, T1)],
        "orders": [(100, 1, DATE, 1, T1, T1), (101, None, None, None, T1, T1), (102, 2, DATE, 1, T1, T1)],
        "order_details": [
            (1, 100, 10, 2, T1, T1),
            (2, 100, 11, 4, T1, T1),
            (3, 100, 12, 2, T1, T1),
            (4, 101, 10, 1, T1, T1),
            (5, 101, None, 5, T1, T1),
            (6, 102, 11, 1, T1, T1),
            (7, 102, 11, 3, T1, T1),
            (8, 103, None, 1, T1, T1),
        ],
    }


def night_2():
    rows = night_1()
    rows["customers"][1] = (2, "B", "b", "y", "c", "2000", "France", T1, dt.datetime(2024, 1, 2, 1, 2, tzinfo=UTC))
    rows["products"][0] = (10, "Tea", 1, 1, "box", Decimal("12.00"), T1, T2)
    rows["categories"][0] = (1, "Beverages", "d", T1, T2)
    rows["order_details"][0] = (1, 100, 10, 3, T1, T2)
    rows["order_details"][7] = (8, 103, 12, 1, T1, T2)
    return rows


def _source(spark, rows, name):
    return spark.createDataFrame(rows[name], BY_NAME[name].schema)


def _fact(wh):
    rows = (
        wh.current("gold_fact_order_details")
        .join(
            wh.current("gold_dim_products").select("sk_product", "code_product"), on="sk_product", how="left"
        )
        .collect()
    )
    return {(r.dd_code_order, r.code_product): r for r in rows}


def test_a_stopped_empty_run_does_not_move_the_mark(spark, tmp_path, monkeypatch):
    table = RunLogTable(spark, str(tmp_path / "t"))
    table.commit("1", spark.range(2))
    with monkeypatch.context() as stopped:
        stopped.setattr(RunLogTable, "_fs_path", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.commit_if_rows("2", spark.range(0))
    assert RunLogTable(spark, str(tmp_path / "t")).committed_runs() == ["1"]
    assert table.commit_if_rows("3", spark.range(1)) == 1
    assert RunLogTable(spark, str(tmp_path / "t")).committed_runs() == ["1", "3"]


def test_marks_of_missing_tables_are_the_floor(spark, tmp_path):
    marks = jobs.high_water_marks(spark, str(tmp_path))
    assert marks.count() == 6


def test_batch_of_a_stopped_run_is_taken_once(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    shippers = BY_NAME["shippers"]
    landed = lambda rows, at: spark.createDataFrame(rows, shippers.schema).withColumn("landed_at", F.lit(at))
    first = landed([(1, "Swift", "555", T1, T1)], RUN_1)
    both = first.unionByName(landed([(None, "Nameless", "556", T1, T1)], RUN_2))
    wh.refresh_silver(shippers, first, RUN_1, BATCH_CURSOR)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_commit", stop)
        with pytest.raises(InterruptedError):
            wh.refresh_silver(shippers, both, RUN_2, BATCH_CURSOR)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    day = dt.timedelta(days=1)
    assert wh.refresh_silver(shippers, both, RUN_2 + day, BATCH_CURSOR)
    assert not wh.refresh_silver(shippers, both, RUN_2 + 2 * day, BATCH_CURSOR)
    assert sorted(r.dsc_shipper_name for r in wh.current("silver_shippers").collect()) == ["Nameless", "Swift"]


def test_long_logs_are_compacted_and_the_last_night_can_run_again(spark, tmp_path):
    shippers = BY_NAME["shippers"]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    history = spark.createDataFrame([], shippers.bronze_schema)
    for night in range(6):
        run_ts = RUN_1 + dt.timedelta(days=night)
        new = [(1, f"Swift {night}", "555", T1, run_ts), (10 + night, "New", None, T1, run_ts), (None, "Nameless", None, T1, run_ts)]
        history = history.unionByName(spark.createDataFrame(new, shippers.schema).withColumn("landed_at", F.lit(run_ts)))
        wh.refresh({"shippers": history}, run_ts, models=["shippers"], cursor=BATCH_CURSOR, most_runs=2)
        assert len(wh.table("silver_shippers").committed_runs()) <= 3
    names = lambda: sorted(r.dsc_shipper_name for r in Warehouse(spark, wh.root).current("silver_shippers").collect())
    want = sorted(["Swift 5"] + 6 * ["New"] + 6 * ["Nameless"])
    assert names() == want
    again = Warehouse(spark, wh.root)
    again.refresh({"shippers": history}, run_ts, models=["shippers"], cursor=BATCH_CURSOR, most_runs=2)
    assert names() == want
