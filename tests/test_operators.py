"""Dedup, upsert and the run-log resolution agree with plain sequential rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.functions.time import UTC
from tests.oracle import canonical
from quayside.operators import latest_per_key, resolve_latest, resolve_over_base, run_checks, upsert, with_audit

SCHEMA = "k bigint, u timestamp, v string"


def _t(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=UTC)


def test_latest_per_key_ties_and_nulls(spark):
    rows = [(1, _t(1), "a"), (1, _t(2), "b"), (1, _t(2), "c"), (1, None, "z"), (None, _t(1), "n1"), (None, _t(3), "n2"), (2, None, "x"), (2, None, None)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        out = {r.k: (r.u, r.v) for r in latest_per_key(spark.createDataFrame(rows, SCHEMA).repartition(3), ["k"], ["u"]).collect()}
        assert out[1][1] == "c"
        assert out[None][1] == "n2"
        assert out[2] == (None, "x")


def test_upsert_keeps_created_and_reinserts_null_keys(spark):
    run1, run2 = _t(1), _t(2)
    target = with_audit(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string"), run1)
    delta = with_audit(spark.createDataFrame([(1, "a2"), (3, "c"), (None, "n2")], "k bigint, v string"), run2)
    merged = {(r.k, r.v): r for r in upsert(target, delta, ["k"]).collect()}
    assert set(merged) == {(1, "a2"), (2, "b"), (3, "c"), (None, "n"), (None, "n2")}
    assert merged[(1, "a2")].audit_created_at.replace(tzinfo=None) == run1.replace(tzinfo=None)
    assert merged[(1, "a2")].audit_updated_at.replace(tzinfo=None) == run2.replace(tzinfo=None)
    again = upsert(upsert(target, delta, ["k"]), delta, ["k"]).where(F.col("k").isNotNull())
    assert sorted((r.k, r.v) for r in again.collect()) == [(1, "a2"), (2, "b"), (3, "c")]


def test_resolving_a_run_log_equals_sequential_upserts(spark):
    rng = random.Random(11)
    state = None
    log = []
    for run in range(1, 6):
        keys = rng.sample([None, 1, 2, 3, 4, 5, 6], 4)
        delta = with_audit(spark.createDataFrame([(k, f"v{run}{k}") for k in keys], "k bigint, v string"), _t(run))
        state = upsert(state, delta, ["k"])
        log.append(delta)
    stacked = log[0]
    for d in log[1:]:
        stacked = stacked.unionByName(d)
    want = canonical(state.collect())
    got = canonical(resolve_latest(stacked, ["k"]).collect())
    assert got == want
    later = stacked.where(F.col("audit_updated_at") > F.lit(_t(1)))
    assert canonical(resolve_over_base(log[0], later, ["k"]).collect()) == want


def test_current_rows_of_the_first_run_are_not_shuffled(spark, tmp_path):
    from quayside.plans.warehouse import Warehouse
    from quayside.sources.tables import run_id

    wh = Warehouse(spark, str(tmp_path))
    for run, shippers in ((_t(1), [1, 2, 3]), (_t(2), [3, 4])):
        rows = spark.createDataFrame([(str(k), k, f"shipper {k} of {run.hour}") for k in shippers], "sk_shipper string, code_shipper long, dsc_shipper_name string")
        wh.table("gold_dim_shippers").commit(run_id(run), with_audit(rows, run))
    current = wh.current("gold_dim_shippers")
    assert {r.code_shipper: r.dsc_shipper_name[-1] for r in current.collect()} == {1: "1", 2: "1", 3: "2", 4: "2"}
    plan = wh.current("gold_dim_shippers")._jdf.queryExecution().executedPlan().toString()
    kept_rows = plan[plan.index("Union"):].split("BroadcastExchange")[0]
    assert "FileScan" in kept_rows and "Exchange" not in kept_rows


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k bigint")
    report = {(r.column_name, r.check_name): r.failures for r in run_checks({"t": df}, {"t": [("k", "unique"), ("k", "not_null")]}).collect()}
    assert report == {("k", "unique"): 1, ("k", "not_null"): 1}


def test_run_log_table_refuses_a_different_schema(spark, tmp_path):
    import pytest

    from quayside.sources.tables import RunLogTable

    table = RunLogTable(spark, str(tmp_path / "t"))
    table.ensure()
    assert table.read() is None
    table.commit("20240101T010000000000", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    with pytest.raises(ValueError, match="schema mismatch"):
        table.commit("20240102T010000000000", spark.createDataFrame([(1, 2)], "k bigint, v bigint"))
    table.commit("20240102T010000000000", spark.createDataFrame([(2, "b")], "k bigint, v string"))
    assert sorted(r.k for r in table.read().collect()) == [1, 2]
