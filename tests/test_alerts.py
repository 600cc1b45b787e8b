"""Alerts add up to what full builds of single nights find."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.time import UTC
from quayside.jobs import raw_bronze
from quayside.plans.alerts import quality_alerts
from quayside.plans.build import FullBuild
from quayside.plans.monitors import QUALITY_CHECKS, RELATIONS, orphan_references, quality_report
from quayside.sources.raw import landed_until


def checked(bronze):
    """Failures of every check over a full build, without those that pass."""
    build = FullBuild(bronze)
    rows = quality_report({name: build.table(name) for name in QUALITY_CHECKS}).where("failures > 0").collect()
    found = {(r.table_name, r.column_name, r.check_name): r.failures for r in rows}
    names = {relation: (table, column, "reference") for relation, table, column, *_ in RELATIONS}
    orphans = orphan_references({t: build.table(t) for relation in RELATIONS for t in (relation[1], relation[3])})
    for r in orphans.groupBy("relation").agg(F.sum("referencing_rows").alias("n")).collect():
        found[names[r.relation]] = r.n
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_add_up_to_full_builds(spark, data_root, folder):
    bronze = raw_bronze(spark, f"{data_root}/{folder}")
    alerts = [
        (r.at / 1_000_000, (r.table_name, r.column_name, r.check_name), r.previous_failures, r.failures, r.alert)
        for r in quality_alerts(bronze).withColumn("at", F.unix_micros("night")).orderBy("night").collect()
    ]
    for night in (dt.datetime(2024, 5, 17, 1, tzinfo=UTC), dt.datetime(2025, 1, 1, tzinfo=UTC)):
        last = {check: failures for at, check, _, failures, _ in alerts if at <= night.timestamp()}
        assert {c: n for c, n in last.items() if n} == checked({n: landed_until(t, night) for n, t in bronze.items()})
    known = {}
    for _, check, before, failures, alert in alerts:
        assert known.get(check, 0) == before != failures
        assert alert == ("new" if not before else "fixed" if not failures else "worse" if failures > before else "better")
        known[check] = failures
