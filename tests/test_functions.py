"""Column expressions: hashed keys, timestamp text, money and the run calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions import (
    allocate_evenly,
    due_run,
    foreign_key,
    line_amount,
    normalize_country,
    surrogate_key,
    timestamp_key,
    timestamp_text,
)
from quayside.functions.time import UTC


def test_hashed_keys(spark):
    df = spark.createDataFrame([(1,), (None,)], "k bigint")
    rows = df.select(surrogate_key("k").alias("sk"), foreign_key("k").alias("fk"), foreign_key("k", True).alias("lit")).collect()
    assert rows[0].sk == "a4ayc/80/OGda4BO/1o/V0etpOqiLx1JwB5S3beHW0s="
    assert rows[1].sk is None
    assert rows[1].fk == "G61rjPlxMfzquFQ+gfd1cZX7sdNrN27plK0c8XaZxGQ="
    assert rows[1].lit == "-1"


def test_timestamp_text_and_key(spark):
    times = [
        dt.datetime(1996, 7, 4, tzinfo=UTC),
        dt.datetime(1996, 7, 4, 0, 0, 0, 120000, tzinfo=UTC),
        dt.datetime(1996, 7, 4, 0, 0, 0, 123456, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "ts timestamp")
    rows = df.select(timestamp_text("ts").alias("t"), timestamp_key("ts").alias("k")).collect()
    assert [r.t for r in rows[:3]] == [
        "1996-07-04 00:00:00+00",
        "1996-07-04 00:00:00.120+00",
        "1996-07-04 00:00:00.123456+00",
    ]
    assert rows[0].k == "oq9G1lXVxX08WJExMnaTjR/ztNDxuOp55JNVp5OAAYs="
    assert rows[3].k == "G61rjPlxMfzquFQ+gfd1cZX7sdNrN27plK0c8XaZxGQ="


def test_money_keeps_nine_places(spark):
    df = spark.createDataFrame(
        [(3, Decimal("2.123456789"), Decimal("32"), 3), (None, Decimal("1"), Decimal("1"), 0), (2, None, Decimal("-1"), 3)],
        "q bigint, p decimal(38,9), t decimal(38,9), n bigint",
    )
    rows = df.select(line_amount("q", "p").alias("a"), allocate_evenly("t", "n").alias("e")).collect()
    assert rows[0].a == Decimal("6.370370367") and rows[0].e == Decimal("10.666666667")
    assert rows[1].a is None and rows[1].e is None
    assert rows[2].a is None and rows[2].e == Decimal("-0.333333333")


def test_due_run_and_country(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2023, 5, 1, tzinfo=UTC), " Spain "),
            (dt.datetime(2024, 3, 5, 0, 30, tzinfo=UTC), "SPAIN"),
            (dt.datetime(2024, 3, 5, 1, 0, tzinfo=UTC), "spain"),
        ],
        "u timestamp, c string",
    )
    rows = df.select(due_run("u").alias("d"), normalize_country("c").alias("n")).collect()
    naive = [r.d.replace(tzinfo=None) for r in rows]
    assert naive == [dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 3, 5, 1), dt.datetime(2024, 3, 6, 1)]
    assert {r.n for r in rows} == {"spain"}
