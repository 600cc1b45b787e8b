"""Orders are brought in line with a source that lost and changed rows silently."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quayside.jobs import raw_bronze
from quayside.plans.reconcile import differences, differing_ranges


def test_differences_of_small_tables(spark):
    held = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (700, "d"), (None, "e"), (-5, "f")], "k long, v string")
    source = spark.createDataFrame([("a", 1), (None, 2), ("x", 3), ("n", 900), (None, -5)], "v string, k long")
    found = {r.k: (r.difference, r.v) for r in differences(held, source, "k").collect()}
    assert found == {3: ("altered", "x"), 700: ("deleted", None), 900: ("missing", "n"), -5: ("altered", None)}
    assert differences(source.where("false"), source.where("false"), "k").count() == 0


def test_equal_ranges_are_not_looked_into(spark):
    held = spark.range(100_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    source = held.where("k <> 70000").withColumn("v", F.when(F.col("k") == 5, 9).otherwise(F.col("v")))
    assert [r.range for r in differing_ranges(held, source, "k", 256).orderBy("range").collect()] == [0, 70000 // 256]
