"""Learned models: held-out accuracy of the forecast, separation of the segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from quayside.jobs import full_build
from quayside.plans.learning import customer_features, daily_product_units, forecast_demand, segment_customers


def test_forecast_covers_every_product_and_beats_the_mean(spark, data_root):
    b = full_build(spark, f"{data_root}/sf0.01")
    daily = daily_product_units(b.silver_order_details, b.silver_orders).cache()
    last = daily.agg(F.max("day")).first()[0]
    cutoff = last - dt.timedelta(days=28)
    known = daily.where(F.col("day") <= F.lit(cutoff))
    forecast = forecast_demand(known, last_day=cutoff).cache()
    assert forecast.count() == 28 * known.select("code_product").distinct().count()
    mean = known.groupBy("code_product").agg(
        (F.sum("units") / (F.datediff(F.lit(cutoff), F.min("day")) + 1)).alias("mean")
    )
    actual = daily.where(F.col("day") > F.lit(cutoff)).withColumnRenamed("day", "forecast_date")
    joined = forecast.join(actual, on=["code_product", "forecast_date"], how="left").fillna(0.0, subset=["units"])
    scores = joined.join(mean, on="code_product").agg(
        F.avg(F.pow(F.col("units_forecast") - F.col("units"), F.lit(2))).alias("model"),
        F.avg(F.pow(F.col("mean") - F.col("units"), F.lit(2))).alias("mean"),
    ).first()
    assert scores.model < scores.mean
    assert forecast.where(F.col("units_forecast") < 0).count() == 0


def test_segments_are_separated_and_stable(spark, data_root):
    b = full_build(spark, f"{data_root}/sf0.01")
    features = customer_features(b.gold_fact_order_details, b.silver_orders, b.gold_dim_customers)
    first = segment_customers(features)
    second = segment_customers(features)
    assert first.select("segment").distinct().count() == 4
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    spend = {r.segment: r.m for r in first.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert spend[0] == max(spend.values())
    logged = first.select(
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p("monetary").alias("m"),
        F.col("segment").cast("double").alias("prediction"),
    )
    raw = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    assert ClusteringEvaluator().evaluate(scaled) > 0.2
