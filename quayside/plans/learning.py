"""Learned models over the warehouse: demand forecasts and customer segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
# Age at which a day of history weighs half as much as the last one.
HALF_LIFE_DAYS = 60
# Days of history that outweigh the pull of trend and profile towards the mean.
SHRINKAGE = 14.0
SEGMENTS = 4

FORECAST_SCHEMA = "code_product bigint, forecast_date date, units_forecast double"


def daily_product_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product and calendar day of the order date.

    Lines are aggregated per (product, day) before any per-product work,
    so a best seller becomes one row per day, not one row per line.
    """
    dates = orders.where(F.col("code_order").isNotNull()).select(
        "code_order", F.to_date("dsc_order_date").alias("day")
    )
    return (
        lines.where(F.col("code_product").isNotNull())
        .join(dates, on="code_order")
        .where(F.col("day").isNotNull())
        .groupBy("code_product", "day")
        .agg(F.sum("mtr_quantity").cast("double").alias("units"))
    )


def _fit_and_forecast(last_day: pd.Timestamp, horizon: int):
    def profile(dates: pd.DatetimeIndex) -> np.ndarray:
        """A trend in years before the last day, and the day of the week."""
        weekday = np.eye(7)[dates.dayofweek]
        return np.column_stack([(dates - last_day).days / 365.0, weekday])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(pdf["day"])
        calendar = pd.date_range(days.min(), last_day, freq="D")
        units = pdf.assign(day=days).set_index("day")["units"].reindex(calendar, fill_value=0.0).to_numpy()
        weight = 0.5 ** ((last_day - calendar).days.to_numpy() / HALF_LIFE_DAYS)
        mean = np.average(units, weights=weight)
        known = profile(calendar)
        weighted = known.T * weight
        shrunk = weighted @ known + SHRINKAGE * np.eye(known.shape[1])
        change = np.linalg.solve(shrunk, weighted @ (units - mean))
        future = pd.date_range(last_day + pd.Timedelta(days=1), periods=horizon, freq="D")
        return pd.DataFrame(
            {
                "code_product": int(pdf["code_product"].iloc[0]),
                "forecast_date": future.date,
                "units_forecast": np.clip(mean + profile(future) @ change, 0.0, None),
            }
        )

    return fit


def forecast_demand(daily: DataFrame, last_day=None, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily unit forecast per product for the ``horizon`` days after ``last_day``.

    Each product's model is its mean, a linear trend and a day-of-week
    profile over all its days since its first sale (missing days count as
    zero). Recent days weigh more, and trend and profile shrink towards the
    mean as far as the product has little history. A group holds one row per
    day at most. ``last_day`` defaults to the latest sale day.
    """
    if last_day is None:
        last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    end = pd.Timestamp(last_day)
    known = daily.where(F.col("day") <= F.lit(end.date()).cast("date"))
    return known.groupBy("code_product").applyInPandas(_fit_and_forecast(end, horizon), FORECAST_SCHEMA)


def customer_features(fact: DataFrame, orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency (days since last order), frequency (orders) and spend per customer."""
    per_order = fact.where(F.col("dd_code_order").isNotNull()).groupBy("sk_customer", "dd_code_order").agg(
        F.sum("mtr_prod_total_amount").alias("revenue")
    )
    dates = orders.where(F.col("code_order").isNotNull()).select(
        F.col("code_order").alias("dd_code_order"), "dsc_order_date"
    )
    per_customer = (
        per_order.join(dates, on="dd_code_order", how="left")
        .groupBy("sk_customer")
        .agg(
            F.max("dsc_order_date").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"),
        )
        .where(F.col("last_order").isNotNull())
    )
    reference = per_customer.agg(F.max("last_order").alias("ref")).withColumn("_one", F.lit(1))
    codes = dim_customers.where(F.col("sk_customer").isNotNull()).select("sk_customer", "code_customer")
    return (
        per_customer.withColumn("_one", F.lit(1))
        .join(F.broadcast(reference), on="_one")
        .select(
            "sk_customer",
            F.datediff("ref", "last_order").cast("double").alias("recency_days"),
            F.col("frequency").cast("double").alias("frequency"),
            "monetary",
        )
        .join(codes, on="sk_customer", how="inner")
    )


def segment_customers(features: DataFrame, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Cluster customers on log-scaled, standardised recency, frequency and spend.

    KMeans runs distributed in Spark ML. Segments are renumbered so that 0
    is the cluster with the highest mean spend. No customers have no segment.
    """
    if features.isEmpty():
        return features.select("code_customer", "recency_days", "frequency", "monetary", F.lit(0).alias("segment"))
    logged = features.select(
        "*",
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(logged)
    clustered = model.transform(logged)
    centers = model.stages[-1].clusterCenters()
    ranking = sorted(range(len(centers)), key=lambda i: -centers[i][2])
    relabel = F.create_map(*[x for new, old in enumerate(ranking) for x in (F.lit(old), F.lit(new))])
    return clustered.select(
        "code_customer",
        "recency_days",
        "frequency",
        "monetary",
        relabel[F.col("cluster")].cast("int").alias("segment"),
    )
