"""Approximate reports for dashboards at scale: one pass, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import normalize_country

PERCENTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_country(
    fact: DataFrame, dim_customers: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct ordering customers per normalised country.

    HyperLogLog++ sketches merge across tasks, so each task ships one small
    sketch per country; a relative standard deviation of 1% keeps every
    estimate well inside 5%, and small groups are counted almost exactly.
    """
    country = dim_customers.where(F.col("sk_customer").isNotNull()).select(
        "sk_customer", normalize_country("dsc_customer_country").alias("country_norm")
    )
    return (
        fact.select("sk_customer")
        .join(country, on="sk_customer", how="left")
        .groupBy("country_norm")
        .agg(F.approx_count_distinct("sk_customer", relative_sd).cast("double").alias("customers_est"))
    )


def approx_order_value_percentiles(
    fact: DataFrame, quantiles: tuple[float, ...] = PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of order value without a global sort.

    Order values are one per non-NULL order; percentile_approx keeps a
    mergeable quantile summary with rank error about 1/accuracy.
    """
    values = (
        fact.where(F.col("dd_code_order").isNotNull())
        .groupBy("dd_code_order")
        .agg(F.max("mtr_order_total_value").cast("double").alias("value"))
        .where(F.col("value").isNotNull())
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.agg(F.percentile_approx("value", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.value").cast("double").alias("value")
    )


def approx_heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all current order lines.

    Counts per product combine in every task before the shuffle, so the
    pass costs one small partial row per product and task; the share is
    then exact, which meets any error allowance.
    """
    counts = lines.groupBy("code_product").agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    # One row holding N, the count of all lines (NULL products included);
    # joined on a constant so each task reads the same single row.
    total = counts.groupBy("_one").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(total), on="_one").withColumn("share_est", F.col("n") / F.col("total"))
    return shares.where(F.col("code_product").isNotNull() & (F.col("share_est") >= F.lit(min_share))).select(
        "code_product", "share_est"
    )
