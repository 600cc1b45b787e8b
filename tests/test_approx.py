"""Approximate reports stay within their stated error of the exact figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside import jobs
from quayside.functions.text import normalize_country


@pytest.fixture(scope="module")
def build(spark, data_root):
    return jobs.full_build(spark, f"{data_root}/sf0.01")


def test_distinct_customers(spark, data_root, build):
    exact = (
        build.gold_fact_order_details.join(build.gold_dim_customers, "sk_customer", "left")
        .groupBy(normalize_country("dsc_customer_country").alias("country"))
        .agg(F.count_distinct("sk_customer").alias("n"))
    )
    want = {r.country: r.n for r in exact.collect()}
    got = {r.country_norm: r.customers_est for r in jobs.approx_distinct_customers_by_country(spark, f"{data_root}/sf0.01").collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(abs(got[country] - n) <= 0.05 * n for country, n in want.items())


def test_order_value_percentiles(spark, data_root, build):
    orders = build.gold_fact_order_details.where("dd_code_order is not null").groupBy("dd_code_order").agg(
        F.max("mtr_order_total_value").cast("double").alias("value")
    )
    values = sorted(r.value for r in orders.where("value is not null").collect())
    got = jobs.approx_order_value_percentiles(spark, f"{data_root}/sf0.01").collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        below = sum(v < r.value for v in values) / len(values)
        upto = sum(v <= r.value for v in values) / len(values)
        assert below - 0.01 <= r.quantile <= upto + 0.01


def test_heavy_hitters(spark, data_root, build):
    counts = {r.code_product: r["count"] for r in build.silver_order_details.groupBy("code_product").count().collect()}
    total = sum(counts.values())
    want = {product: n / total for product, n in counts.items() if product is not None and n >= 0.01 * total}
    got = {r.code_product: r.share_est for r in jobs.approx_heavy_hitter_products(spark, f"{data_root}/sf0.01").collect()}
    assert want and got == pytest.approx(want)
