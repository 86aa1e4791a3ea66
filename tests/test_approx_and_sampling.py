"""Approximate reports stay within their stated error; samples are exact and reproducible."""

import os

import pytest
from pyspark.sql import functions as F

from clientele.operators import analytics, sampling
from clientele.plans import catalog


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_daily_distinct_within_bound(spark, root):
    approx = {r["day"]: r["customers_approx"] for r in catalog.approx_daily_distinct_customers(spark, root).collect()}
    exact = {r["day"]: r["customers"] for r in catalog.daily_active_customers(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] + 2 for d in exact)


def test_spend_quantiles_rank_error(spark, root):
    rfm = catalog.customer_rfm(spark, root).persist()
    spends = sorted(r["total_spend"] for r in rfm.select("total_spend").collect())
    n = len(spends)
    for row in analytics.approx_spend_quantiles(rfm).collect():
        lo = sum(1 for s in spends if s < row["value"])
        hi = sum(1 for s in spends if s <= row["value"])
        assert lo <= row["p"] * n + 0.01 * n and hi >= row["p"] * n - 0.01 * n


def test_heavy_customers(spark, root):
    heavy = {r["customer_id"]: r["rows_approx"] for r in catalog.approx_heavy_customers(spark, root).collect()}
    final = catalog.final_transactions(spark, root)
    n = final.count()
    counts = {r["customer_id"]: r["count"] for r in final.groupBy("customer_id").count().collect()}
    assert 9000001 in heavy
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in heavy and abs(heavy[c] - k) <= 0.001 * n
        if k < 0.005 * n:
            assert c not in heavy


def test_stratified_sample_sizes_and_seed(spark, root):
    customers = catalog.clean_customers(spark, root).persist()
    sizes = {r["country"]: r["count"] for r in customers.groupBy("country").count().collect()}
    a = sampling.stratified_sample(customers, 0.1, seed=1)
    got = {r["country"]: r["count"] for r in a.groupBy("country").count().collect()}
    assert got == {c: int(0.1 * k + 0.5) for c, k in sizes.items()}
    assert a.select("customer_id").distinct().count() == a.count()
    again = sampling.stratified_sample(customers, 0.1, seed=1)
    assert sorted(a.collect()) == sorted(again.collect())
    other = sampling.stratified_sample(customers, 0.1, seed=2)
    assert sorted(a.collect()) != sorted(other.collect())
    joined = a.join(customers.select("customer_id", F.col("country").alias("c2")), "customer_id")
    assert joined.where("country != c2").count() == 0
