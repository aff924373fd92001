"""Approximate reports against exact answers computed by brute force on the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from martforge.jobs.common import stages
from martforge.plans import approx as A
from martforge.plans import reports as R


@pytest.fixture(scope="module")
def conformed(spark, data_dir):
    return stages(spark, f"{data_dir}/sf0.01").conform_orders.checkpoint()


def test_distinct_customers_within_bounds(conformed):
    got = {(r.grain, r.period): (r.customers, r.orders) for r in A.daily_distinct_customers(conformed).collect()}
    day = conformed.groupBy(F.date_format("order_date", "yyyy-MM-dd").alias("p")).agg(
        F.countDistinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
    month = conformed.groupBy(F.date_format("order_date", "yyyy_MM").alias("p")).agg(
        F.countDistinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
    exact = {("day", r.p): (r.c, r.n) for r in day.collect()} | {("month", r.p): (r.c, r.n) for r in month.collect()}
    assert set(got) == set(exact)
    for key, (c, n) in exact.items():
        est, orders = got[key]
        assert orders == n
        if c < 100:
            assert est == c, key
        else:
            assert abs(est - c) <= 0.05 * c, key


def test_quantiles_are_present_values_with_small_rank_error(conformed):
    got = {r.currency: r for r in A.amount_quantiles(conformed).collect()}
    rows = conformed.where(F.col("amount").isNotNull()).select("currency", "amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.currency, []).append(r.amount)
    assert set(got) == set(groups)
    for cur, values in groups.items():
        values.sort()
        n = len(values)
        row = got[cur]
        assert row.orders == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_skus_bounds(conformed):
    lines = R.order_lines(conformed)
    counts = {r.sku: r.n for r in lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.sku: r.est_lines for r in A.top_skus(lines).collect()}
    assert len(got) <= 100
    for sku, n in counts.items():
        if n > total / 100:
            assert sku in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= total / 1000
        assert counts[sku] >= total / 1000
