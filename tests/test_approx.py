"""Sketch-based queries against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from conftest import data_root
from salescope import jobs
from salescope.catalog import clean_sales_of


def test_approx_distinct_within_five_percent(spark):
    root = data_root("sf0.01")
    clean = clean_sales_of(spark, root)
    exact = {r.region: r.n for r in clean.groupBy("region").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.region: r.approx_customers for r in jobs.approx_customers_by_region(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = {r.year_month: r.n for r in clean.groupBy("year_month").agg(F.count_distinct("transaction_id").alias("n")).collect()}
    approx = {r.year_month: r.approx_orders for r in jobs.approx_orders_by_month(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_rows_near_the_target_rank(spark):
    root = data_root("sf0.01")
    clean = clean_sales_of(spark, root)
    values = {}
    for r in clean.select("category", "revenue").collect():
        values.setdefault(r.category, []).append(r.revenue)
    for r in jobs.revenue_quantiles_by_category(spark, root).collect():
        ordered = sorted(values[r.category])
        assert r.rows == len(ordered)
        for q, got in ((0.25, r.p25), (0.50, r.p50), (0.90, r.p90)):
            target = math.ceil(q * len(ordered))
            first = ordered.index(got) + 1
            last = len(ordered) - ordered[::-1].index(got)
            slack = 0.01 * len(ordered)
            assert first - slack <= target <= last + slack
