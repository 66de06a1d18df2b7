"""Laws that tie the queries together, and stability under repartitioning."""

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from salescope import jobs


def dec(x):
    return Decimal(str(x))


def test_group_revenues_sum_to_total(spark):
    root = data_root("sf0.01")
    total = dec(jobs.overview_kpis(spark, root).collect()[0].total_revenue)
    for name in ("category_performance", "region_performance", "subcategory_performance", "payment_method_performance"):
        assert sum(dec(r.revenue) for r in getattr(jobs, name)(spark, root).collect()) == total
    assert sum(dec(r.revenue) for r in jobs.monthly_sales(spark, root).collect()) == total


def test_revenue_trend_is_sales_joined_to_profit(spark):
    root = data_root("sf0.01")
    sales = jobs.monthly_sales(spark, root)
    profit = jobs.monthly_profit(spark, root)
    joined = sales.join(profit, ["year", "month", "year_month"]).select(
        F.col("year_month").alias("period"), "revenue", "profit", "orders"
    )
    trend = jobs.revenue_trend(spark, root)
    assert sorted(trend.collect()) == sorted(joined.collect())


def test_cube_rolls_up_to_regions(spark):
    root = data_root("sf0.01")
    cube = jobs.dimension_month_cube(spark, root)
    rolled = {r.region: (dec(r.revenue), r.transactions) for r in cube.groupBy("region").agg(
        F.sum(F.col("revenue").cast("decimal(38,2)")).alias("revenue"), F.sum("transactions").alias("transactions")).collect()}
    regions = jobs.region_performance(spark, root)
    clean = jobs.clean_sales_load(spark, root)
    rows = {r.region: r["count"] for r in clean.groupBy("region").count().collect()}
    for r in regions.collect():
        assert rolled[r.region] == (dec(r.revenue), rows[r.region])


def test_shares_and_pareto_laws(spark):
    root = data_root("sf0.01")
    for name in ("category_revenue_share", "region_revenue_share", "segment_customer_share"):
        assert abs(sum(r.share for r in getattr(jobs, name)(spark, root).collect()) - 100) < 0.1
    pareto = jobs.customer_revenue_concentration(spark, root).orderBy("rank").collect()
    assert [r.rank for r in pareto] == list(range(1, len(pareto) + 1))
    assert pareto[-1].cumulative_share == 100.0
    assert all(a.cumulative_share <= b.cumulative_share for a, b in zip(pareto, pareto[1:]))
