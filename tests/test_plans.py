"""Physical plans: built-in expressions only, bounded top-k, pruned scans."""

import pytest

from conftest import data_root
from salescope import jobs
from salescope.plans import performance

ANALYTICS = [
    "overview_kpis", "region_performance", "monthly_sales", "top_products_by_revenue", "recent_transactions",
    "customer_summary", "product_summary", "discount_analysis", "dashboard_kpis_by_request", "product_monthly_top5",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    assert "Python" not in text and "InPandas" not in text


@pytest.mark.parametrize("name", ["top_products_by_revenue", "top_customers", "recent_transactions"])
def test_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data_root("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.late_arrival_profile(spark, data_root("sf0.001")))
    scan = text[text.index("ReadSchema"):].split("\n")[0]
    assert "order_date" in scan and "ingested_at" in scan and "customer_name" not in scan


def test_date_filter_reads_only_its_months(spark):
    text = plan(jobs.overview_kpis_filtered(spark, data_root("sf0.001")))
    assert "year_month" in text[text.index("PartitionFilters"):].split("]")[0]


def test_sums_are_not_kept_per_order_or_customer(spark):
    # Made-up sales: an order in two rows, and rows without a sub-category, an order or a customer.
    rows = [("Pens", "t1", "c1"), ("Pens", "t1", "c2"), ("Pens", "t2", None), (None, "t3", "c1"), (None, None, "c1")]
    sales = spark.createDataFrame(
        [(*row, 10.0, 6.0, 4.0, 40.0, 2) for row in rows],
        "sub_category string, transaction_id string, customer_id string, revenue double, cost double, profit double, profit_margin double, quantity int",
    )
    found = performance.subcategory_performance(sales)
    assert [(r["sub_category"], r["revenue"], r["orders"], r["customers"], r["units_sold"]) for r in found.collect()] == [("Pens", 30.0, 2, 2, 6), (None, 20.0, 1, 1, 4)]
    text = plan(found)
    assert "Expand" not in text
    per_id = [line for line in text.split("\n") if "Aggregate(keys=[" in line and "_id#" in line]
    assert per_id and not any("sum(" in line for line in per_id)
