"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the landed tables as ``<name>.parquet`` (see
``sources.tables``). Jobs are lazy unless they publish a table, in which case
they write it and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salescope.catalog import clean_sales_of, write_clean_sales
from salescope.operators import history, quality
from salescope.operators.cleaning import clean_sales
from salescope.operators.filters import SalesFilter, SalesListFilter, apply_filter, apply_list_filter
from salescope.operators.defects import inject_defects
from salescope.plans import affinity, approx, bundles, cube, dashboard, drivers, features, forecast, kpis, models, performance, rankings, requests, trends
from salescope.sources.csv import read_sales_csv
from salescope.sources.sinks import run_folder, write_table
from salescope.sources.tables import DASHBOARD_REQUESTS, FILTER_REQUESTS, read_landed_sales, read_table

# The overview page's example request: one year of Electronics in the South,
# with arguments as a user types them.
OVERVIEW_PAGE_FILTER = SalesFilter(
    start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31), region=" south ", category="ELECTRONICS"
)
# The dashboard's example list request: two regions and two categories over twelve months.
DASHBOARD_LIST_FILTER = SalesListFilter(
    start_date=dt.date(2024, 4, 1),
    end_date=dt.date(2025, 3, 31),
    regions=(" North", "west"),
    categories=("ELECTRONICS", "furniture"),
)


def clean_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales: landed records deduplicated, standardised, validated and enriched."""
    return clean_sales_of(spark, root)


def sales_csv_to_clean_table(spark: SparkSession, csv_path: str) -> DataFrame:
    """Clean landed CSV files into a table of its own, partitioned by order month, and return it."""
    return write_clean_sales(clean_sales(read_sales_csv(spark, csv_path)), run_folder(spark, "clean_sales"))


# Headline figures and summaries.


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.overview(clean_sales_of(spark, root))


def health_record_count(spark: SparkSession, root: str) -> DataFrame:
    return kpis.record_count(clean_sales_of(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return kpis.filter_options(clean_sales_of(spark, root))


def period_span(spark: SparkSession, root: str) -> DataFrame:
    return kpis.period_span(clean_sales_of(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.product_summary(clean_sales_of(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.customer_summary(clean_sales_of(spark, root))


# Performance by dimension.


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.category_performance(clean_sales_of(spark, root))


def subcategory_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.subcategory_performance(clean_sales_of(spark, root))


def region_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.region_performance(clean_sales_of(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.segment_performance(clean_sales_of(spark, root))


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.channel_performance(clean_sales_of(spark, root))


def payment_method_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.payment_method_performance(clean_sales_of(spark, root))


def profit_margin_analysis(spark: SparkSession, root: str) -> DataFrame:
    return performance.profit_margin_analysis(clean_sales_of(spark, root))


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return performance.order_status_distribution(clean_sales_of(spark, root))


def discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    return performance.discount_analysis(clean_sales_of(spark, root))


def discount_band_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return performance.discount_band_by_segment(clean_sales_of(spark, root))


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return performance.return_rate_by_category(clean_sales_of(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return performance.contribution_share(clean_sales_of(spark, root), "category", "revenue")


def region_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return performance.contribution_share(clean_sales_of(spark, root), "region", "revenue")


def segment_customer_share(spark: SparkSession, root: str) -> DataFrame:
    return performance.contribution_share(clean_sales_of(spark, root), "customer_segment", "customers")


# Trends.


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_sales(clean_sales_of(spark, root))


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_profit(clean_sales_of(spark, root))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.revenue_trend(clean_sales_of(spark, root))


def monthly_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_yoy_growth(clean_sales_of(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_cohort_retention(clean_sales_of(spark, root))


# Rankings.


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_products(clean_sales_of(spark, root), 10, "revenue")


def top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_products(clean_sales_of(spark, root), 10, "profit")


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_products(clean_sales_of(spark, root), 10, "units_sold")


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    return rankings.product_margins(clean_sales_of(spark, root), 50, "revenue")


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_customers(clean_sales_of(spark, root), 10)


def ranked_customers(spark: SparkSession, root: str) -> DataFrame:
    return rankings.ranked_customers(clean_sales_of(spark, root), 20)


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rankings.recent_transactions(clean_sales_of(spark, root), 12)


def product_monthly_top5(spark: SparkSession, root: str) -> DataFrame:
    return rankings.product_monthly_top5(clean_sales_of(spark, root), 5)


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return rankings.customer_revenue_concentration(clean_sales_of(spark, root))


# Filtered views.


def overview_kpis_filtered(spark: SparkSession, root: str) -> DataFrame:
    return kpis.overview(apply_filter(clean_sales_of(spark, root), OVERVIEW_PAGE_FILTER))


def monthly_sales_filtered(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_sales(apply_list_filter(clean_sales_of(spark, root), DASHBOARD_LIST_FILTER))


# Data quality.


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_profile(read_landed_sales(spark, root))


def cleaning_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.cleaning_quality_report(read_landed_sales(spark, root))


def rejected_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected records to their own table and return it."""
    rejected = quality.rejected_rows(read_landed_sales(spark, root))
    return write_table(rejected, run_folder(spark, "rejected_rows_quarantine"))


def rejected_rows_quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_rows_by_reason(read_landed_sales(spark, root))


def transaction_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all landed transactions as a table and return it."""
    return write_table(history.transaction_versions(read_landed_sales(spark, root)), run_folder(spark, "transaction_version_history"))


def monthly_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return history.revenue_restatements(read_landed_sales(spark, root))


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transaction_report(read_landed_sales(spark, root))


def category_label_map(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_label_map(read_landed_sales(spark, root))


def revenue_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.revenue_mismatch_audit(read_landed_sales(spark, root))


def customer_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_identity_conflicts(clean_sales_of(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(read_landed_sales(spark, root))


# Precomputed, approximate and forward-looking views.


def dimension_month_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write the month-by-dimension cube as a table and return it."""
    return cube.write_cube(cube.dimension_month_cube(clean_sales_of(spark, root)), run_folder(spark, "dimension_month_cube"))


def approx_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_customers_by_region(clean_sales_of(spark, root))


def approx_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_orders_by_month(clean_sales_of(spark, root))


def revenue_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.revenue_quantiles_by_category(clean_sales_of(spark, root))


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_revenue_forecast(clean_sales_of(spark, root))


def dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard panels for the example list request, in one row."""
    return dashboard.dashboard_bundle(clean_sales_of(spark, root), DASHBOARD_LIST_FILTER)


def defect_injection(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales re-dirtied with blanks, category case changes and duplicates."""
    return inject_defects(clean_sales_of(spark, root))


# Logged requests, answered in one batch.


def overview_by_filter_request(spark: SparkSession, root: str) -> DataFrame:
    return requests.overview_by_filter_request(clean_sales_of(spark, root), read_table(spark, root, FILTER_REQUESTS))


def dashboard_kpis_by_request(spark: SparkSession, root: str) -> DataFrame:
    return requests.dashboard_kpis_by_request(clean_sales_of(spark, root), read_table(spark, root, DASHBOARD_REQUESTS))


def dashboard_bundle_by_request(spark: SparkSession, root: str) -> DataFrame:
    return bundles.dashboard_bundle_by_request(clean_sales_of(spark, root), read_table(spark, root, DASHBOARD_REQUESTS))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same customers buy, for cross-selling."""
    return affinity.product_affinity(clean_sales_of(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why each category's monthly revenue differs from a year earlier."""
    return drivers.revenue_change_drivers(clean_sales_of(spark, root))


# Learned views.


def sales_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Write every sale with its customer's and product's earlier sales as a training table, and return it."""
    return write_table(features.sales_history_features(clean_sales_of(spark, root)), run_folder(spark, "sales_history_features"))


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_rfm_segments(clean_sales_of(spark, root))


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.return_risk_model(clean_sales_of(spark, root))
