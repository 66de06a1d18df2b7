"""Time series by calendar month of order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.measures import money, money_sum, orders, pct, ratio, units

MONTH_KEYS = ("year", "month", "year_month")


def monthly_sales(df: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per month with sales; chronological."""
    return (
        df.groupBy(*MONTH_KEYS)
        .agg(money_sum("revenue").cast("double").alias("revenue"), orders().alias("orders"), units().alias("units_sold"))
        .orderBy("year", "month")
    )


def monthly_profit(df: DataFrame) -> DataFrame:
    """Profit and mean row margin per month with sales; chronological."""
    grouped = df.groupBy(*MONTH_KEYS).agg(
        money_sum("profit").alias("_profit"),
        F.sum(money("profit_margin")).alias("_margin_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return grouped.select(
        *MONTH_KEYS,
        F.col("_profit").cast("double").alias("profit"),
        ratio("_margin_sum", "_rows", 2, 2, 0).alias("average_profit_margin"),
    ).orderBy("year", "month")


def revenue_trend(df: DataFrame) -> DataFrame:
    """Revenue, profit and orders per month in one series (monthly sales joined to monthly profit)."""
    return (
        df.groupBy(F.col("year_month").alias("period"))
        .agg(
            money_sum("revenue").cast("double").alias("revenue"),
            money_sum("profit").cast("double").alias("profit"),
            orders().alias("orders"),
        )
        .orderBy("period")
    )


def _month_index(year_month):
    """Whole months since year 0 of a ``yyyy-MM`` string."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1


def monthly_yoy_growth(df: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier, growth in percent.

    The prior year's month is found with an equi-join on a month index, so
    months without sales are simply absent rather than shifting a window.
    """
    monthly = df.groupBy("year_month").agg(money_sum("revenue").alias("_revenue")).withColumn(
        "_idx", _month_index(F.col("year_month"))
    )
    prior = monthly.select((F.col("_idx") + 12).alias("_idx"), F.col("_revenue").alias("_prior"))
    joined = monthly.join(prior, "_idx", "left").withColumn("_diff", F.col("_revenue") - F.col("_prior"))
    return joined.select(
        "year_month",
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_prior").cast("double").alias("prior_year_revenue"),
        pct("_diff", "_prior", 2, 2, 2).alias("growth_pct"),
    ).orderBy("year_month")


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    Activity is first reduced to distinct (customer, month) pairs, so a
    customer holding a large share of the rows contributes at most one row per
    month; the first month then comes from a window per customer.
    """
    activity = df.select("customer_id", "year_month").distinct()
    by_customer = Window.partitionBy("customer_id")
    tagged = activity.withColumn("cohort_month", F.min("year_month").over(by_customer)).withColumn(
        "months_since", (_month_index(F.col("year_month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        counts.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            pct("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )
