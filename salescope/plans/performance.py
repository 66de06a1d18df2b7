"""Per-dimension performance views and the breakdowns of the dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import FRACTION
from salescope.operators.measures import (
    customers,
    dbl,
    money,
    money_sum,
    pct,
    ratio,
    units,
)

PERFORMANCE_DIMENSIONS = ("category", "sub_category", "region", "customer_segment", "sales_channel", "payment_method")

# Discount bands, upper bounds inclusive, on the exact decimal discount.
DISCOUNT_BANDS = (("1-5%", "0.05"), ("6-10%", "0.10"), ("11-15%", "0.15"))
NO_DISCOUNT = "No discount"
TOP_BAND = "16%+"


def distinct_per_group(df: DataFrame, dimension: str, key: str, name: str) -> DataFrame:
    """How many different values of ``key`` each value of ``dimension`` has; null is no value."""
    return df.select(dimension, F.col(key).alias("_id")).distinct().groupBy(dimension).agg(F.count("_id").alias(name))


def dimension_performance(df: DataFrame, dimension: str) -> DataFrame:
    """Revenue, cost, profit, orders, customers, units, mean and weighted margins per value of ``dimension``.

    Null is its own group. ``average_profit_margin`` is the unweighted mean of
    row margins, ``profit_margin`` is revenue-weighted and null at zero
    revenue, ``average_order_value`` is revenue per distinct order.

    Orders and customers are counted apart from the sums, so what a task keeps
    for each of them is its ID and not a set of running totals.
    """
    totals = df.groupBy(dimension).agg(
        money_sum("revenue").alias("_revenue"),
        money_sum("cost").alias("_cost"),
        money_sum("profit").alias("_profit"),
        units().alias("units_sold"),
        F.sum(money("profit_margin")).alias("_margin_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    counts = [distinct_per_group(df, dimension, "transaction_id", "orders"), distinct_per_group(df, dimension, "customer_id", "customers")]
    parts = totals.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
    # Each figure stands in one of the three rows of its group.
    grouped = parts.groupBy(dimension).agg(*[F.max(c).alias(c) for c in parts.columns if c != dimension])
    return grouped.select(
        dimension,
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        "orders",
        "customers",
        "units_sold",
        ratio("_margin_sum", "_rows", 2, 2, 0).alias("average_profit_margin"),
        ratio("_revenue", "orders", 2, 2, 0).alias("average_order_value"),
        pct("_profit", "_revenue", 2, 2, 2).alias("profit_margin"),
    ).orderBy(F.col("revenue").desc(), F.col(dimension).asc_nulls_first())


def category_performance(df: DataFrame) -> DataFrame:
    return dimension_performance(df, "category")


def subcategory_performance(df: DataFrame) -> DataFrame:
    """Per sub-category alone: equal names under different categories merge."""
    return dimension_performance(df, "sub_category")


def region_performance(df: DataFrame) -> DataFrame:
    return dimension_performance(df, "region")


def segment_performance(df: DataFrame) -> DataFrame:
    return dimension_performance(df, "customer_segment")


def channel_performance(df: DataFrame) -> DataFrame:
    return dimension_performance(df, "sales_channel")


def payment_method_performance(df: DataFrame) -> DataFrame:
    return dimension_performance(df, "payment_method")


def profit_margin_analysis(df: DataFrame) -> DataFrame:
    """Mean, minimum and maximum row margin and total profit per category."""
    grouped = df.groupBy("category").agg(
        F.sum(money("profit_margin")).alias("_margin_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("profit_margin").alias("minimum_profit_margin"),
        F.max("profit_margin").alias("maximum_profit_margin"),
        money_sum("profit").alias("_profit"),
    )
    return grouped.select(
        "category",
        ratio("_margin_sum", "_rows", 2, 2, 0).alias("average_profit_margin"),
        "minimum_profit_margin",
        "maximum_profit_margin",
        F.col("_profit").cast("double").alias("profit"),
    ).orderBy(F.col("average_profit_margin").desc(), F.col("category").asc_nulls_first())


def with_grand_total(grouped: DataFrame, measure: str, total: str = "_total") -> DataFrame:
    """Attach the sum of ``measure`` over all rows of a grouped result.

    The total is a one-row aggregate joined on a constant key, so it is
    broadcast with a fixed size of one row and no group is moved to one task.
    """
    totals = grouped.agg(F.sum(measure).alias(total)).withColumn("_one", F.lit(1))
    return grouped.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")


def order_status_distribution(df: DataFrame) -> DataFrame:
    """Rows, revenue and profit per order status, and the status's share of all rows."""
    grouped = df.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("revenue").alias("_revenue"),
        money_sum("profit").alias("_profit"),
    )
    return (
        with_grand_total(grouped, "transactions")
        .select(
            "order_status",
            "transactions",
            F.col("_revenue").cast("double").alias("revenue"),
            F.col("_profit").cast("double").alias("profit"),
            pct("transactions", "_total").alias("percentage"),
        )
        .orderBy(F.col("transactions").desc(), F.col("order_status").asc_nulls_first())
    )


def discount_band(discount: Column) -> Column:
    """Band label of a discount fraction, compared as an exact decimal."""
    d = discount.cast(FRACTION)
    expr = F.when(d == 0, F.lit(NO_DISCOUNT))
    for label, upper in DISCOUNT_BANDS:
        expr = expr.when(d <= F.lit(upper).cast(FRACTION), F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def discount_analysis(df: DataFrame) -> DataFrame:
    """Rows, mean discount, discount given away, revenue and profit per discount band."""
    grouped = df.withColumn("discount_band", discount_band(F.col("discount"))).groupBy("discount_band").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("discount").cast(FRACTION)).alias("_discount_sum"),
        money_sum("discount_amount").alias("_discount_amount"),
        money_sum("revenue").alias("_revenue"),
        money_sum("profit").alias("_profit"),
    )
    return grouped.select(
        "discount_band",
        "transactions",
        ratio("_discount_sum", "transactions", 2, 6, 0).alias("average_discount"),
        F.col("_discount_amount").cast("double").alias("discount_amount"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
    ).orderBy(F.col("discount_amount").desc(), F.col("discount_band").asc_nulls_first())


def discount_band_by_segment(df: DataFrame) -> DataFrame:
    """Discount bands split by customer segment."""
    grouped = (
        df.withColumn("discount_band", discount_band(F.col("discount")))
        .groupBy("customer_segment", "discount_band")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("discount_amount").alias("discount_amount"),
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
    )
    return grouped.select(
        "customer_segment", "discount_band", "transactions", dbl("discount_amount"), dbl("revenue"), dbl("profit")
    ).orderBy("customer_segment", "discount_band")


def return_rate_by_category(df: DataFrame) -> DataFrame:
    """Rows, returned rows, return rate and returned revenue per category."""
    returned = F.col("order_status") == "Returned"
    grouped = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(returned).alias("returned"),
        F.sum(F.when(returned, money("revenue"))).alias("_returned_revenue"),
    )
    return grouped.select(
        "category",
        "transactions",
        "returned",
        pct("returned", "transactions").alias("return_rate"),
        F.coalesce(F.col("_returned_revenue"), F.lit(0)).cast("double").alias("returned_revenue"),
    ).orderBy(F.col("return_rate").desc(), "category")


def contribution_share(df: DataFrame, dimension: str, measure: str = "revenue") -> DataFrame:
    """Each group's ``measure`` and its percent share of the summed group values (pie slices).

    ``measure`` is ``revenue`` (a money sum) or ``customers`` (distinct
    customers per group; a customer in two groups counts in both).
    """
    if measure == "revenue":
        agg, scale = money_sum("revenue"), 2
    elif measure == "customers":
        agg, scale = customers(), 0
    else:
        raise ValueError(f"unsupported measure: {measure}")
    grouped = df.groupBy(dimension).agg(agg.alias(measure))
    out_measure = F.col(measure).cast("double") if measure == "revenue" else F.col(measure)
    return (
        with_grand_total(grouped, measure)
        .select(dimension, out_measure.alias(measure), pct(measure, "_total", 2, scale, scale).alias("share"))
        .orderBy(F.col(measure).desc(), F.col(dimension).asc_nulls_first())
    )
