"""Approximate distinct counts and quantiles, for tables too large for exact answers.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summary; both merge partial sketches across tasks, so memory per group is
fixed whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (("p25", 0.25), ("p50", 0.50), ("p90", 0.90))


def approx_customers_by_region(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        df.groupBy("region")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
        .orderBy("region")
    )


def approx_orders_by_month(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        df.groupBy("year_month")
        .agg(F.approx_count_distinct("transaction_id", rsd).cast("bigint").alias("approx_orders"))
        .orderBy("year_month")
    )


def revenue_quantiles_by_category(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quartiles and 90th percentile of row revenue per category."""
    probs = [q for _, q in QUANTILES]
    grouped = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("revenue", probs, accuracy).alias("_q"),
    )
    return grouped.select(
        "category", "rows", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]
    ).orderBy("category")
