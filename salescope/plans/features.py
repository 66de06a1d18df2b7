"""What was known of a sale's customer and product before the sale, as training data for models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _earlier_sales(df: DataFrame, key: str, name: str) -> DataFrame:
    """Sales and returns of each ``key`` before every day on which it sold, and its last day before that.

    Rows are first counted by day, so the window of a key that holds a large
    share of all rows has one row for each day of the calendar at most.
    """
    days = df.groupBy(key, "order_date").agg(F.count("*").alias("_n"), F.count_if(F.col("order_status") == "Returned").alias("_returned"))
    by_day = Window.partitionBy(key).orderBy("order_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        key, "order_date", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"{name}_sales"),
        F.coalesce(F.sum("_returned").over(before), F.lit(0)).alias(f"{name}_returns"), F.lag("order_date").over(by_day).alias(f"_{name}_last"))


def sales_history_features(df: DataFrame) -> DataFrame:
    """Every sale with the sales and returns that its customer and its product had on earlier days.

    Sales of the same day never count, so no feature knows the outcome it is
    to predict.
    """
    sales = df.select("transaction_id", "customer_id", "product_id", "order_date", (F.col("order_status") == "Returned").alias("returned"))
    known = sales.join(_earlier_sales(df, "customer_id", "customer"), ["customer_id", "order_date"]).join(
        _earlier_sales(df, "product_id", "product"), ["product_id", "order_date"])
    return known.select(
        "transaction_id", "customer_id", "product_id", "order_date", "returned", "customer_sales", "customer_returns",
        "product_sales", "product_returns", F.date_diff("order_date", "_customer_last").alias("days_since_last"))
