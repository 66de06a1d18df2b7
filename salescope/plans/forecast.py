"""Straight-line revenue forecasts per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import exact_ratio
from salescope.operators.measures import money_sum

HORIZON = 3


def _month_index(year_month: Column) -> Column:
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1


def monthly_revenue_forecast(df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months after the last month with sales.

    Each category's monthly revenue (x = months since the first month of all
    sales) is fitted with least squares from five per-category sums, so the
    fit is one aggregate with no data movement beyond the category shuffle.
    The forecast ``a + b*x`` is evaluated as one exact fraction and rounded
    half-up to cents; a single point gives a flat line.
    """
    monthly = df.groupBy("category", "year_month").agg(money_sum("revenue").alias("y"))
    span = monthly.agg(
        F.min(_month_index(F.col("year_month"))).alias("_first"),
        F.max(_month_index(F.col("year_month"))).alias("_last"),
    ).withColumn("_one", F.lit(1))
    points = (
        monthly.withColumn("_one", F.lit(1))
        .join(F.broadcast(span), "_one")
        .withColumn("x", (_month_index(F.col("year_month")) - F.col("_first")).cast("decimal(10,0)"))
    )
    fit = points.groupBy("category", "_first", "_last").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    steps = fit.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = (F.col("_last") - F.col("_first") + F.col("_step")).cast("decimal(10,0)")
    n = F.col("points").cast("decimal(20,0)")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    num = F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy") + x * (n * F.col("sxy") - F.col("sx") * F.col("sy"))
    forecast = F.when(den == 0, exact_ratio(F.col("sy"), n, 2, 2, 0)).otherwise(exact_ratio(num, den, 2, 2, 0))
    target = F.col("_last") + F.col("_step")
    year_month = F.format_string("%04d-%02d", (target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return steps.select(
        "category",
        year_month.alias("year_month"),
        forecast.cast("double").alias("forecast_revenue"),
        F.col("points").cast("bigint").alias("points"),
    ).orderBy("category", "year_month")
