"""Precomputed measures per month and combination of the dashboard's four filter dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salescope.operators.measures import customers, money_sum, orders, units
from salescope.sources.sinks import write_table

CUBE_KEYS = ("year_month", "region", "category", "customer_segment", "sales_channel")
CUBE_COLUMNS = (
    *CUBE_KEYS, "transactions", "revenue", "cost", "profit", "orders", "customers", "units_sold",
)


def dimension_month_cube(df: DataFrame) -> DataFrame:
    """One row per (month, region, category, segment, channel) with sales.

    Sums, rows and units add up across cells; distinct orders and customers
    do not, so they are stored per cell only.
    """
    return df.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("revenue").cast("double").alias("revenue"),
        money_sum("cost").cast("double").alias("cost"),
        money_sum("profit").cast("double").alias("profit"),
        orders().alias("orders"),
        customers().alias("customers"),
        units().alias("units_sold"),
    )


def write_cube(cube: DataFrame, path: str) -> DataFrame:
    """Write the cube partitioned by month, so a date-filtered view reads only its months."""
    written = write_table(cube, path, partition_by=("year_month",))
    return read_cube(written.sparkSession, path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    published = spark.read.parquet(path)
    schema = StructType(
        [f for f in published.schema.fields if f.name != "year_month"] + [StructField("year_month", StringType(), True)]
    )
    return spark.read.schema(schema).parquet(path).select(*CUBE_COLUMNS)
