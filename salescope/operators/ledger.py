"""The order ledger batch job: curate ledger lines and publish them as partitioned Parquet.

Lines without an order ID or a readable date are dropped (and can be
quarantined with ``ledger_rejections``); nothing else is cleaned, so repeated
lines all stay and a null operand gives a null revenue or profit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from salescope.functions.dates import lenient_date
from salescope.functions.numeric import CENTS, round_cents
from salescope.schema import LEDGER_COLUMNS
from salescope.sources.csv import read_ledger_csv
from salescope.sources.versions import current_version, publish_version

log = logging.getLogger(__name__)

# Ledger discounts are not validated, so their type leaves room for percents.
LEDGER_PRICE, LEDGER_DISCOUNT = DecimalType(20, 6), DecimalType(12, 6)
PARTITION_COLUMNS = ("region", "category")
CURATED_COLUMNS = [*LEDGER_COLUMNS, "revenue", "profit"]


def ledger_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``profit``, exact half-up to cents; a null operand gives null."""
    price = F.col("unit_price").try_cast(LEDGER_PRICE)
    cost = F.col("unit_cost").try_cast(LEDGER_PRICE)
    discount = F.col("discount").try_cast(LEDGER_DISCOUNT)
    quantity = F.col("quantity").try_cast("decimal(10,0)")
    revenue = round_cents(price * quantity * (F.lit(1) - discount))
    return df.withColumns(
        {
            "revenue": revenue.cast("double"),
            "profit": round_cents(revenue - cost * quantity).cast("double"),
        }
    )


def curate_ledger(df: DataFrame) -> DataFrame:
    """Parse the date leniently, keep lines with an ID and a date, add revenue and profit."""
    dated = df.withColumn("order_date", lenient_date(F.col("order_date").cast("string")))
    kept = dated.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    return ledger_revenue(kept).select(*CURATED_COLUMNS)


def ledger_rejections(df: DataFrame) -> DataFrame:
    """Ledger lines the curation drops, as delivered, with ``missing_order_id`` or ``bad_order_date``."""
    date = lenient_date(F.col("order_date").cast("string"))
    reason = F.when(F.col("order_id").isNull(), F.lit("missing_order_id")).when(
        date.isNull(), F.lit("bad_order_date")
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason")


def curate_and_publish(spark: SparkSession, csv_path: str, output_path: str) -> int:
    """Read the ledger CSV, curate it and publish it as the new version of the table ``output_path``; return the rows written."""
    written = publish_version(curate_ledger(read_ledger_csv(spark, csv_path)), output_path, PARTITION_COLUMNS)
    log.info("%d ledger lines written to %s", written, output_path)
    return written


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The published curated ledger with region and category read back as text partition values."""
    version = current_version(spark, path)
    published = spark.read.parquet(version)
    schema = StructType(
        [f for f in published.schema.fields if f.name not in PARTITION_COLUMNS]
        + [StructField(c, StringType(), True) for c in PARTITION_COLUMNS]
    )
    return spark.read.schema(schema).parquet(version).select(*CURATED_COLUMNS)


def partition_totals(curated: DataFrame) -> DataFrame:
    """Rows, distinct orders, revenue and profit per (region, category) partition; null is a value."""
    return (
        curated.groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("revenue").cast(CENTS)).cast("double").alias("revenue"),
            F.sum(F.col("profit").cast(CENTS)).cast("double").alias("profit"),
        )
        .orderBy(F.col("region").asc_nulls_first(), F.col("category").asc_nulls_first())
    )
