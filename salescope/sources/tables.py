"""Tables of a sales data folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SALES = "raw_transactions"
ORDER_LEDGER = "order_ledger"
FILTER_REQUESTS = "filter_requests"
DASHBOARD_REQUESTS = "dashboard_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; a missing path is an error."""
    return spark.read.parquet(table_path(root, name))


def read_landed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales records: the 21 source columns plus ``source_file`` and ``ingested_at``."""
    return read_table(spark, root, RAW_SALES)


def read_order_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_LEDGER)
