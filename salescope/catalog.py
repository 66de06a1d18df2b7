"""Clean sales of a data folder, cleaned once per session and read as a table afterwards.

Every analytics job starts from clean sales. The first job of a session on a
folder cleans the landed table and writes the result as Parquet to a fresh
folder under the session's shared folder (``spark.checkpoint.dir``); later
jobs of the session read that table. The written table cuts the lineage, so
a lost executor never forces the cleaning to run again, and its files split
into as many scan tasks as the cluster needs. It is partitioned by order month,
so date filters read only their months.

The table is a snapshot: call ``release_clean_sales`` after the landed table
changes. ``clean_sales`` in ``operators.cleaning`` is always available for a
fresh plan, and other rule sets always get one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.cleaning import clean_sales
from salescope.schema import DEFAULT_RULES, CleaningRules
from salescope.sources.sinks import run_folder
from salescope.sources.tables import read_landed_sales

_materialized: dict[tuple[str, str], DataFrame] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, root.rstrip("/"))


def write_clean_sales(clean: DataFrame, path: str) -> DataFrame:
    """Write clean sales to a new folder, partitioned by order month, and return the table."""
    clean.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(path)
    return clean.sparkSession.read.schema(clean.schema).parquet(path).select(*clean.columns)


def materialize_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed table of ``root`` once and return the written clean table."""
    key = _key(spark, root)
    if key not in _materialized:
        _materialized[key] = write_clean_sales(clean_sales(read_landed_sales(spark, root)), run_folder(spark, "clean_sales"))
    return _materialized[key]


def clean_sales_of(spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean sales of ``root``: the session's written clean table, or a fresh plan for other rules."""
    if rules != DEFAULT_RULES:
        return clean_sales(read_landed_sales(spark, root), rules)
    return materialize_clean_sales(spark, root)


def release_clean_sales(spark: SparkSession, root: str) -> None:
    """Forget the session's clean table of ``root``; the next job cleans the landed table again."""
    _materialized.pop(_key(spark, root), None)
