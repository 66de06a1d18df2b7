"""Versions of landed sales over time: what was known of each transaction, and what that did to reported revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.cleaning import clean_deduplicated, dedupe_table
from salescope.operators.measures import money
from salescope.operators.quality import utc_date
from salescope.schema import DEFAULT_RULES, SOURCE_COLUMNS, CleaningRules


def transaction_versions(raw: DataFrame) -> DataFrame:
    """Every version of each landed transaction, as delivered, with the time span in which it was the latest.

    Copies that repeat the one before them open no version; a return to earlier
    contents does. Of copies that landed at the same instant the least counts.
    Records without an ID are left out.
    """
    given = raw.where("transaction_id IS NOT NULL").select(*SOURCE_COLUMNS, "ingested_at")
    copies = dedupe_table(given, key=["transaction_id", "ingested_at"])
    in_time = Window.partitionBy("transaction_id").orderBy("ingested_at")
    before = copies.withColumn("_before", F.lag(F.struct(*SOURCE_COLUMNS)).over(in_time))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in SOURCE_COLUMNS]))
    first = F.col("_before").isNull()
    opened = before.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed)).where(first | (F.size("changed_columns") > 0))
    return opened.select(
        *SOURCE_COLUMNS, F.row_number().over(in_time).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"), "changed_columns")


def _running(change: str, window) -> Column:
    return F.sum(change).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def revenue_restatements(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Revenue and orders of every order month as reported at the end of every month in which records landed.

    Each landing month's winning copy of a transaction takes its earlier
    contribution back and adds its own, so all reports come from one pass over
    the changes instead of one merge for each.
    """
    month = F.date_format(utc_date(F.col("ingested_at")), "yyyy-MM")
    landed = raw.select(*SOURCE_COLUMNS, month.alias("as_of_month"), (-F.unix_micros("ingested_at")).alias("_latest_first"))
    order = ["_latest_first", *[c for c in SOURCE_COLUMNS if c != "transaction_id"]]
    winners = dedupe_table(landed, key=["as_of_month", "transaction_id"], order_by=order).withColumn("_id", F.col("transaction_id"))
    clean = clean_deduplicated(winners, rules, extra=["as_of_month", "_id"]).select("as_of_month", "_id", F.struct("year_month", "transaction_id", money("revenue").alias("revenue")).alias("now"))
    # A winning copy that fails the rules has no clean row, but still takes the earlier one back.
    states = landed.select("as_of_month", F.col("transaction_id").alias("_id"), F.lit(None).cast(clean.schema["now"].dataType).alias("now")).distinct().unionByName(clean)
    states = states.groupBy("as_of_month", "_id").agg(F.max("now").alias("now"))
    states = states.withColumn("was", F.lag("now").over(Window.partitionBy("_id").orderBy("as_of_month")))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("was").alias("v")))
    changes = states.where(~F.col("now").eqNullSafe(F.col("was"))).select("as_of_month", F.explode(signed).alias("c")).where("c.v IS NOT NULL")
    # IDs that differ only in spaces are one order, which is there while any of them is.
    held = changes.groupBy(F.col("c.v.year_month").alias("year_month"), F.col("c.v.transaction_id").alias("transaction_id"), "as_of_month").agg(
        F.sum(F.col("c.sign") * F.col("c.v.revenue")).alias("revenue"), F.sum("c.sign").alias("rows"))
    of_order = Window.partitionBy("year_month", "transaction_id").orderBy("as_of_month")
    held = held.withColumn("there", (_running("rows", of_order) > 0).cast("int"))
    held = held.withColumn("orders", F.col("there") - F.coalesce(F.lag("there").over(of_order), F.lit(0)))
    monthly = held.groupBy("year_month", "as_of_month").agg(F.sum("revenue").alias("change"), F.sum("orders").alias("orders"))
    # From here on there is a row for two months at most, whatever landed.
    firsts = monthly.groupBy("year_month").agg(F.min("as_of_month").alias("first"))
    reports = firsts.join(landed.select("as_of_month").distinct(), F.col("as_of_month") >= F.col("first")).select("year_month", "as_of_month")
    by_report = Window.partitionBy("year_month").orderBy("as_of_month")
    zero = F.lit(0)
    filled = reports.join(monthly, ["year_month", "as_of_month"], "left").select(
        "year_month", "as_of_month", F.coalesce("change", zero.cast("decimal(38,2)")).alias("change"), F.coalesce("orders", zero).alias("orders"))
    return filled.select(
        "year_month", "as_of_month", _running("change", by_report).cast("double").alias("revenue"), _running("orders", by_report).cast("bigint").alias("orders"),
        F.col("change").cast("double").alias("change")).orderBy("year_month", "as_of_month")
