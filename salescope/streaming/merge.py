"""Incremental merge of daily landed sales into the clean table, keyed by transaction ID.

Each ingest day (UTC date of ``ingested_at``) is one commit. It holds an
arrival record for every raw transaction ID landed that day and, where the
day's winning copy (latest ``ingested_at``, ties to the least record by the
other source columns) passes validation, its cleaned row. The current table is,
per ID, what the latest day that carried it says: new IDs are inserted, re-sent
corrections replace earlier versions and IDs whose latest copy fails disappear.

The table is a folder with two parts. ``rows`` holds the written records,
``commits`` one empty file per commit, whose name tells its number, its day, a
digest of the day's landed rows and where its records are. Days are committed
one at a time, in date order: a day whose digest is there is skipped, a day
that grew is committed again, and a restart resumes after the last commit. Rows
of a landed day may be added, but not taken back.

So that reading does not slow down with every day, commits are merged in
levels. Whenever ``FANOUT`` neighbours of a level are complete, one set of records
that keeps only the latest of each ID replaces them. A reader thus opens fewer
than ``FANOUT`` sets per level, and a record is rewritten once per level, not once
per day. Replaced records stay on disk, since someone may still read them.

A table takes one writer at a time, and any number of readers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from salescope.operators.cleaning import clean_deduplicated, dedupe_transactions
from salescope.operators.quality import utc_date
from salescope.schema import CLEAN_COLUMNS, DEFAULT_RULES, LANDED_SALES_SCHEMA, SOURCE_COLUMNS, CleaningRules
from salescope.sources.versions import marks, set_mark

DAY = "ingest_day"
KEY = "merge_key"
COMMIT = "commit_number"
DIGEST = "day_digest"
PASSED = "passed"
FANOUT = 32
NUMBERED_DAYS = StructType([StructField(DAY, DateType()), StructField(COMMIT, LongType())])


class Commits(NamedTuple):
    """The commits ``first`` to ``last``, whose records are in folder ``rows``; merged ones have no ``day`` and ``digest``."""

    first: int
    last: int
    rows: str
    day: str = ""
    digest: str = ""


def day_digests(landed: DataFrame) -> DataFrame:
    """Per ingest day, a digest of its rows that does not depend on their order."""
    row = F.xxhash64(*SOURCE_COLUMNS, "ingested_at").cast("decimal(38,0)")
    digest = F.md5(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).cast("binary"))
    return landed.groupBy(utc_date(F.col("ingested_at")).alias(DAY)).agg(digest.alias(DIGEST))


def day_deltas(landed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Delta records of every ingest day in ``landed``: an arrival record per ID and the cleaned winners."""
    dated = landed.select(
        *SOURCE_COLUMNS,
        "ingested_at",
        utc_date(F.col("ingested_at")).alias(DAY),
        (-F.unix_micros(F.col("ingested_at"))).alias("_latest_first"),
    )
    order = ["_latest_first"] + [c for c in SOURCE_COLUMNS if c != "transaction_id"]
    winners = dedupe_transactions(dated, key=[DAY, "transaction_id"], order_by=order).withColumn(
        KEY, F.col("transaction_id")
    )
    cleaned = clean_deduplicated(winners, rules, extra=["ingested_at", DAY, KEY]).withColumn(PASSED, F.lit(True))
    arrivals = dated.select(DAY, F.col("transaction_id").alias(KEY)).distinct().withColumn(PASSED, F.lit(False))
    return cleaned.unionByName(arrivals, allowMissingColumns=True)


def read_commits(spark: SparkSession, table_path: str) -> list[Commits]:
    """All commits of the table, single and merged, by number (none when it does not exist yet)."""
    names = [name.split("_") for name in marks(spark, f"{table_path}/commits")]
    return sorted(Commits(int(first), int(last), *rest) for first, last, *rest in names)


def _commit(spark: SparkSession, table_path: str, new: Commits) -> None:
    name = "_".join([f"{new.first:012d}", f"{new.last:012d}", new.rows, new.day, new.digest])
    set_mark(spark, f"{table_path}/commits", name)


def widest(commits: list[Commits]) -> list[Commits]:
    """The fewest sets of records that cover all commits: those that no merged one replaces."""
    out: list[Commits] = []
    for c in sorted(commits, key=lambda c: (c.first, -c.last)):
        if not out or c.first > out[-1].last:
            out.append(c)
    return out


def blocks(n: int, fanout: int = FANOUT) -> list[tuple[int, int]]:
    """Commits 0 to n - 1 as the widest whole blocks, each a power of ``fanout`` long and starting at a multiple of it."""
    out, start = [], 0
    while start < n:
        size = 1
        while start % (size * fanout) == 0 and start + size * fanout <= n:
            size *= fanout
        out.append((start, start + size - 1))
        start += size
    return out


def _records(spark: SparkSession, table_path: str, commits: list[Commits]) -> DataFrame:
    """Per transaction ID, the record of the latest day among ``commits``; of a day committed twice, the later one.

    Days cleaned by one job share a folder, which may also hold days that were
    never committed, so each folder is read by commit number.
    """
    ranges: dict[str, list[int]] = {}
    for c in commits:
        ranges.setdefault(c.rows, []).extend((c.first, c.last))
    schema = spark.read.parquet(f"{table_path}/rows/{commits[0].rows}").schema
    parts = [
        spark.read.schema(schema).parquet(f"{table_path}/rows/{name}").filter(F.col(COMMIT).between(min(ends), max(ends)))
        for name, ends in ranges.items()
    ]
    rows = reduce(DataFrame.union, parts)
    values = F.struct(*[c for c in rows.columns if c != KEY])
    latest = F.max_by(values, F.struct(DAY, COMMIT, PASSED)).alias("_v")
    return rows.groupBy(KEY).agg(latest).select(KEY, "_v.*")


def compact(spark: SparkSession, table_path: str, fanout: int = FANOUT) -> None:
    """Merge every block of commits that is complete and not merged yet."""
    commits = widest(read_commits(spark, table_path))
    for first, last in blocks(commits[-1].last + 1 if commits else 0, fanout):
        within = [c for c in commits if first <= c.first and c.last <= last]
        if len(within) > 1:
            merged = Commits(first, last, uuid.uuid4().hex)
            _records(spark, table_path, within).write.parquet(f"{table_path}/rows/{merged.rows}")
            _commit(spark, table_path, merged)


def apply_days(
    spark: SparkSession,
    landed: DataFrame,
    table_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    days_per_job: int = 400,
    fanout: int = FANOUT,
) -> list[dt.date]:
    """Apply the ingest days of ``landed`` that the table lacks or has with other rows; return them.

    ``landed`` holds whole days. One Spark job cleans up to ``days_per_job``
    pending days, and then they are committed day by day. The days and their digests are all that reaches Spark's driver.
    """
    commits = read_commits(spark, table_path)
    done = {c.day: c.digest for c in commits if c.day}
    found = sorted(tuple(r) for r in day_digests(landed).collect())
    pending = [(day, digest) for day, digest in found if done.get(str(day)) != digest]
    number = max((c.last for c in commits), default=-1) + 1
    for i in range(0, len(pending), days_per_job):
        days = pending[i : i + days_per_job]
        run = spark.createDataFrame([(day, number + n) for n, (day, _) in enumerate(days)], NUMBERED_DAYS)
        rows = landed.withColumn("_day", utc_date(F.col("ingested_at")))
        rows = rows.join(F.broadcast(run), rows["_day"] == run[DAY], "left_semi").drop("_day")
        name = uuid.uuid4().hex
        (
            day_deltas(rows, rules)
            .join(F.broadcast(run), DAY)
            .hint("rebalance", COMMIT)
            .sortWithinPartitions(COMMIT)
            .write.parquet(f"{table_path}/rows/{name}")
        )
        for day, digest in days:
            _commit(spark, table_path, Commits(number, number, name, str(day), digest))
            number += 1
    compact(spark, table_path, fanout)
    return [day for day, _ in pending]


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged clean table: per transaction ID, the latest day's cleaned row, if that day's copy passed."""
    commits = widest(read_commits(spark, table_path))
    if commits:
        found = _records(spark, table_path, commits)
    else:
        found = day_deltas(spark.createDataFrame([], LANDED_SALES_SCHEMA))
    return found.filter(PASSED).select(*CLEAN_COLUMNS, "ingested_at")
