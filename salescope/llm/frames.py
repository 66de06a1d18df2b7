"""Shared plumbing of the text operators: columns computed from whole texts, bounded samples, work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.sources.sinks import run_folder


def column(name: str):
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_text_columns(
    docs: DataFrame, text: str, fields: StructType, compute: Callable[[pa.Array, pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """``docs`` and, after its columns, those that ``compute`` makes of a batch's texts (and of the batch).

    A column of ``docs`` that bears the name of a new one is replaced. Rows stay
    where they are: nothing is shuffled, and a batch is the most a task holds.
    """
    new = {f.name.lower() for f in fields.fields}
    kept = [c for c in docs.columns if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in kept] + fields.fields)
    at = docs.columns.index(text)
    keep = [docs.columns.index(c) for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + compute(batch.column(at), batch), schema.names)

    return docs.mapInArrow(run, schema)


def neutral(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns ``c0``, ``c1``, ..., which clash with no name that is added, and their names by the old ones."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[column(c).alias(n) for c, n in names.items()]), names


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all of them if there are no more than that."""
    total = rows.count()
    if total <= size:
        return rows
    parts = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), column(key)), F.lit(parts)) < int(parts * size / total))


class WorkTables:
    """Intermediate tables of one run, written to the session's shared folder so that lost executors cost no rework."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.made = spark, run_folder(spark, name), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, number: int) -> None:
        """Remove the table that this run saved as its ``number``-th."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
