"""Places, running digests and streamed hashes of ordered groups, however large one group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salescope.llm.frames import WorkTables

_HEAD_CHARS = 32
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def place_turns(turns: DataFrame, tables: WorkTables, derived: dict[str, Column] | None = None) -> DataFrame:
    """``turns`` with ``place``: 0, 1, ... within each ``conversation`` by ``turn`` (null first), ``role`` and ``text``.

    Rows are dealt out by ranges of this order, so that a long conversation
    spans many tasks. A row's place follows from its number in the sorted table,
    the first number of its conversation in the same task and the rows that earlier
    tasks hold. ``derived`` are columns to keep instead of ``turn``, ``role`` and ``text``.
    """
    head = F.left("text", F.lit(_HEAD_CHARS))
    by = ["conversation", F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), head.asc_nulls_first()]
    kept = [c for c in turns.columns if derived is None or c not in ("turn", "role", "text")]
    numbered = turns.repartitionByRange(*by).sortWithinPartitions(*by, F.col("text").asc_nulls_first()).select(
        *kept, *[c.alias(n) for n, c in (derived or {}).items()], F.monotonically_increasing_id().alias("_number"))
    # Bits from 33 on are the number of the task.
    saved = tables.save(numbered).withColumn("_task", F.shiftright("_number", 33))
    runs = saved.groupBy("conversation", "_task").agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("conversation").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conversation", "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return saved.join(runs, ["conversation", "_task"]).withColumn("place", F.col("_number") + F.col("_shift")).drop("_task", "_number", "_shift")


def _hashed(batches: Iterator[pa.RecordBatch], glue: bytes) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = piece.as_py().encode()
            if digest is not None and key == last:
                digest.update(glue)
            else:
                if digest is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(data)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())], ["group", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], batch.schema.field(0).type), pa.array([digest.hexdigest()])], ["group", "sha256"])


def joined_sha256(pieces: DataFrame, glue: str) -> DataFrame:
    """``group`` and ``sha256`` (hex) of each group's ``piece`` strings, joined by ``glue`` in order of ``place``.

    SHA-256 reads its input from front to back, so one task reads a group; it
    holds one batch of pieces at a time.
    """
    schema = StructType([StructField("group", pieces.schema["group"].dataType), StructField("sha256", StringType())])
    dealt = pieces.repartition("group").sortWithinPartitions("group", "place").select("group", "piece")
    return dealt.mapInArrow(lambda batches: _hashed(batches, glue.encode()), schema)
