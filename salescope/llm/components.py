"""Groups of linked rows: where candidates meet, and which nodes links connect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.frames import WorkTables

MOST_TOGETHER = 1024
CELL = ["hub", "low", "high"]


def meetings(keys: DataFrame, tables: WorkTables, most: int = MOST_TOGETHER) -> DataFrame:
    """Cells in which any two nodes that share a key meet: ``hub``, ``low``, ``high``, ``node``, ``side``.

    ``keys`` has ``key`` and ``node`` (longs). The least node of a key is its
    hub, and all nodes of its keys meet there, so a group of near copies meets
    once and not once for every key. The nodes of a hub with over ``most`` are
    dealt into parts, and each two parts get a cell: ``side`` tells the part of
    a node, and in a cell of two parts only pairs across them are new.
    """
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top").select("key", "hub")
    met = tables.save(keys.join(shared, "key").select("hub", "node").distinct())
    large = met.groupBy("hub").agg(F.ceil(F.count("*") / most).cast("int").alias("parts")).where("parts > 1")
    dealt = met.join(large, "hub", "left").select("hub", "node", F.coalesce("parts", F.lit(1)).alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    return dealt.select("hub", "node", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", (F.col("part") > F.col("other")).cast("int").alias("side"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for each cell, from batches that are sorted by ``CELL``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.stack([batch.column(name).to_numpy() for name in CELL])
        cuts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            cell = tuple(ids[:, a].tolist())
            if held and cell != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = cell
    if held:
        yield pa.Table.from_batches(held)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connect(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``: longs): the least node that links lead to.

    Each step hangs the larger neighbours of every node on its least neighbour,
    then the smaller ones, until only stars are left. A step is an aggregation
    and a join on narrow rows, whatever the size of a group.
    """
    edges = tables.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        new = hung.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = tables.save(new.select("e.*").where("a <> b").distinct())
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
