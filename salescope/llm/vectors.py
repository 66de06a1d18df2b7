"""Near-duplicate embeddings: cross-polytope hashing with several probes, then exact comparison.

A vector is rotated pseudo-randomly (random signs, then a fast Hadamard
transform, three times); its hash is the axis it then lies closest to. Three
such hashes make a bucket. Every table also probes the buckets reached by the
second-closest axis where the choice was narrow. Vectors that share a bucket
meet in cells, where all their cosines are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescope.llm.components import CELL, connect, meetings, whole_cells
from salescope.llm.frames import WorkTables, column
from salescope.llm.words import mix

LEAST_COSINE = 0.9
TABLES = 16
HASHES = 3
ROUNDS = 3
SEED = 20

_KEYS = StructType([StructField("key", LongType()), StructField("node", LongType())])
_FOUND = StructType([StructField("node", LongType()), StructField("links", LongType()), StructField("other", LongType())])


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; rows have a power of two as length."""
    n, h = x.shape[1], 1
    while h < n:
        x = x.reshape(len(x), -1, 2, h)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(len(x), n)
        h *= 2
    return x


@lru_cache(maxsize=8)
def signs(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, HASHES, ROUNDS, size))


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Keys of the four buckets that each table gives every vector: one row of keys for each vector."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    out = []
    for table, flips in enumerate(signs(size)):
        axes, gaps = [], []
        for rounds in flips:
            x = padded
            for flip in rounds:
                x = hadamard(x * flip)
            order = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            values = np.take_along_axis(x, order, axis=1)
            swapped = np.abs(values[:, 0]) < np.abs(values[:, 1])
            order[swapped], values[swapped] = order[swapped, ::-1], values[swapped, ::-1]
            axes.append(order * 2 + (values < 0))
            gaps.append(np.abs(values[:, 0]) - np.abs(values[:, 1]))
        axes, narrow = np.stack(axes), np.argsort(np.stack(gaps), axis=0)
        rows = np.arange(len(vectors))
        for probe in range(4):
            chosen = axes[:, :, 0].copy()
            for k in range(2):
                if probe >> k & 1:
                    chosen[narrow[k], rows] = axes[narrow[k], rows, 1]
            key = np.full(len(vectors), table << 32 | vectors.shape[1], dtype=np.uint64)
            for axis in chosen:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + axis.astype(np.uint64) + np.uint64(1))
            out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for every length that occurs."""
    lengths = vectors.value_lengths().to_numpy()
    values, at = vectors.flatten().to_numpy().astype(np.float64), np.concatenate(([0], np.cumsum(lengths)))
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        found = values[at[rows][:, None] + np.arange(n)]
        found = found / np.abs(found).max(axis=1, keepdims=True)
        yield rows, found / np.linalg.norm(found, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            nodes = batch.column(0).to_numpy()
            for rows, vectors in _by_length(batch.column(1)):
                keys = buckets(vectors)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(nodes[rows], keys.shape[1]))], _KEYS.names)


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of every node of a cell, each pair counted in one cell only, and pairs that connect them."""
    for cell in whole_cells(batches):
        hub, nodes, side, copies = (cell[name].to_numpy() for name in ("hub", "node", "side", "copies"))
        hubs = cell["hubs"].combine_chunks()
        _, vectors = next(_by_length(cell["vector"].combine_chunks()))
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if side.any() and not side.all():
            near &= side[:, None] != side[None, :]
        rows, others = np.nonzero(near)
        if not len(rows):
            continue
        # Hubs below this one that two nodes share have counted the pair already.
        earlier, flat = np.repeat(np.arange(len(nodes)), hubs.value_lengths().to_numpy()), hubs.flatten().to_numpy()
        below = flat < hub[0]
        distinct, which = np.unique(flat[below], return_inverse=True)
        if len(distinct):
            held = np.zeros((len(nodes), len(distinct)), dtype=np.float32)
            held[earlier[below], which] = 1
            new = (held @ held.T)[rows, others] == 0
            rows, others = rows[new], others[new]
        links = np.bincount(rows, copies[others], len(nodes)).astype(np.int64)
        group, joined = np.arange(len(nodes)), []
        ends = np.searchsorted(rows, np.arange(len(nodes) + 1))
        for x in range(len(nodes)):
            near_x = others[ends[x] : ends[x + 1]]
            for y in near_x[group[near_x] != group[x]].tolist():
                if group[y] != group[x]:
                    group[group == group[y]] = group[x]
                    joined.append((x, y))
        some = np.flatnonzero(links)
        pairs = np.array(joined, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((nodes[some], nodes[pairs[:, 0]]))),
            pa.array(np.concatenate((links[some], np.zeros(len(pairs), dtype=np.int64)))),
            pa.array(np.concatenate((nodes[some], nodes[pairs[:, 1]]))),
        ], _FOUND.names)


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """The id of every vector with ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same length link when their cosine is ``least`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    least id that links lead to, and ``kept`` is true where that is the row's
    own. Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing. Equal vectors are compared once and counted with all
    their rows. A pair at a cosine of exactly 0.9 is missed about once in ten
    thousand times, closer pairs far more rarely; no pair below ``least`` links.
    """
    tables = WorkTables(rows.sparkSession, "vectors")
    number = lambda x: x.cast("double")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    all_rows = rows.select(column(key).alias("id"), column(vector).alias("vector")).withColumn("fine", F.coalesce(fine, F.lit(False)))
    named = tables.save(all_rows.select("id", F.when(F.col("fine"), F.xxhash64("vector")).alias("node"), F.when(F.col("fine"), F.col("vector")).alias("vector")))
    distinct = tables.save(named.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector")))
    cells = tables.save(meetings(distinct.select("node", "vector").mapInArrow(_keys, _KEYS), tables))
    hubs = cells.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    met = cells.join(distinct.join(hubs, "node"), "node").repartition(*CELL).sortWithinPartitions(*CELL, "node")
    found = tables.save(met.mapInArrow(lambda batches: _compare(batches, least), _FOUND))
    roots = connect(found.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")), tables)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = tables.save(distinct.select("node", "copies", "least").join(counts, "node", "left").join(roots, "node", "left").select(
        "node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    first = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    answers = nodes.join(first, "root").select("node", "n_links", "component_id")
    return named.select("id", "node").join(answers, "node", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col("component_id").eqNullSafe(column(key)))
