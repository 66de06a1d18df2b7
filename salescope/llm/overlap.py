"""Jaccard join of documents on their word n-grams, by bounds on group counts.

A document's n-grams are hashed into groups. Two similar sets differ in so few
n-grams that at least one of enough groups holds the same ones in both, so
documents that share no whole group are never compared. Those that do meet in
cells, each indexed by an R-tree: its points are the documents' counts in fixed
groups, and the summed minima of two count vectors bound how many n-grams the
sets can share. Pairs that pass the bound are verified on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.components import CELL, connect, meetings, whole_cells
from salescope.llm.frames import WorkTables, column, with_text_columns

SHINGLE = 5
PERCENT = 80

HASH_BITS = 50
CLASS_GROWTH = 1.5
SURE = 24
COUNT_GROUPS = 64
LEAF = 16

PROFILE = StructType([StructField("n_shingles", LongType()), StructField("shingle_set", LongType()), StructField("keys", ArrayType(LongType()))])
_LINKS = StructType([StructField("a", LongType()), StructField("b", LongType())])
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(piece: W.Piece, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, ascending, and where each text's begin (one more entry than texts)."""
    words = W.find_words(piece, W.WHITESPACE)
    hashes = W.word_hashes(piece, words)
    at = np.flatnonzero(W.window_starts(words, length))
    found, owner = [W.window_hashes(hashes, length)[at]], [words.text_of()[at]]
    counts = words.counts()
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        found.append(W.window_hashes(hashes, n)[words.first[short]])
        owner.append(short)
    owned = np.concatenate(owner).astype(np.uint64) << np.uint64(HASH_BITS) | np.concatenate(found) >> np.uint64(64 - HASH_BITS)
    owned = np.unique(owned)
    offsets = np.searchsorted(owned, np.arange(len(piece) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return owned & np.uint64((1 << HASH_BITS) - 1), offsets


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for every whole set; 0 for empty ones."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(W.mix((hashes + np.uint64(1)) * _GOLD))))
    return W.mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def size_class(n: int) -> int:
    return int(math.log(n) / math.log(CLASS_GROWTH) + 1e-9)


@lru_cache(maxsize=None)
def grouping(size: int, percent: int) -> tuple[int, int]:
    """Number of groups, and of independent groupings, for pairs whose larger set is of a size class.

    Similar sets differ in at most d n-grams, so one of d + 1 groups is the same
    in both. Large sets need fewer: at random, ``SURE`` and more groups stay
    the same on average. Small sets are grouped several times, because a group
    that is the same may be empty.
    """
    most = math.ceil(CLASS_GROWTH ** (size + 1))
    differ = int(2 * most * (100 - percent) / (100 + percent))
    if not differ:
        return 0, 0
    few = next((g for g in range(SURE, differ + 1, max(1, differ // 64)) if g * math.exp(-differ / g) >= SURE), differ + 1)
    return few, 4 if most < 64 else 2 if most < 160 else 1


def group_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contents of every text's groups, and the text of each."""
    sizes = np.diff(offsets)
    classes = np.array([size_class(n) if n else -1 for n in sizes.tolist()])
    above = np.array([size_class(max(1, n * 100 // percent)) if n else -1 for n in sizes.tolist()])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for size in np.unique(np.concatenate((classes, above))):
        if size < 0:
            continue
        groups, rounds = grouping(int(size), percent)
        held = ((classes <= size) & (above >= size))[owner]
        if not groups or not held.any():
            continue
        own, values = owner[held], hashes[held]
        for r in range(rounds):
            dealt = values if not r else W.mix((values + np.uint64(r)) * _GOLD) >> np.uint64(64 - HASH_BITS)
            slot = own * groups + (((dealt >> np.uint64(20)) * np.uint64(groups)) >> np.uint64(HASH_BITS - 20)).astype(np.int64)
            mixed = W.mix((values + np.uint64(1)) * _GOLD)
            if r:
                order = np.argsort(slot, kind="stable")
                slot, mixed = slot[order], mixed[order]
            first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
            content = np.add.reduceat(mixed, first)
            place = (slot[first] % groups + groups * (int(size) * 8 + r)).astype(np.uint64)
            keys.append(W.mix(content ^ W.mix((place + np.uint64(1)) * _GOLD)))
            owners.append(slot[first] // groups)
    return np.concatenate(keys), np.concatenate(owners)


def _profile(texts: pa.Array, shingle: int, percent: int) -> list[pa.Array]:
    sizes, sets, keys, counts = [], [], [], []
    for piece in W.pieces(texts, lower=True):
        hashes, offsets = shingles(piece, shingle)
        found, owner = group_keys(hashes, offsets, percent)
        sizes.append(np.diff(offsets))
        sets.append(set_hashes(hashes, offsets))
        keys.append(found[np.argsort(owner, kind="stable")].view(np.int64))
        counts.append(np.bincount(owner, minlength=len(piece)))
    flat = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, dtype=np.int64)
    return [pa.array(flat(sizes)), pa.array(flat(sets)), W.list_array(flat(keys), flat(counts))]


class CountTree:
    """An R-tree over count vectors, packed by set size: two levels of upper corners over the points."""

    def __init__(self, counts: np.ndarray) -> None:
        self.sizes = counts.sum(axis=1, dtype=np.int64)
        self.levels = [(counts, self.sizes)]
        while len(self.levels) < 3:
            corners, least = self.levels[-1]
            first = np.arange(0, len(corners), LEAF)
            self.levels.append((np.maximum.reduceat(corners, first), np.minimum.reduceat(least, first)))

    def search(self, queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a point that may reach the similarity."""
        wanted = queries.sum(axis=1, dtype=np.int64)
        query, node = (x.ravel() for x in np.indices((len(queries), len(self.levels[-1][0]))))
        for level in (2, 1, 0):
            corners, least = self.levels[level]
            if level < 2:
                query = np.repeat(query, LEAF)
                node = (node[:, None] * LEAF + np.arange(LEAF)).ravel()
                query, node = query[node < len(corners)], node[node < len(corners)]
            kept = np.zeros(len(query), dtype=bool)
            for a in range(0, len(query), 1 << 16):
                q, v = query[a : a + (1 << 16)], node[a : a + (1 << 16)]
                bound = np.minimum(queries[q], corners[v]).sum(axis=1, dtype=np.int64)
                kept[a : a + (1 << 16)] = (100 + percent) * bound >= percent * (wanted[q] + least[v])
            query, node = query[kept], node[kept]
        return query, node


def linked_in_cell(sizes: np.ndarray, side: np.ndarray, hashes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a cell (two sides: only pairs across them are looked for).

    ``hashes`` holds the sets one after another. A pair that earlier links
    already connect is not verified again.
    """
    order = np.argsort(sizes, kind="stable")
    at = np.concatenate(([0], np.cumsum(sizes)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    slots = owner * COUNT_GROUPS + (hashes.astype(np.int64) & (COUNT_GROUPS - 1))
    counts = np.bincount(slots, minlength=len(sizes) * COUNT_GROUPS).reshape(len(sizes), COUNT_GROUPS).astype(np.int32)
    tree = CountTree(counts[order])
    distinct, which = np.unique(hashes, return_inverse=True)
    marks = np.zeros(len(distinct), dtype=bool)
    group, links = np.arange(len(sizes)), []
    across = side.any() and not side.all()
    for block in range(0, len(sizes), 256):
        query, point = tree.search(counts[order[block : block + 256]], percent)
        ahead = point < query + block
        query, point = query[ahead] + block, point[ahead]
        ends = np.searchsorted(query, np.arange(block, min(block + 256, len(sizes)) + 1))
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if a == b:
                continue
            x, others = int(order[block + i]), order[point[a:b]]
            if across:
                others = others[side[others] != side[x]]
            marks[which[at[x] : at[x + 1]]] = True
            # First one of every group found so far, then the rest of the groups that it did not join.
            for whole in (False, True):
                others = others[group[others] != group[x]]
                if not len(others):
                    break
                tested = others if whole else others[np.unique(group[others], return_index=True)[1]]
                values, first = W.take_ranges(which, at[tested], at[tested + 1])
                both = np.add.reduceat(marks[values], first[:-1], dtype=np.int64)
                for y in tested[100 * both >= percent * (sizes[x] + sizes[tested] - both)].tolist():
                    if group[y] != group[x]:
                        group[group == group[y]] = group[x]
                        links.append((x, y))
            marks[which[at[x] : at[x + 1]]] = False
    return links


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for cell in whole_cells(batches):
        nodes = cell["node"].to_numpy()
        sets = cell["hashes"].combine_chunks()
        found = linked_in_cell(sets.value_lengths().to_numpy().astype(np.int64), cell["side"].to_numpy(), sets.flatten().to_numpy(), percent)
        pairs = nodes[np.array(found, dtype=np.int64).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], _LINKS.names)


def _groups(docs: DataFrame, key: str, text: str, shingle: int, percent: int, tables: WorkTables) -> DataFrame:
    """``id``, ``n_shingles``, ``shingle_set`` and ``root``, the set that stands for all that links lead to, of every row."""
    rows = docs.select(column(key).alias("id"), column(text).alias("text"))
    profile = tables.save(with_text_columns(rows, "text", PROFILE, lambda texts, _: _profile(texts, shingle, percent)).drop("text"))
    cells = tables.save(meetings(profile.select(F.explode("keys").alias("key"), F.col("shingle_set").alias("node")), tables))
    members = profile.drop("keys")
    wanted = members.join(cells.select(F.col("node").alias("shingle_set")).distinct(), "shingle_set").groupBy("shingle_set").agg(F.min("id").alias("id"))

    def hashes(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        found, counts, sets = [np.zeros(0, dtype=np.int32)], [], []
        for piece in W.pieces(texts, lower=True):
            values, offsets = shingles(piece, shingle)
            found.append((values & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            counts.append(np.diff(offsets))
            sets.append(set_hashes(values, offsets))
        if not counts:
            return [W.list_array(found[0], np.zeros(0, dtype=np.int64)), pa.array(np.zeros(0, dtype=np.int64))]
        return [W.list_array(np.concatenate(found), np.concatenate(counts)), pa.array(np.concatenate(sets))]

    fields = StructType([StructField("hashes", ArrayType(IntegerType())), StructField("node", LongType())])
    sets = with_text_columns(rows.join(wanted, "id").select("text", "shingle_set"), "text", fields, hashes)
    sets = sets.where("node = shingle_set").select("node", "hashes")
    # Sets that only rows without an id hold are found by the set itself, one row for each.
    unnamed = with_text_columns(rows.where("id is null").select("text"), "text", fields, hashes).select("node", "hashes").dropDuplicates(["node"])
    sets = sets.unionByName(unnamed.join(wanted.where("id is null").select(F.col("shingle_set").alias("node")), "node", "left_semi"))
    met = cells.join(sets, "node").repartition(*CELL).sortWithinPartitions(*CELL, "node")
    links = met.mapInArrow(lambda batches: _links(batches, percent), _LINKS)
    roots = connect(links, tables)
    return members.join(roots, members["shingle_set"] == roots["node"], "left").select("id", "n_shingles", "shingle_set", F.coalesce("root", "shingle_set").alias("root"))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every document.

    A document's set is its distinct runs of ``shingle`` words (white-space
    separated, A-Z lower-cased); of fewer words, the whole sequence is the only
    one. Two documents link when they share at least ``percent`` % of the union
    of their sets, and ``component_id`` is the least id that links lead to.
    Documents without words (null and empty texts) link with nothing and keep
    their own id. Rows may repeat an id; each counts with its own text. ``key``
    is an integer column; other columns of ``docs`` are not read.
    """
    tables = WorkTables(docs.sparkSession, "overlap")
    members = tables.save(_groups(docs, key, text, shingle, percent, tables))
    least = members.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return members.join(least, "root", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of ``link_similar``, that of the least id; columns stay as they are.

    Documents without words all stay. Of rows that repeat an id and a text, one stays.
    """
    tables = WorkTables(docs.sparkSession, "overlap")
    members = _groups(docs, key, text, shingle, percent, tables)
    kept = members.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "shingle_set")).alias("kept")).select(
        F.col("kept.id").alias("kept_id"), F.col("kept.shingle_set").alias("kept_set"))
    one = StructType([StructField("n_shingles", LongType()), StructField("shingle_set", LongType())])
    rows = docs.select(F.struct("*").alias("row"), column(key).alias("id"), column(text).alias("text"))
    named = with_text_columns(rows, "text", one, lambda texts, _: _profile_sizes(texts, shingle)).drop("text")
    first = named.where("n_shingles > 0").join(kept, (F.col("id").eqNullSafe(F.col("kept_id"))) & (F.col("shingle_set") == F.col("kept_set")))
    return first.dropDuplicates(["id", "shingle_set"]).select("row.*").unionByName(named.where("n_shingles = 0").select("row.*"))


def _profile_sizes(texts: pa.Array, shingle: int) -> list[pa.Array]:
    sizes, sets = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for piece in W.pieces(texts, lower=True):
        hashes, offsets = shingles(piece, shingle)
        sizes.append(np.diff(offsets))
        sets.append(set_hashes(hashes, offsets))
    return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sets))]
