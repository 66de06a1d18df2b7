"""Benchmark decontamination: find and remove test items that leaked into training documents.

Every window of consecutive item words goes into a hash set that is broadcast
to the tasks. Each task runs the same windows over whole documents; a hash hit
counts only if the words themselves agree. The items are cut into blocks of
bounded size, so the broadcast stays small however large the benchmark grows:
one block is scanned after another, each adding to the hits of the last.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import WorkTables, column, with_text_columns

WINDOW = 10
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(LongType())),
    StructField("spans", ArrayType(LongType())),
])


@dataclass
class ItemWindows:
    """The windows of a block of items: sorted hashes, their words and the items that hold them, by window length."""

    lengths: dict[int, tuple[np.ndarray, list[bytes], list[list[int]]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], window: int, least: int = 1) -> ItemWindows:
        found: dict[int, dict[int, tuple[bytes, list[int]]]] = {}
        for piece in W.pieces(pa.array([t for _, t in items], pa.string()), lower=True):
            found_words = W.find_words(piece, W.NON_ALPHANUMERIC)
            hashes = W.word_hashes(piece, found_words)
            body, at = W.joined_words(piece, found_words)
            for i in range(len(piece)):
                first, last = found_words.first[i], found_words.first[i + 1]
                n = min(window, last - first)
                if n < max(1, least):
                    continue
                for j, h in enumerate(W.window_hashes(hashes[first:last], n).tolist()):
                    start = first + j
                    held = found.setdefault(n, {}).setdefault(h, (body[at[start] : at[start + n]].tobytes(), []))
                    item = items[piece.row + i][0]
                    if item is not None and item not in held[1]:
                        held[1].append(item)
        out = cls()
        for n, by_hash in found.items():
            keys = np.array(sorted(by_hash), dtype=np.uint64)
            out.lengths[n] = keys, [by_hash[int(k)][0] for k in keys], [by_hash[int(k)][1] for k in keys]
        return out

    def scan(self, texts: pa.Array, earlier: pa.RecordBatch | None = None) -> list[pa.Array]:
        """Number of words, number of hit words, items found and merged hit ranges (start, end, ...) of every text.

        ``earlier`` holds the items and ranges that other blocks of items gave for the same texts; they are joined in.
        """
        known_items = earlier.column("items").to_pylist() if earlier is not None else None
        known_spans = earlier.column("spans").to_pylist() if earlier is not None else None
        n_words, n_hit, n_spans, spans = [], [], [], []
        items: list[list[int]] = []
        filters = {}
        for n, (keys, _, _) in self.lengths.items():
            filters[n] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            filters[n][keys & np.uint64((1 << _FILTER_BITS) - 1)] = True
        for piece in W.pieces(texts, lower=True):
            found = W.find_words(piece, W.NON_ALPHANUMERIC)
            hashes = W.word_hashes(piece, found)
            edges = np.zeros(len(hashes) + 1, dtype=np.int64)
            held: dict[int, set[int]] = {}
            if known_spans is not None:
                for i in range(len(piece)):
                    held[i] = set(known_items[piece.row + i])
                    marks = np.array(known_spans[piece.row + i], dtype=np.int64) + found.first[i]
                    edges[marks[::2]] += 1
                    np.subtract.at(edges, marks[1::2], 1)
            for n, (keys, bodies, owners) in self.lengths.items():
                windows = W.window_hashes(hashes, n)
                likely = np.flatnonzero(filters[n][windows & np.uint64((1 << _FILTER_BITS) - 1)])
                at = np.minimum(np.searchsorted(keys, windows[likely]), len(keys) - 1)
                same = keys[at] == windows[likely]
                text_of = np.searchsorted(found.first, likely, side="right") - 1
                same &= likely + n <= found.first[text_of + 1]
                for start, k, i in zip(likely[same].tolist(), at[same].tolist(), text_of[same].tolist()):
                    run = b"".join(b" " + piece.data[a:b].tobytes() for a, b in zip(found.starts[start : start + n], found.ends[start : start + n]))
                    if run == bodies[k]:
                        edges[start] += 1
                        edges[start + n] -= 1
                        held.setdefault(i, set()).update(owners[k])
            hit = np.cumsum(edges[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(hit)))
            n_words.append(found.counts())
            n_hit.append(np.diff(total[found.first]))
            opens, closes = hit.copy(), hit.copy()
            opens[1:] &= ~hit[:-1]
            closes[:-1] &= ~hit[1:]
            inner = found.first[1:-1]
            inner = inner[(inner > 0) & (inner < len(hit))]
            opens[inner], closes[inner - 1] = hit[inner], hit[inner - 1]
            starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            owner = np.searchsorted(found.first, starts, side="right") - 1
            spans.append((np.stack((starts, ends), axis=1) - found.first[owner][:, None]).reshape(-1))
            n_spans.append(2 * np.bincount(owner, minlength=len(piece)))
            items += [sorted(held.get(i, ())) for i in range(len(piece))]
        flat = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, dtype=np.int64)
        return [pa.array(flat(n_words)), pa.array(flat(n_hit)), pa.array(items, pa.list_(pa.int64())), W.list_array(flat(spans), flat(n_spans))]


def _blocks(items: DataFrame, item_id: str, text: str, block_bytes: int):
    """The items in blocks of about ``block_bytes`` of text, each collected when it is needed."""
    rows = items.select(column(item_id).cast("long").alias("item"), column(text).alias("text"))
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for b in range(n):
        block = rows if n == 1 else rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == b)
        yield [(r["item"], r["text"]) for r in block.collect()], b + 1 == n


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES, least: int = 1,
) -> DataFrame:
    """Documents with the words that they share with test items.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of an item window),
    ``items`` (sorted ids of the items found) and ``spans`` (hit word ranges:
    start, end, start, end, ...); columns of ``docs`` with these names are
    replaced. An item shorter than ``window`` words is one window, and
    one shorter than ``least`` words is not looked for. Null and
    empty texts have no words and no hits; items without words match nothing;
    an item without an id marks words but is not listed. Without items nothing
    is hit.
    """
    tables = WorkTables(docs.sparkSession, "leaks")
    found = docs
    for number, (block, last) in enumerate(_blocks(items, item_id, item_text, block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(ItemWindows.of(block, window, least))

        def scan(texts: pa.Array, batch: pa.RecordBatch, windows=windows, first=number == 0) -> list[pa.Array]:
            return windows.value.scan(texts, None if first else batch)

        found = with_text_columns(found, text, HITS, scan)
        if not last:
            found = tables.save(found)
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, least: int = 1, **columns: str) -> DataFrame:
    """``docs`` without the documents that hold a window of a test item of ``least`` words or more; the columns stay as they are."""
    marked = find_leaks(docs.select(F.struct("*").alias("row"), column(text).alias("text")), items, window=window, least=least, **columns)
    return marked.where("n_hit = 0").select("row.*")


def cut_leaked(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, **columns: str) -> DataFrame:
    """``docs`` with every hit word removed from its text; texts without hits stay as they are, byte for byte."""
    marked = find_leaks(docs.select(F.struct("*").alias("row"), column(text).alias("text")), items, window=window, **columns)
    cut = with_text_columns(marked, "text", StructType([StructField("clean", StringType())]), lambda texts, batch: [_without(texts, batch.column("spans"))])
    return cut.select(*[F.col("clean").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in ``spans``; null texts stay null."""
    out = texts.to_pylist()
    for i, ranges in enumerate(spans.to_pylist()):
        if not ranges:
            continue
        piece = next(W.pieces(texts.slice(i, 1), lower=True))
        found = W.find_words(piece, W.NON_ALPHANUMERIC)
        body, kept = out[i].encode(), []
        at = 0
        for a, b in zip(ranges[::2], ranges[1::2]):
            kept.append(body[at : found.starts[a]])
            at = found.ends[b - 1]
        out[i] = b"".join(kept + [body[at:]]).decode()
    return pa.array(out, pa.string())
