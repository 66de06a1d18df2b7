"""Document quality: histogram gradient-boosted trees over statistics of the text.

Trees are grown on binned statistics of a bounded sample of labelled documents
and stored as flat arrays: all trees have the same depth, so a task walks them
for a whole batch of documents with one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import bounded_sample, column, with_text_columns

SAMPLE_ROWS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
LEAST_WEIGHT = 2.0
SHRINK = 1.0

STATISTICS = [
    "words", "word_length", "distinct_words", "short_words", "long_words", "symbol_words", "symbol_endings", "capitals", "digits",
    "punctuation", "symbols", "non_ascii", "lines", "repeated_neighbours",
]

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[0x41:0x5B] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[0x30:0x3A] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:?'\"()-")] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[0x21:0x7F] = True
_SYMBOL[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
_SYMBOL &= ~_PUNCTUATION


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between every two ``offsets``."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.float64)


def statistics(texts: pa.Array) -> np.ndarray:
    """``STATISTICS`` of every text, as shares of its words or bytes but for the sizes; all 0 for empty texts."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for piece in W.pieces(texts):
        words = W.find_words(piece, W.WHITESPACE)
        data, first = piece.data, words.first
        n, size = np.maximum(words.counts(), 1), np.maximum(np.diff(piece.offsets), 1)
        length = words.ends - words.starts
        hashes, text_of = W.word_hashes(piece, words), words.text_of()
        distinct = np.unique(text_of.astype(np.uint64) << np.uint64(50) | hashes >> np.uint64(14)) >> np.uint64(50)
        symbol = _SYMBOL[data]
        whole = np.concatenate(([0], np.cumsum(symbol | _PUNCTUATION[data], dtype=np.int64)))
        again = np.concatenate((np.zeros(min(1, len(hashes)), dtype=bool), (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])))
        rows.append(np.stack([
            np.log1p(words.counts()), _totals(length, first) / n, np.bincount(distinct.astype(np.int64), minlength=len(piece)) / n,
            _totals(length <= 3, first) / n, _totals(length >= 12, first) / n,
            _totals(whole[words.ends] - whole[words.starts] == length, first) / n, _totals(symbol[words.ends - 1], first) / n,
            *(_totals(table[data], piece.offsets) / size for table in (_CAPITAL, _DIGIT, _PUNCTUATION)), _totals(symbol, piece.offsets) / size,
            _totals(data >= 0x80, piece.offsets) / size, _totals(data == 0x0A, piece.offsets) / n, _totals(again, first) / n,
        ], axis=1))
    return np.concatenate(rows)


@dataclass
class BoostedTrees:
    """Trees of one depth, level by level: node i has the children 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Grow the trees for labels 0 and 1; without both of them the score is their share alone."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        inner = (1 << DEPTH) - 1
        features, limits, leaves = np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))
        base = float(np.log(share / (1 - share)))
        if not 0 < labels.sum() < len(labels):
            return cls(base, features, limits, leaves)
        edges = [np.unique(np.quantile(column_, np.linspace(0, 1, BINS + 1)[1:-1])) for column_ in rows.T]
        bins = np.stack([np.searchsorted(e, column_, side="left") for e, column_ in zip(edges, rows.T)], axis=1)
        margin, grown = np.full(len(rows), base), []
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            tree = cls._grow(bins, edges, labels - chance, chance * (1 - chance))
            grown.append(tree)
            margin += cls._walk(rows, *(part[None] for part in tree))
        return cls(base, *(np.stack(part) for part in zip(*grown)))

    @staticmethod
    def _grow(bins: np.ndarray, edges: list[np.ndarray], pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner, width = (1 << DEPTH) - 1, bins.shape[1]
        feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(bins), dtype=np.int64)
        for level in range(DEPTH):
            first, nodes = (1 << level) - 1, 1 << level
            slot = ((node - first)[:, None] * width + np.arange(width)) * BINS + bins
            shape = (nodes, width, BINS)
            pulls, weights = (np.bincount(slot.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(shape).cumsum(axis=2) for v in (pull, weight))
            total, mass = pulls[:, :, -1:], weights[:, :, -1:]
            gain = pulls**2 / (weights + SHRINK) + (total - pulls) ** 2 / (mass - weights + SHRINK) - total**2 / (mass + SHRINK)
            gain[(weights < LEAST_WEIGHT) | (mass - weights < LEAST_WEIGHT)] = 0
            for k, best in enumerate(gain.reshape(nodes, -1).argmax(axis=1).tolist()):
                f, b = divmod(best, BINS)
                if gain[k, f, b] > 0 and b < len(edges[f]):
                    feature[first + k], limit[first + k] = f, edges[f][b]
            split = np.array([np.searchsorted(edges[f], x) if np.isfinite(x) else BINS for f, x in zip(feature[first : first + nodes], limit[first : first + nodes])])
            node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > split[node - first])
        leaf = node - inner
        sums, masses = (np.bincount(leaf, v, inner + 1) for v in (pull, weight))
        return feature, limit, LEARNING_RATE * sums / (masses + SHRINK)

    @staticmethod
    def _walk(rows: np.ndarray, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        tree = np.arange(len(features))
        node = np.zeros((len(rows), len(features)), dtype=np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[at, features[tree, node]] > limits[tree, node])
        return leaves[tree, node - features.shape[1]].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        out = [np.zeros(0)]
        for a in range(0, len(rows), 1024):
            out.append(1 / (1 + np.exp(-self.base - self._walk(rows[a : a + 1024], self.features, self.limits, self.leaves))))
        return np.concatenate(out)


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS,
) -> BoostedTrees:
    """Trees learned from the labels (0 or 1) that ``labels`` gives to documents.

    About ``sample_rows`` labels are used, chosen by a hash of ``key``; only
    they are broadcast to find their texts. Null labels teach nothing.
    """
    known = labels.select(column(key).alias("key"), column(label).cast("double").alias("label")).where("key is not null and label in (0, 1)")
    chosen = F.broadcast(bounded_sample(known, "key", sample_rows))
    rows = docs.select(column(key).alias("key"), column(text).alias("text")).join(chosen, "key")
    fields = StructType([StructField("statistics", ArrayType(DoubleType()))])
    found = with_text_columns(rows, "text", fields, lambda texts, _: [_lists(statistics(texts))]).select("key", "label", "statistics").toPandas()
    found = found.sort_values(["key", "label"], kind="stable")
    return BoostedTrees.fit(np.array(found["statistics"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS)), found["label"].to_numpy())


def _lists(rows: np.ndarray) -> pa.Array:
    return W.list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def score_quality(docs: DataFrame, trees: BoostedTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the whole text is of good quality; a column of this name is replaced.

    Null and empty texts get the score of a text whose statistics are all 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    fields = StructType([StructField("score", DoubleType())])
    return with_text_columns(docs, text, fields, lambda texts, _: [pa.array(shared.value.score(statistics(texts)), pa.float64())])
