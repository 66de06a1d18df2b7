"""Mixing sources to target weights, to the word.

Documents are counted by exact length within each source. A source's budget is
met on those counts alone: a proportional share of every length first, then a
bounded-knapsack dynamic programme that fills what is left. Which documents of
a length are taken follows from a seeded hash, so reruns agree, and no step
holds more of a source than its length counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import WorkTables, column, with_text_columns

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
KNAPSACK_WORDS = 1 << 16
BUCKETS = 256

_SIZE = StructType([StructField("size", LongType())])


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, copies: int = MOST_COPIES) -> dict[str | None, float]:
    """Words each source should give.

    Sources by code point, null last, take the ``weights`` in turn and divide
    ``share`` of all words by them. A target stops at ``copies`` times its
    source's size; the excess is divided again until no target is above.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), list(names)
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total >= copies * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = float(copies * sizes[s])
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as can be, from below.

    A proportional share of every length covers the budget but for a remainder
    of at most ``KNAPSACK_WORDS`` (more only if the longest documents are
    longer); a bounded knapsack over the documents left fills that exactly
    where any choice of them can.
    """
    picks = np.zeros(len(lengths), dtype=np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    spare = max(0, budget - KNAPSACK_WORDS // 2) / total if total else 0.0
    carry = 0.0
    for i in np.argsort(-lengths, kind="stable"):
        if lengths[i]:
            carry += spare * counts[i] * lengths[i]
            picks[i] = min(counts[i], int(carry // lengths[i]))
            carry -= picks[i] * lengths[i]
    left = budget - int((picks * lengths).sum())
    reach, steps = 1, []
    limit = (1 << (left + 1)) - 1
    for i in np.argsort(-(counts - picks), kind="stable"):
        if reach >> left & 1:
            break
        rest, chunk = int(min(counts[i] - picks[i], left // lengths[i] if lengths[i] else 0)), 1
        while rest:
            chunk = min(chunk, rest)
            steps.append((i, chunk, reach))
            reach = (reach | reach << chunk * int(lengths[i])) & limit
            rest, chunk = rest - chunk, chunk * 2
    at = reach.bit_length() - 1
    for i, chunk, before in reversed(steps):
        if not before >> at & 1:
            picks[i] += chunk
            at -= chunk * int(lengths[i])
    return picks


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``size``, the number of white-space separated words of the whole text (0 for null)."""

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        counts = [W.find_words(p, W.WHITESPACE).counts() for p in W.pieces(texts)]
        return [pa.array(np.concatenate(counts) if counts else np.zeros(0), pa.int64())]

    return with_text_columns(docs, text, _SIZE, compute)


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE, copies: int = MOST_COPIES, seed: int = 0,
) -> DataFrame:
    """``docs`` (which have a ``size``, see ``with_sizes``) with what the mix takes of each.

    Adds ``source_size`` (words of the source), ``target`` (words wanted from
    it) and ``taken`` (``size`` times the copies taken: 0 to ``copies``);
    columns of these names are replaced. Rows without a source form a source of
    their own. Documents without words are never taken, and an empty table
    gives an empty mix. Rows that share a key are separate documents. One row
    per source reaches the driver.
    """
    added = {"source_size", "target", "taken"}
    names = [c for c in docs.columns if c.lower() not in added]
    order = F.xxhash64(F.lit(seed), column(key))
    dealt = docs.select(
        F.struct(*[column(c) for c in names]).alias("row"), F.col("size").alias("mix_size"), order.alias("mix_order"),
        F.coalesce(F.concat(F.lit("="), column(source).cast("string")), F.lit("")).alias("mix_source"),
    ).withColumn("mix_bucket", F.pmod(F.shiftright("mix_order", 20), F.lit(BUCKETS)))
    cells = WorkTables(docs.sparkSession, "mixture").save(
        dealt.groupBy("mix_source", "mix_size", "mix_bucket").agg(F.count("*").alias("n")))
    totals = {r["mix_source"]: int(r["size"]) for r in cells.groupBy("mix_source").agg(F.sum(F.col("mix_size") * F.col("n")).alias("size")).collect()}
    real = lambda s: s[1:] if s else None
    targets = source_targets({real(s): n for s, n in totals.items()}, weights, share, copies)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("mix_size")
        name = rows["mix_source"].iloc[0]
        size, target = totals[name], targets[real(name)]
        whole = min(copies, int(target // size)) if size else 0
        picks = fit_lengths(rows["mix_size"].to_numpy(), rows["n"].to_numpy(), round(target) - whole * size if whole < copies else 0)
        return rows[["mix_source", "mix_size"]].assign(picks=picks, whole=whole, source_size=size, target=target)

    plan = cells.groupBy("mix_source", "mix_size").agg(F.sum("n").alias("n")).groupBy("mix_source").applyInPandas(
        fit, "mix_source string, mix_size long, picks long, whole long, source_size long, target double")
    before = F.sum("n").over(Window.partitionBy("mix_source", "mix_size").orderBy("mix_bucket")) - F.col("n")
    wanted = cells.join(plan, ["mix_source", "mix_size"]).withColumn("wanted", F.col("picks") - before).drop("n", "picks")
    place = F.row_number().over(Window.partitionBy("mix_source", "mix_size", "mix_bucket").orderBy("mix_order"))
    taken = F.col("mix_size") * (F.col("whole") + (F.col("place") <= F.col("wanted")).cast("long"))
    return (
        dealt.join(wanted, ["mix_source", "mix_size", "mix_bucket"]).withColumn("place", place)
        .select("row.*", "source_size", "target", taken.alias("taken"))
    )
