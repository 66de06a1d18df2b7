"""Removal of passages that documents repeat from earlier ones.

Every window of consecutive words is hashed and dealt by the least hash among
the short word runs inside it. Neighbouring windows mostly share that run, so
they travel as one row, and equal windows always meet. That hash only deals the
rows out: windows are told apart by 64 bits of their own, so that even those
that share a frequent word run are not mixed up. Read in order of document ids,
the first time a window is seen is its original; the words under all later ones
go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import column, neutral, with_text_columns

WINDOW = 13
GRAM = 4
_LAST = np.iinfo(np.int64).max

_RUNS = StructType([
    StructField("key", IntegerType()), StructField("id", LongType()), StructField("place", LongType()), StructField("hashes", BinaryType())])
_REPEATS = StructType([StructField("id", LongType()), StructField("print", IntegerType()), StructField("span", LongType())])


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The window hashes of every text, cut into runs that share their least word run.

    ``place`` packs the text's print and the first word of the run.
    """
    gram = min(GRAM, window)
    for batch in batches:
        ids, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for piece in W.pieces(batch.column(2)):
            words = W.find_words(piece, W.WHITESPACE)
            at = np.flatnonzero(W.window_starts(words, window))
            if not len(at):
                continue
            hashes = W.word_hashes(piece, words)
            grams, n = W.window_hashes(hashes, gram), len(hashes) - window + 1
            least = grams[:n].copy()
            for k in range(1, window - gram + 1):
                np.minimum(least, grams[k : k + n], out=least)
            least = least[at]
            sent = W.window_hashes(hashes, window)[at]
            first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]))))
            text_of = np.searchsorted(words.first, at[first], side="right") - 1
            offsets = (np.append(first, len(at)) * 8).astype(np.int32)
            place = prints[piece.row + text_of].astype(np.int64) << 32 | (at[first] - words.first[text_of])
            yield pa.RecordBatch.from_arrays([
                pa.array(least[first].astype(np.uint32).view(np.int32)), pa.array(ids[piece.row + text_of]), pa.array(place),
                pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(sent)]),
            ], _RUNS.names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that a smaller id holds too, from runs in order of key and id.

    Of earlier batches only the windows of the last key are kept, once each.
    """
    seen, owners, last = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids, place = (batch.column(i).to_numpy() for i in range(3))
        packed = batch.column(3).cast(pa.large_binary())
        offsets = np.frombuffer(packed.buffers()[1], dtype=np.int64)[packed.offset : packed.offset + len(packed) + 1]
        windows = np.frombuffer(packed.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].view(np.uint64)
        sizes = np.diff(offsets) // 8
        run = np.repeat(np.arange(len(key)), sizes)
        order = np.argsort(windows, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], windows[order][1:] != windows[order][:-1])))
        distinct, owner = windows[order[first]], ids[run[order[first]]]
        if len(seen):
            at = np.minimum(np.searchsorted(seen, distinct), len(seen) - 1)
            owner = np.where(seen[at] == distinct, owners[at], owner)
        original = np.empty(len(order), dtype=np.int64)
        original[order] = np.repeat(owner, np.diff(np.append(first, len(order))))
        of_last = key[run[order[first]]] == key[-1]
        if last == key[-1] and len(seen):
            known, where = np.unique(np.concatenate((seen, distinct[of_last])), return_index=True)
            seen, owners = known, np.concatenate((owners, owner[of_last]))[where]
        else:
            seen, owners = distinct[of_last], owner[of_last]
        last = key[-1]
        repeated = np.flatnonzero(ids[run] > original)
        if not len(repeated):
            continue
        opens = np.concatenate(([True], (repeated[1:] != repeated[:-1] + 1) | (run[repeated[1:]] != run[repeated[:-1]])))
        closes = np.append(opens[1:], True)
        word = (place & 0xFFFFFFFF)[run] + np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]
        rows = run[repeated[opens]]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[rows]), pa.array((place[rows] >> 32).astype(np.int32)), pa.array(word[repeated[opens]] << 32 | word[repeated[closes]])], _REPEATS.names)


def _packed(texts: pa.Array) -> list[pa.Array]:
    """The texts compressed one by one, and their sizes in bytes."""
    codec = pa.Codec("zstd")
    packed = [codec.compress(t.as_buffer(), asbytes=True) if t.is_valid else None for t in texts]
    return [pa.array(packed, pa.binary()), pc.binary_length(texts).cast(pa.int64())]


def _unpacked(packed: pa.Array, sizes: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    texts = [codec.decompress(p.as_buffer(), n, asbytes=True) if n is not None else None for p, n in zip(packed, sizes.to_pylist())]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _cut(texts: pa.Array, spans: pa.Array, window: int) -> list[pa.Array]:
    """The texts without the words under the windows in ``spans``, with their numbers of words and of removed words.

    A span packs the first words of its first and last window.
    """
    out, n_words, n_removed = texts.to_pylist(), [], []
    at = np.concatenate(([0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy())))
    packed = spans.flatten().to_numpy()
    for piece in W.pieces(texts):
        words = W.find_words(piece, W.WHITESPACE)
        n_words.append(words.counts())
        removed = np.zeros(len(piece), dtype=np.int64)
        for i in range(len(piece)):
            held = packed[at[piece.row + i] : at[piece.row + i + 1]]
            if not len(held):
                continue
            begin, end = int(words.first[i]), int(words.first[i + 1])
            edges = np.zeros(end - begin + 1, dtype=np.int64)
            np.add.at(edges, held >> 32, 1)
            np.subtract.at(edges, (held & 0xFFFFFFFF) + window, 1)
            gone = np.cumsum(edges[:-1]) > 0
            removed[i] = gone.sum()
            turn = np.diff(gone.astype(np.int8), prepend=0, append=0)
            kept_from = np.concatenate(([piece.offsets[i]], words.ends[begin + np.flatnonzero(turn < 0) - 1]))
            kept_to = np.concatenate((words.starts[begin + np.flatnonzero(turn > 0)], [piece.offsets[i + 1]]))
            out[piece.row + i] = b"".join(piece.data[a:b].tobytes() for a, b in zip(kept_from.tolist(), kept_to.tolist())).decode()
        n_removed.append(removed)
    flat = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64), pa.int64())
    return [pa.array(out, pa.string()), flat(n_words), flat(n_removed)]


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that repeat a passage of an earlier document.

    A passage is ``window`` consecutive white-space separated words, and a
    document is earlier if its ``key``, an integer, is smaller. All passages
    are judged on the texts as they come. Adds ``n_words`` and ``n_removed``,
    which replace columns of these names. The layout around removed words stays
    and texts without repeats are unchanged; a text can become empty, its row
    stays. Null and shorter texts are left alone. Rows that share an id do not
    count as earlier than each other; rows without an id come after all others.
    """
    rows, names = neutral(docs)
    content, number = column(names[text]), column(names[key]).cast("long")
    rows = rows.withColumn("id", F.coalesce(number, F.lit(_LAST))).withColumn("print", F.shiftright(F.xxhash64(content), 32).cast("int"))
    runs = rows.select("id", "print", content.alias("text")).mapInArrow(lambda batches: _runs(batches, window), _RUNS)
    repeats = runs.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_repeats, _REPEATS)
    spans = repeats.groupBy("id", "print").agg(F.collect_list("span").alias("spans"))
    fields = StructType([StructField(names[text], StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    # Whole texts travel to their spans, so they are packed on the way.
    packed = with_text_columns(rows, names[text], StructType([StructField(names[text], BinaryType()), StructField("size", LongType())]), lambda texts, _: _packed(texts))
    cut = with_text_columns(
        packed.join(spans, ["id", "print"], "left"), names[text], fields,
        lambda packed, batch: _cut(_unpacked(packed, batch.column("size")), batch.column("spans"), window))
    kept = [column(n).alias(c) for c, n in names.items() if c.lower() not in {"n_words", "n_removed"}]
    return cut.select(*kept, "n_words", "n_removed")
