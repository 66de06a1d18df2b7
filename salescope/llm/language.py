"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language, stored bit-sliced: each slot of a table holds one
bit for each of up to 64 languages, so looking an n-gram up once returns the set
of all its languages whose filter contains it. More languages take more tables. A text is scored by how many of its n-grams
each language contains, less those expected from false positives alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import column, with_text_columns

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
LANGUAGE_ROWS = 500
SLOT_BITS = 21
HASHES = 3
NGRAM_BYTES = (3, 5)
LEAST_SHARE = 2e-6
TABLE_LANGUAGES = 64
# A text has three n-grams for every byte, so it is worked through in smaller pieces.
PIECE_BYTES = 1 << 18

RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
_GRAMS = StructType([StructField("lang", StringType()), StructField("gram", LongType()), StructField("n", LongType())])

# Bytes that end a run of letters: every ASCII byte but a-z (texts are lower-cased first).
_NO_LETTER = np.zeros(256, dtype=bool)
_NO_LETTER[:0x80] = True
_NO_LETTER[0x61:0x7B] = False


def _ngrams(piece: W.Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every text's letter runs (each after one space) and the text of each."""
    words = W.find_words(piece, _NO_LETTER)
    body, at = W.joined_words(piece, words)
    offsets = at[words.first]
    room = np.concatenate((body, np.full(8, 0x20, dtype=np.uint8))).astype(np.uint64)
    text_of = np.repeat(np.arange(len(piece)), np.diff(offsets))
    grams, owners = [], []
    for n in range(NGRAM_BYTES[0], NGRAM_BYTES[1] + 1):
        value = np.full(len(body), n, dtype=np.uint64)
        for k in range(n):
            value = value << np.uint64(8) | room[k : k + len(body)]
        # An n-gram may end with the space that the next text begins with, but not go on into it.
        inside = np.arange(len(body)) + n <= offsets[text_of + 1] + 1
        grams.append(W.mix(value[inside]))
        owners.append(text_of[inside])
    return np.concatenate(grams), np.concatenate(owners)


@dataclass
class LanguageFilters:
    """Bit-sliced filters: slot i of a table has bit k set if the filter of the table's language k has bit i set.

    The tables hold ``TABLE_LANGUAGES`` languages each, in order; the last one holds the rest.
    """

    languages: list[str]
    tables: list[np.ndarray]
    false_rates: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters of the given n-gram hashes; the first language is the one for texts without known n-grams."""
        languages, tables, full = list(grams), [], []
        for first in range(0, len(languages), TABLE_LANGUAGES):
            held = languages[first : first + TABLE_LANGUAGES]
            width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(held) <= np.dtype(t).itemsize * 8)
            slots = np.zeros(1 << SLOT_BITS, dtype=width)
            for k, name in enumerate(held):
                own = np.zeros(len(slots), dtype=bool)
                for i in range(HASHES):
                    own[cls._slot(grams[name], i)] = True
                slots |= own.astype(width) << width(k)
                full.append(own.mean())
            tables.append(slots)
        return cls(languages, tables, np.array(full) ** HASHES)

    @staticmethod
    def _slot(hashes: np.ndarray, i: int) -> np.ndarray:
        return (hashes >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)

    def held(self, hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
        """How many n-grams of each text every language contains: a row for each language."""
        out = []
        for t, slots in enumerate(self.tables):
            masks = slots[self._slot(hashes, 0)]
            for i in range(1, HASHES):
                masks &= slots[self._slot(hashes, i)]
            for k in range(min(TABLE_LANGUAGES, len(self.languages) - t * TABLE_LANGUAGES)):
                out.append(np.bincount(owners, (masks >> masks.dtype.type(k)) & masks.dtype.type(1), texts))
        return np.stack(out)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text: the share of its n-grams that the language holds."""
        names, scores = [], []
        for piece in W.pieces(texts, lower=True, size=PIECE_BYTES):
            hashes, owners = _ngrams(piece)
            held, n = self.held(hashes, owners, len(piece)), np.bincount(owners, minlength=len(piece))
            rates = self.false_rates[:, None]
            share = np.clip((held - n * rates) / np.maximum(n, 1) / np.maximum(1 - rates, 1e-9), 0, 1)
            best = share.argmax(axis=0)
            score = share[best, np.arange(len(piece))]
            for i in range(len(piece)):
                names.append(self.languages[best[i]] if n[i] and self._has_letter(piece, i) else UNDETERMINED)
                scores.append(score[i] if names[-1] != UNDETERMINED else 0.0)
        return names, np.array(scores, dtype=np.float64)

    @staticmethod
    def _has_letter(piece: W.Piece, i: int) -> bool:
        body = piece.data[piece.offsets[i] : piece.offsets[i + 1]]
        return bool((~_NO_LETTER[body[:64]] & (body[:64] < 0x80)).any()) or any(c.isalpha() for c in body.tobytes().decode())


def _sample(known: DataFrame, size: int, least: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``, and about ``least`` of every language that would have fewer, or all it has."""
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    total, parts = sum(rows.values()), 1 << 30
    if total <= size:
        return known
    place = F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(parts))
    rare = {name: min(parts, parts * least // n) for name, n in rows.items() if n * size < least * total}
    bound = F.lit(parts * size // total)
    if rare:
        listed = F.map_from_arrays(F.lit(list(rare)), F.lit(list(rare.values())))
        bound = F.coalesce(F.try_element_at(listed, F.col("lang")), bound)
    return known.where(place < bound)


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS, language_rows: int = LANGUAGE_ROWS,
) -> LanguageFilters:
    """Filters learned from labelled documents.

    About ``sample_rows`` rows with a text and a language are read, chosen by a
    hash of ``key``, and more of rare languages, so that each has about
    ``language_rows`` or all of its rows. An n-gram belongs to a language if it makes up at least
    ``LEAST_SHARE`` of the n-grams seen in it. Rows without a language or text
    teach nothing; without any labelled row there are no languages to predict.
    """
    known = docs.select(column(key).alias("key"), column(text).alias("text"), column(lang).alias("lang")).where("text is not null and lang is not null")

    def count(batches):
        for batch in batches:
            names = batch.column(2).dictionary_encode()
            label = names.indices.to_numpy()
            for piece in W.pieces(batch.column(1), lower=True, size=PIECE_BYTES):
                hashes, owners = _ngrams(piece)
                own = label[piece.row + owners]
                for k in np.unique(own):
                    grams, n = np.unique(hashes[own == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names.dictionary[int(k)].as_py()] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], _GRAMS.names)

    counts = _sample(known, sample_rows, language_rows).mapInArrow(count, _GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    held = counts.join(totals, "lang").where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * LEAST_SHARE)).select("lang", "gram", "total").toArrow()
    frame = held.to_pandas()
    order = frame.groupby("lang")["total"].first().sort_index().sort_values(ascending=False, kind="stable").index
    return LanguageFilters.of({name: frame.loc[frame["lang"] == name, "gram"].to_numpy().view(np.uint64) for name in order})


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text; columns of these names are replaced.

    A text that is null, empty or without letters is ``und`` with score 0. A
    text with letters always gets a learned language, if only with score 0.
    Languages that tie go to the one with more training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        if not shared.value.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        names, scores = shared.value.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return with_text_columns(docs, text, RESULT, compute)
