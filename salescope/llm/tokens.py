"""Token counts of byte-level BPE vocabularies, without encoding text by text.

Texts are split into pre-tokens on their bytes, equal pre-tokens are merged
once, and the merging runs on all of them at the same time: their symbols lie
in one ragged array, and each round joins, in every sequence, all occurrences
of its lowest-ranked pair. What is left when no pair has a rank is the count.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import with_text_columns

_KNOWN_LIMIT = 1 << 20
_NONE = np.int64(1 << 40)

COUNTS = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

LETTER, NUMBER, SPACE, OTHER, INSIDE = range(5)
# Characters with the White_Space property.
_SPACES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that the pre-tokenizer splits off after an apostrophe.
_ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, space or other, for every code point."""
    kinds = np.fromiter(({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[_SPACES] = SPACE
    return kinds


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that begins at each byte; INSIDE for bytes that continue one."""
    table = character_kinds()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead) or (data >= 0x80).any():
        kinds[data >= 0x80] = INSIDE
        room = np.concatenate((data, np.zeros(3, dtype=np.uint8))).astype(np.uint32)
        a, b, c, d = (room[lead + k] for k in range(4))
        two = (a & 0x1F) << 6 | b & 0x3F
        three = (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F
        four = (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F
        kinds[lead] = table[np.where(a < 0xE0, two, np.where(a < 0xF0, three, four))]
    return kinds


def pretoken_starts(piece: W.Piece) -> np.ndarray:
    """Where each pre-token of the piece's texts begins.

    A run of letters, of numbers or of other characters is a pre-token, with the
    space before it if there is one; further white space is a pre-token of its
    own; an apostrophe that begins one takes only its ending (``'s``, ``'ll``).
    """
    data, n = piece.data, len(piece.data)
    kinds = byte_kinds(data)
    chars = np.flatnonzero(kinds != INSIDE)
    kind = kinds[chars]
    edge = np.zeros(n + 1, dtype=bool)
    edge[piece.offsets] = True
    begins_text = edge[chars]
    ends_text = np.concatenate((begins_text[1:], [True]))
    begins = begins_text.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    follows = np.zeros(len(chars), dtype=bool)
    follows[:-1] = ~space[1:] & ~ends_text[:-1]
    last = space & follows
    plain = last & (data[chars] == 0x20)
    begins |= last
    after = np.flatnonzero(plain) + 1
    begins[after] = False
    marks = np.flatnonzero((data[chars] == 0x27) & begins)
    marks = marks[~ends_text[marks]]
    for ending in _ENDINGS:
        fits = marks[marks + len(ending) < len(chars)]
        for k, byte in enumerate(ending):
            fits = fits[(data[chars[fits + 1 + k]] == byte) & ~begins_text[fits + 1 + k]]
        begins[fits + 1] = False
        rest = fits + 1 + len(ending)
        begins[rest[rest < len(chars)]] = True
    return chars[begins]


class TokenCounter:
    """Counts tokens as a byte-level BPE vocabulary file (``.json``) gives them, special strings included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        self.special = "|".join(re.escape(t["content"]) for t in sorted(special, key=lambda t: -len(t["content"])))
        ids, printable = model["vocab"], [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(printable)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.byte_ids = np.array([ids[letters[b]] for b in range(256)], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], dtype=np.int64)
        joined = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), joined[order]
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_counts = np.zeros(0, dtype=np.int64)

    def merged_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of tokens of each sequence ``data[at[i]:at[i + 1]]``."""
        out = np.diff(at)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(len(out)), out)
        while len(symbols) > 1:
            key = symbols[:-1] << 20 | symbols[1:]
            where = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[where] == key) & (owner[:-1] == owner[1:]), self.ranks[where], _NONE)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(np.append(rank, _NONE), first)
            size = np.diff(np.append(first, len(symbols)))
            low = np.repeat(lowest, size)[:-1]
            join = (rank == low) & (rank < _NONE)
            hits = np.flatnonzero(join)
            if not len(hits):
                break
            run = np.concatenate(([0], np.cumsum(np.diff(hits) != 1)))
            begin = hits[np.searchsorted(run, np.arange(run[-1] + 1))]
            hits = hits[(hits - begin[run]) % 2 == 0]
            symbols[hits] = self.joined[where[hits]]
            np.subtract.at(out, owner[hits], 1)
            keep = np.repeat(lowest < _NONE, size)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return out

    def _plain(self, texts: pa.Array) -> np.ndarray:
        """Tokens of texts that hold no special string."""
        counts = []
        for piece in W.pieces(texts, size=4 * W.PIECE_BYTES):
            starts = pretoken_starts(piece)
            ends = np.append(starts[1:], len(piece.data))[: len(starts)]
            distinct, where, which = np.unique(W.run_hashes(piece.data, starts, ends), return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            n = np.empty(len(distinct), dtype=np.int64)
            n[~new] = self.known_counts[at[~new]]
            n[new] = self.merged_lengths(*W.take_ranges(piece.data, starts[where[new]], ends[where[new]]))
            if len(self.known) > _KNOWN_LIMIT:
                self.known, self.known_counts = distinct, n
            else:
                self.known, self.known_counts = np.insert(self.known, at[new], distinct[new]), np.insert(self.known_counts, at[new], n[new])
            total = np.concatenate(([0], np.cumsum(n[which])))
            counts.append(np.diff(total[np.searchsorted(starts, piece.offsets)]))
        return np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        held = pc.match_substring_regex(texts, self.special) if self.special else pa.array([False] * len(texts))
        if not pc.any(held).as_py():
            return self._plain(texts)
        parts = pc.split_pattern_regex(texts, self.special)
        sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        total = np.concatenate(([0], np.cumsum(self._plain(parts.flatten()))))
        at = np.concatenate(([0], np.cumsum(sizes)))
        return np.diff(total[at]) + np.maximum(sizes - 1, 0)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file in the format of the
    ``tokenizers`` library, readable on every executor. No begin or end tokens
    are added; a special string inside a text is one token. Null and empty
    texts have no bytes and no tokens. Columns of these names are replaced.
    """

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return [size, pa.array(_counter(vocabulary).count(texts), pa.int64())]

    return with_text_columns(docs, text, COUNTS, compute)
