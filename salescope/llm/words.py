"""Words of many texts at once, as flat numpy arrays over an Arrow column's bytes.

A text column arrives in a Spark task as one UTF-8 buffer with offsets. All
word boundaries here are ASCII, so they can be found on the bytes of the whole
buffer without decoding it and without one Python call per text or word.
Work is done in pieces of a few megabytes of whole texts, which bounds memory
whatever the batch holds; only a single longer text makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_TEXTS = 1 << 13

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_U29, _U32 = np.uint64(29), np.uint64(32)

# Bytes that end a word: space and \t \n \v \f \r.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes that end an alphanumeric word: every ASCII byte but 0-9 and a-z (texts are lower-cased first).
NON_ALPHANUMERIC = np.zeros(256, dtype=bool)
NON_ALPHANUMERIC[:0x80] = True
NON_ALPHANUMERIC[0x30:0x3A] = False
NON_ALPHANUMERIC[0x61:0x7B] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, PIECE_BYTES + 1)
            self.up, self.down = (_geometric(base, n) for base in (_BASE, _INVERSE))
        return self.up, self.down


def _geometric(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> _U32)) * _MIX
    return h ^ (h >> _U29)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, equal for equal runs wherever they stand."""
    up, down = _powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Piece:
    """Some whole texts of a column: their bytes and where each text starts (one more entry than texts)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a piece: byte range of each, and each text's first word (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts become empty ones."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def pieces(column: pa.Array, lower: bool = False, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a string column into pieces of whole texts, about ``size`` bytes and at most ``PIECE_TEXTS`` texts each.

    A-Z are lower-cased on request.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, min(int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1, row + PIECE_TEXTS))
        body = data[offsets[row] : offsets[stop]]
        yield Piece(row, _LOWER[body] if lower else body, offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(piece: Piece, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators, never across two texts."""
    inside = ~separators[piece.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = piece.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, piece.offsets))


def word_hashes(piece: Piece, words: Words) -> np.ndarray:
    return run_hashes(piece.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from every word on, whatever texts they belong to."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Whether a window of ``length`` words that starts at each word ends in the same text."""
    last = np.repeat(words.first[1:], words.counts())
    return np.arange(len(words.starts)) + length <= last


def take_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``data[start:end]`` one after another, and where each begins (one more entry than ranges)."""
    lengths = ends - starts
    at = np.concatenate(([0], np.cumsum(lengths)))
    return data[np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])], at


def joined_words(piece: Piece, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space before each, and where each space stands (one more entry than words)."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    room = np.concatenate((np.full(1, 0x20, dtype=np.uint8), piece.data))
    body, at = take_ranges(room, words.starts, words.ends + 1)
    body[at[:-1]] = 0x20
    return body, at


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column that deals ``values`` out in order, ``counts`` to each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))
