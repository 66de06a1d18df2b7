"""Token sequences in binary files: framed records with checksums, and an index of their offsets.

A record is the length of its payload (8 bytes), the masked checksum of these
8 bytes (4), the payload, its masked checksum (4) and a line feed. The payload
is one byte that tells whether the document has an id and how wide a token id
is, the document's id (8 bytes, signed) and the token ids. All numbers are
little-endian. Records can be read one after another without an index, and
with it in any order.

Spark's own text writer puts the records into files, so that only whole output of
finished tasks appears, on any storage that Spark writes to.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from salescope.llm import words as W
from salescope.llm.frames import column
from salescope.llm.tokens import pretoken_starts

FILE_TEXT_BYTES = 16 << 20
TASKS_PER_CORE = 4
DATA, INDEX = "data", "index"

_HEAD, _KEY = struct.Struct("<QI"), struct.Struct("<Bq")
_HAS_KEY = 0x80
_PREFIX, _SUFFIX = _HEAD.size, 5
_KNOWN_WORDS, _WORDS_AT_ONCE = 1 << 20, 1 << 11

_RECORD = StructType([StructField("record", StringType())])
_FOUND = [StructField("key", LongType()), StructField("file", StringType()), StructField("offset", LongType()), StructField("length", LongType()),
          StructField("n_ids", LongType()), StructField("before", LongType())]


def masked_checksum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated by 15 bits and shifted by a constant, so that data which holds checksums has a sound one too."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One record: ``ids`` (unsigned 16- or 32-bit integers) under ``key``."""
    payload = _KEY.pack(ids.itemsize | (0 if key is None else _HAS_KEY), key or 0) + ids.tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload)), b"\n"))


def unframe(data: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Key and ids of the record at ``offset`` and where the next one begins; a damaged record is an error."""
    size, check = _HEAD.unpack_from(data, offset)
    body = offset + _PREFIX
    if masked_checksum(data[offset : offset + 8]) != check or masked_checksum(data[body : body + size]) != struct.unpack_from("<I", data, body + size)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    kind, key = _KEY.unpack_from(data, body)
    ids = np.frombuffer(data[body + _KEY.size : body + size], dtype=f"<u{kind & 0x7F}")
    return key if kind & _HAS_KEY else None, ids, body + size + _SUFFIX


class Encoder:
    """Token ids as the ``tokenizers`` library gives them for a byte-level BPE vocabulary file.

    The library encodes every distinct pre-token once; texts are put together from these.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.path = path
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.width = np.dtype("<u2" if max(*spec["model"]["vocab"].values(), *[t["id"] for t in spec["added_tokens"]]) < 1 << 16 else "<u4")
        # Without added tokens and pattern, the library takes each string as one pre-token.
        self.words = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "pre_tokenizer": spec["pre_tokenizer"] | {"use_regex": False}}))
        self._forget()

    @cached_property
    def whole(self):
        """The library's own tokenizer, for texts that hold special strings."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        self.ids, self.at = np.zeros(0, dtype=self.width), np.zeros(1, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        new = []
        for i in range(0, len(texts), _WORDS_AT_ONCE):  # the library's results take about a kilobyte a word
            new += [np.array(e.ids, dtype=self.width) for e in self.words.encode_batch_fast(texts[i : i + _WORDS_AT_ONCE], add_special_tokens=False)]
        sizes = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        place = len(self.at) - 1 + np.arange(len(new))
        self.ids = np.concatenate([self.ids, *new])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])
        where = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, where, hashes), np.insert(self.place, where, place)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order; null texts have none."""
        held = np.zeros(len(texts), dtype=bool)
        for content in self.special:
            held |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
        for piece in W.pieces(texts):
            starts = pretoken_starts(piece)
            ends = np.append(starts[1:], len(piece.data))[: len(starts)]
            hashes, where, which = np.unique(W.run_hashes(piece.data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > _KNOWN_WORDS:
                self._forget()
            unknown = ~np.isin(hashes, self.known, assume_unique=True)
            if unknown.any():
                new = where[unknown]
                self._learn(hashes[unknown], [piece.data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            place = self.place[np.searchsorted(self.known, hashes)][which]
            ids, at = W.take_ranges(self.ids, self.at[place], self.at[place + 1])
            bounds = at[np.searchsorted(starts, piece.offsets)].tolist()
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                # Special strings are found before the text is split, which only the library does.
                yield np.array(self.whole.encode(texts[piece.row + i].as_py(), add_special_tokens=False).ids, dtype=self.width) if held[piece.row + i] else ids[a:b]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _framed(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    end = np.array([end_id], dtype=encoder.width)
    for batch in batches:
        records, held = [], 0
        for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            records.append(frame(key, np.concatenate((ids, end)))[:-1])
            held += len(records[-1])
            if held > 4 << 20:
                yield _raw_strings(records)
                records, held = [], 0
        yield _raw_strings(records)


def _raw_strings(records: list[bytes]) -> pa.RecordBatch:
    """Bytes in a string column, as they are; the text writer copies them and ends each with the line feed."""
    packed = pa.array(records, pa.binary())
    return pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(len(packed), packed.buffers()[1], packed.buffers()[2])], _RECORD.names)


def write_sequences(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text", file_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encode every whole text, end it with ``end_id`` and write all of them to files in a new folder ``path``.

    Files and their records stand in ascending order of ``key``, an integer (null
    first; rows that share one, by a hash of their text; repeated rows are repeated
    records). A null text is an empty one, which leaves ``end_id`` alone. An empty
    table gives files without records. A file holds about ``file_bytes`` of text;
    readers take a file at a time, in a few times its size of memory. Other columns are not written.
    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable on every executor. ``path/index`` is a Parquet table with
    the ``file``, ``offset`` and ``length`` of each record.
    """
    spark = docs.sparkSession
    rows = docs.select(column(key).cast("long").alias("key"), column(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, -(-size // file_bytes))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    dealt = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    dealt.mapInArrow(lambda batches: _framed(batches, vocabulary, end_id), _RECORD).write.option("lineSep", "\n").text(f"{path}/{DATA}")
    found = _scan(spark, path, with_ids=False)
    totals = found.groupBy("file").agg(F.sum("n_ids").alias("total"))
    starts = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("first"))
    index = found.join(F.broadcast(starts), "file").select("key", "file", "offset", "length", "n_ids", (F.col("first") + F.col("before")).alias("start"))
    index.write.parquet(f"{path}/{INDEX}")


def _records(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    schema = [*_FOUND, StructField("ids", BinaryType())][: len(_FOUND) + with_ids]
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, offset, before, rows, held = memoryview(content.as_buffer()), 0, 0, [], 0
            while offset < len(data):
                key, ids, after = unframe(data, offset)
                rows.append((key, name, offset, after - offset, len(ids), before, ids.astype("<u4").tobytes() if with_ids else None))
                offset, before, held = after, before + len(ids), held + 4 * len(ids) * with_ids
                if held > 4 << 20 or offset >= len(data) or len(rows) >= 1 << 16:
                    yield pa.RecordBatch.from_pylist([dict(zip([f.name for f in schema], r)) for r in rows], _arrow(with_ids))
                    rows, held = [], 0


def _arrow(with_ids: bool) -> pa.Schema:
    fields = [("key", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("n_ids", pa.int64()), ("before", pa.int64()), ("ids", pa.binary())]
    return pa.schema(fields[: len(_FOUND) + with_ids])


def _contents(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/{DATA}")
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _scan(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    schema = StructType([*_FOUND, StructField("ids", BinaryType())][: len(_FOUND) + with_ids])
    return _contents(spark, path).mapInArrow(lambda batches: _records(batches, with_ids), schema)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``file``, ``offset``, ``length``, ``n_ids`` and ``start`` (ids in all records before it) of every record."""
    return spark.read.parquet(f"{path}/{INDEX}")


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` and ``ids`` of every record, read from the files and held against their checksums.

    ``ids`` are bytes that hold little-endian unsigned 32-bit integers.
    """
    firsts = read_index(spark, path).groupBy("file").agg(F.min("start").alias("first"))
    return _scan(spark, path, with_ids=True).join(F.broadcast(firsts), "file").select("key", (F.col("first") + F.col("before")).alias("start"), "ids")


def read_record(stream: BinaryIO, offset: int, length: int) -> tuple[int | None, np.ndarray]:
    """Key and ids of the one record at ``offset`` of an open file, as a training job reads a share of the shuffled index."""
    stream.seek(offset)
    key, ids, _ = unframe(memoryview(stream.read(length)), 0)
    return key, ids
