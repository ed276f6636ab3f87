"""Token ids of a corpus in wavelet matrices: one compressed file per shard.

A shard keeps the ids of consecutive documents as one plane of bits for each
bit of an id, the highest first; behind each plane the tokens are reordered,
zeros before ones.  With running counts of ones, single tokens, numbers of
occurrences and places of the k-th occurrence are found without decoding the
shard.  Spark writes and reads the shards as binary values in Parquet, so any
store will do and a repeated task leaves no half-written shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensfold.llm.encoding import encoder, tokenizer_file
from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import fresh_dir
from lensfold.sources.tables import read_table

MAGIC = b"WVMX"
HEADER = struct.Struct("<4sBQQ")  # magic, planes, tokens, documents
# A shard ends with the document that brings it to so many tokens.
SHARD_TOKENS = 2_000_000
# Characters of text in a partition that is being encoded.
PARTITION_CHARS = 32_000_000
COUNTED_BYTES = 64  # bytes of a plane between two running counts
SHARD_SCHEMA = "first_doc long, tokens long, shard binary"


class WaveletMatrix:
    """Token ids that can be read, counted and looked up in place."""

    def __init__(self, planes: list[np.ndarray], counts: list[np.ndarray], size: int,
                 doc_ids: np.ndarray, ends: np.ndarray):
        self.planes, self.counts, self.size, self.doc_ids, self.ends = planes, counts, size, doc_ids, ends
        self.zeros = [size - self._ones(i, size) for i in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> WaveletMatrix:
        """From the ids of all documents and where each document ends among them."""
        planes, counts = [], []
        for k in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (ids >> k & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            sums = np.add.reduceat(np.bitwise_count(plane).astype(np.uint32), np.arange(0, len(plane), COUNTED_BYTES)) \
                if len(plane) else np.zeros(0, np.uint32)
            planes.append(plane)
            counts.append(np.r_[0, np.cumsum(sums)].astype(np.uint32))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, counts, len(ids), np.asarray(doc_ids, np.int64), np.asarray(ends, np.int64))

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(x.tobytes()) for x in (self.doc_ids, self.ends, *self.planes, *self.counts)]
        return b"".join([HEADER.pack(MAGIC, len(self.planes), self.size, len(self.doc_ids)),
                         struct.pack(f"<{len(parts)}Q", *map(len, parts)), *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, planes, size, _ = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        lengths = struct.unpack_from(f"<{2 + 2 * planes}Q", data, HEADER.size)
        at, parts = HEADER.size + 8 * len(lengths), []
        for n in lengths:
            parts.append(zstandard.ZstdDecompressor().decompress(data[at:at + n]))
            at += n
        return cls([np.frombuffer(x, np.uint8) for x in parts[2:2 + planes]],
                   [np.frombuffer(x, np.uint32) for x in parts[2 + planes:]], size,
                   np.frombuffer(parts[0], np.int64), np.frombuffer(parts[1], np.int64))

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        byte, block = at >> 3, (at >> 3) // COUNTED_BYTES
        plane = self.planes[level]
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[block * COUNTED_BYTES:byte]).sum())
        return ones + (int(plane[byte]) & (1 << (at & 7)) - 1).bit_count() if at & 7 else ones

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, upto: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``upto`` lie behind the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, upto
        for level in range(len(self.planes)):
            a, b = self._ones(level, low), self._ones(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, upto: int | None = None) -> int:
        """Occurrences of ``token`` before position ``upto``, or in the whole shard."""
        low, high = self._range(token, self.size if upto is None else upto)
        return high - low

    def find(self, token: int, number: int) -> int:
        """The position of occurrence ``number`` of ``token``, counted from 0; -1 if there are fewer."""
        low, high = self._range(token, self.size)
        if not 0 <= number < high - low:
            return -1
        at = low + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            wanted = at - self.zeros[level] if one else at
            left, right = 0, self.size - 1  # the last position with ``wanted`` such bits before it
            while left < right:
                middle = (left + right + 1) // 2
                ones = self._ones(level, middle)
                left, right = (middle, right) if (ones if one else middle - ones) <= wanted else (left, middle - 1)
            at = left
        return at

    def tokens(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode all texts, in ascending order of ``key``, into shards under ``path``.

    Each document is followed by ``end_id``; a null or empty text has that id
    only.  Shards hold whole documents.  Texts are spread over tasks by ranges
    of ``key``; an empty table writes no shard.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, found, size = [], [], 0

        def shard() -> pd.DataFrame:
            data = WaveletMatrix.build(np.concatenate(found), keys, np.cumsum([len(x) for x in found])).to_bytes()
            return pd.DataFrame({"first_doc": [keys[0]], "tokens": [size], "shard": [data]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                for k, ids in zip(part.key, encoder(tokenizer).ids(part.text.tolist()), strict=True):
                    keys.append(k)
                    found.append(np.append(ids, np.uint32(end_id)))
                    size += len(found[-1])
                    if size >= SHARD_TOKENS:
                        yield shard()
                        keys, found, size = [], [], 0
        if keys:
            yield shard()

    (rows.repartitionByRange(int(chars // PARTITION_CHARS) + 1, "key").sortWithinPartitions("key")
     .mapInPandas(encode, SHARD_SCHEMA).write.option("compression", "uncompressed").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, from the shards' own contents.

    ``start`` counts the ids of all documents before it in the corpus;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("first_doc", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, start in zip(batch.shard, batch.before, strict=True):
                matrix = WaveletMatrix.from_bytes(data)
                ids, begins = matrix.tokens(), np.r_[0, matrix.ends[:-1]]
                yield pd.DataFrame({
                    "doc_id": matrix.doc_ids, "start": start + begins, "n_tokens": matrix.ends - begins,
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins, matrix.ends, strict=True)]})

    return shards.join(broadcast_if_small(starts), "first_doc").select("shard", "before").mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into shards and describe what they hold."""
    path = fresh_dir(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_shards(spark, path)
