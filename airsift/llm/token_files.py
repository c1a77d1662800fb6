"""Corpus as token-id files: each shard is a wavelet matrix that gives access, counts and occurrences.

A wavelet matrix stores a sequence of ids as one bit-plane per bit of the id, highest first. On each
plane the ids stand in the order left by the planes above: those with a zero bit first, then those with
a one bit, both in their former order. With counts of ones before every block of a plane, one token, the
number of times an id occurs and its k-th place are all found from the planes, without decoding.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import id_order, order_buckets, partitions, read_table
from airsift.llm.tokens import WordEncoder, tokenizer_json
from airsift.session import scratch_path

BLOCK = 512
MAGIC = b"WMX1"
SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = (
    "part int, shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"
)


class WaveletMatrix:
    """Read access to one encoded sequence of unsigned 32-bit ids."""

    def __init__(self, content: bytes):
        magic, self.n, self.depth = struct.unpack_from("<4sQI", content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        width, blocks = -(-self.n // 8), self.n // BLOCK + 1
        self.planes, self.ranks, at = [], [], 16
        for _ in range(self.depth):
            self.planes.append(np.frombuffer(content, np.uint8, width, at))
            self.ranks.append(np.frombuffer(content, "<u4", blocks, at + width))
            at += width + 4 * blocks
        self.zeros = [self.n - self._ones(level, self.n) for level in range(self.depth)]

    @staticmethod
    def encode(ids: np.ndarray) -> bytes:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        out = [struct.pack("<4sQI", MAGIC, len(ids), depth)]
        ids = ids.astype(np.uint16) if depth <= 16 else ids
        for level in range(depth - 1, -1, -1):
            ones = ids & ids.dtype.type(1 << level) != 0
            plane, blocks = np.packbits(ones, bitorder="little"), len(ids) // BLOCK
            ranks = np.zeros(blocks + 1, dtype="<u4")
            ranks[1:] = np.cumsum(np.bitwise_count(plane[: blocks * BLOCK // 8]).reshape(blocks, BLOCK // 8).sum(1, dtype=np.uint32))
            out += [plane.tobytes(), ranks.tobytes()]
            # Places are taken faster by number than by a mask that changes at random.
            ids = ids[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])]
        return b"".join(out)

    def decode(self) -> np.ndarray:
        """All ids in their order, undoing the planes from the lowest bit up."""
        ids = np.zeros(self.n, dtype=np.uint16 if self.depth <= 16 else np.uint32)
        for level in range(self.depth - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level] :] | ids.dtype.type(1 << (self.depth - 1 - level))
            ids = above
        return ids.astype("<u4")

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-i // 8)], bitorder="little")
        return int(self.ranks[level][block]) + int(bits[: i - block * BLOCK].sum())

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        found = 0
        for level in range(self.depth):
            bit, ones = self._bit(level, i), self._ones(level, i)
            found, i = found << 1 | bit, self.zeros[level] + ones if bit else i - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        lo, hi = 0, end
        if token >> self.depth:
            return 0, 0
        for level in range(self.depth):
            a, b = self._ones(level, lo), self._ones(level, hi)
            one = token >> (self.depth - 1 - level) & 1
            lo, hi = (self.zeros[level] + a, self.zeros[level] + b) if one else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end`` (by default in the whole shard)."""
        lo, hi = self._range(token, self.n if end is None else end)
        return hi - lo

    def locate(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``token``, from 0."""
        lo, hi = self._range(token, self.n)
        if not 0 <= k < hi - lo:
            raise IndexError(k)
        i = lo + k
        for level in range(self.depth - 1, -1, -1):
            one = token >> (self.depth - 1 - level) & 1
            i = self._select(level, one, i - self.zeros[level] if one else i)
        return i

    def _select(self, level: int, bit: int, k: int) -> int:
        """The place of the ``k``-th bit equal to ``bit`` on a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])


def write_token_files(docs: DataFrame, path: str, content: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id``, as wavelet-matrix shards to ``path``.

    A null text is empty and gives ``end_id`` alone. Rows with a null ``doc_id`` come first; rows with
    equal ids follow each other by their text. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", id_order().alias("_key"))
    buckets = partitions(spark)
    shared = spark.sparkContext.broadcast(content)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard, start = WordEncoder(shared.value), None, 0, 0
        ids: list[np.ndarray] = []
        docs: list[int | None] = []

        def closed() -> pa.RecordBatch:
            lengths = [len(x) for x in ids]
            row = (part, shard, start, sum(lengths), docs, lengths, WaveletMatrix.encode(np.concatenate(ids)))
            names = [x.split()[0] for x in SHARD_SCHEMA.split(", ")]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            if part is None and batch.num_rows:
                part = batch.column("_part")[0].as_py()
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist(), end_id)):
                ids.append(found)
                docs.append(doc_id)
                size += len(found)
                if size >= shard_tokens:
                    yield closed()
                    shard, start, size, ids, docs = shard + 1, start + size, 0, [], []
        if ids:
            yield closed()

    ordered = rows.withColumn("_part", order_buckets(rows, "_key", buckets)).repartitionById(buckets, F.col("_part"))
    ordered.sortWithinPartitions("_key", "text").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from written shards: doc_id, start, n_tokens and its ids' crc32.

    ``start`` counts the ids of all documents before it. Only one total per part of the order is
    gathered to place the parts after each other.
    """
    shards = spark.read.parquet(path)
    before, offsets = 0, []
    for row in sorted(shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()):
        offsets.append((row["part"], before))
        before += row["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["matrix"]).decode()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                base = row["start"] + row["offset"]
                columns = [row["doc_ids"], base + starts, row["doc_tokens"], crcs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(offsets, "part int, offset long")
    placed = shards.join(F.broadcast(table), "part")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and list each document from what is read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json())
    return read_token_files(spark, path)
