"""Exact duplicates of whole texts, by polynomial fingerprints that are confirmed byte by byte.

A text is hashed in chunks, each on its own. The hashes of neighbours are joined by shifting the right one past the
length of the left one, so a huge text never has to be held as numbers at once, and any way of cutting it gives the same
fingerprint. Texts with equal fingerprints are then compared chunk by chunk: for each chunk every task keeps only the
smallest and largest version that streams by, so a text with millions of copies costs a task no more than one row. Should
two versions differ, the texts of that fingerprint are grouped by their whole content instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import bound_batches, id_order, read_table, small_side
from airsift.session import stage

CHUNK = 1 << 16
PRIME = (1 << 31) - 1
BASES = (1_414_213_562, 1_732_050_807)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str | None) -> bytes:
    """What equal texts share: UTF-8 with A to Z lower-cased; a null text is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


class Fingerprinter:
    """Fingerprints of byte strings: their length and, for each base, a polynomial of their bytes modulo a prime."""

    def __init__(self, chunk: int = CHUNK, prime: int = PRIME):
        self.chunk, self.prime = chunk, prime
        self.powers = np.array([list(accumulate(repeat(b, chunk - 1), lambda a, b: a * b % prime, initial=1)) for b in BASES], np.uint64)

    def of_chunk(self, data: bytes) -> tuple[int, ...]:
        cells = np.frombuffer(data, np.uint8).astype(np.uint64)
        return len(data), *((self.powers[:, : len(data)] @ cells) % np.uint64(self.prime)).tolist()

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The fingerprint of two strings put together, from theirs."""
        shifted = (a + pow(base, left[0], self.prime) * b for base, a, b in zip(BASES, left[1:], right[1:]))
        return left[0] + right[0], *(x % self.prime for x in shifted)

    def chunks(self, data: bytes) -> list[bytes]:
        """``data`` in chunks; an empty string is one chunk."""
        return [data[i : i + self.chunk] for i in range(0, max(len(data), 1), self.chunk)]

    def __call__(self, data: bytes) -> tuple[int, int]:
        """Length and hash of ``data``."""
        length, high, low = reduce(self.join, map(self.of_chunk, self.chunks(data)))
        return length, high << 31 | low


def fingerprints(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``print`` and the SHA-256 of the normalised text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(prime=prime)
        for batch in batches:
            data = [normalised(text) for text in batch.column("text").to_pylist()]
            sizes, prints = zip(*map(fingerprint, data)) if data else ((), ())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array([hashlib.sha256(d).hexdigest() for d in data], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "print", "text_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(compute, "doc_id long, n_bytes long, print long, text_sha256 string")


def text_chunks(docs: DataFrame, prime: int = PRIME, chunk: int = CHUNK) -> DataFrame:
    """The normalised texts in chunks, told by their fingerprint and place: n_bytes, print, at, data."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(prime=prime)
        for batch in batches:
            rows = []
            for data in map(normalised, batch.column("text").to_pylist()):
                name = fingerprint(data)
                rows += [(*name, at, data[at : at + chunk]) for at in range(0, len(data), chunk)]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["n_bytes", "print", "at", "data"])

    return docs.select("text").mapInArrow(cut, "n_bytes long, print long, at long, data binary")


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with keep_id, group_size and kept, from ``groups`` of more than one row by ``keys``."""
    found = rows.join(small_side(groups), keys, "left")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("last"))
    found = found.select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of more than one row by ``keys``: their largest doc_id ``last`` and number of ``copies``."""
    return rows.groupBy(*keys).agg(F.max("doc_id").alias("last"), F.count("*").alias("copies")).where("copies > 1")


def exact_copies(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A to Z; null texts are empty ones. Of equal texts the row
    with the largest doc_id is kept. Rows that share that id are all kept, and so are rows without an id if none of their
    equals has one. ``prime`` sets how finely fingerprints tell texts apart, never the result.
    """
    bound_batches(docs.sparkSession)
    keys = ["n_bytes", "print"]
    prints = stage(fingerprints(docs, prime), "text-fingerprints")
    groups = stage(repeated(prints, keys), "equal-fingerprints")

    ids = prints.join(small_side(groups), keys, "left_semi").select(id_order().alias("_id")).distinct()
    suspects = docs.select(id_order().alias("_id"), "text").join(small_side(stage(ids, "ids-to-compare")), "_id", "left_semi")
    versions = text_chunks(suspects, prime).groupBy(*keys, "at").agg(F.min("data").alias("low"), F.max("data").alias("high"))
    unlike = stage(versions.where("low != high").select(*keys).distinct(), "unlike-texts")
    if unlike.isEmpty():
        return with_groups(prints, groups, keys)

    # Fingerprints that different texts share: those texts are grouped by their content.
    alike = with_groups(prints.join(small_side(unlike), keys, "left_anti"), groups, keys)
    content = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    shared = prints.join(small_side(unlike), keys, "left_semi").select(id_order().alias("_id"), "text_sha256").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), id_order().alias("_id"), content.alias("content"))
    texts = texts.withColumn("text_sha256", F.sha2("content", 256)).join(small_side(stage(shared, "shared-fingerprints")), ["_id", "text_sha256"], "left_semi")
    texts = stage(texts.drop("_id"), "texts-to-group")
    return alike.unionAll(with_groups(texts, repeated(texts, ["content"]), ["content"]))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_copies` doesn't keep, with the columns of ``docs``."""
    dropped = exact_copies(docs).where("NOT kept").select(id_order().alias("_id"), F.col("text_sha256").alias("_text")).distinct()
    content = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    named = docs.select(F.struct(*docs.columns).alias("_row"), id_order().alias("_id"), F.sha2(content, 256).alias("_text"))
    return named.join(small_side(stage(dropped, "copies")), ["_id", "_text"], "left_anti").select("_row.*")


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
