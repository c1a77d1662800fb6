"""Document fingerprints by winnowing: a small, position-keeping sample of a text's k-gram hashes.

Of every window of consecutive k-gram hashes the smallest is kept, the rightmost of equal ones. Two texts that
share a passage of at least ``window + k - 1`` characters therefore share a kept hash. No window is wider than
32 hashes, so a shared passage of 39 characters is found in texts of any length, and fingerprints grow with the
text. Short texts have narrower windows, in powers of two, to keep enough hashes. What a wider window keeps is part
of what a narrower one keeps, so fingerprints of unlike windows are compared at the wider one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import id_order, order_buckets, partitions, read_table

K = 8
# Texts too short for this many of the widest windows side by side have narrower ones.
KEPT = 32
WIDEST = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def gram_hashes(text: str, k: int = K) -> np.ndarray:
    """A 32-bit hash of every ``k``-gram; a shorter text, if not empty, counts as one gram."""
    codes = _codes(text).astype(np.uint64)
    k = min(k, len(codes))
    if not k:
        return np.zeros(0, dtype=np.uint64)
    n = len(codes) - k + 1
    hashes = codes[:n].copy()
    for i in range(1, k):
        hashes *= _ODD
        hashes += codes[i : i + n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _ODD
    return hashes >> np.uint64(32)


def winnow(keys: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest key of each ``window``, the rightmost of equal ones. ``window`` is a power of 2.

    A text with fewer grams than the window is one window.
    """
    n = len(keys)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # The hash above the distance to the end: of equal hashes the rightmost is the smallest.
    low = np.where(keys == _NONE, _NONE, keys << np.uint64(32) | np.arange(n - 1, -1, -1, dtype=np.uint64))
    if n <= window:
        low = low.min(keepdims=True)
    else:
        step = 1
        while step < window:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
    low = low[np.flatnonzero(np.diff(low, prepend=_NONE))]
    return n - 1 - (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Fingerprint:
    """The kept hashes of a text with their places, its number of grams and its window."""

    def __init__(self, n: int, window: int, places: np.ndarray, hashes: np.ndarray):
        self.n, self.window, self.places, self.hashes = n, window, places, hashes

    @classmethod
    def of(cls, text: str | None, k: int = K, kept: int = KEPT) -> Fingerprint:
        keys = gram_hashes(text or "", k)
        window = min(WIDEST, 1 << max(1, (len(keys) // kept).bit_length() - 1))
        places = winnow(keys, window)
        return cls(len(keys), window, places, keys[places])

    def at(self, window: int) -> np.ndarray:
        """The distinct hashes that a window at least as wide as this one's keeps."""
        if window == self.window:
            return np.unique(self.hashes)
        keys = np.full(self.n, _NONE)
        keys[self.places] = self.hashes
        return np.unique(keys[winnow(keys, window)])

    def likeness(self, other: Fingerprint) -> float:
        """Twice the shared hashes over those of both, from 0 to 1; two empty texts are alike."""
        window = max(self.window, other.window)
        a, b = self.at(window), other.at(window)
        if not len(a) or not len(b):
            return float(len(a) == len(b))
        return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))

    def __str__(self) -> str:
        """The number of grams and, in base 64, each kept hash with the distance from the place before."""
        steps = np.diff(self.places, prepend=0).astype("<u4")
        rows = np.stack([self.hashes.astype("<u4"), steps], axis=1)
        return f"{self.n}:{base64.b64encode(rows.tobytes()).decode()}"


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``, or all it has."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_next(docs: DataFrame) -> DataFrame:
    """Order ``docs`` by doc_id in partitions, each closed by a copy of the row that follows it.

    Columns doc_id and text; ``_after`` is null on rows of the partition's own, and true on the closing copies.
    After the last document comes the first. Rows with a null doc_id come first; equal ids go by their text.
    """
    buckets = partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), id_order().alias("_key"))
    rows = rows.withColumn("_part", order_buckets(rows, "_key", buckets).cast("int"))
    firsts = sorted(rows.groupBy("_part").agg(F.min("_key")).collect())
    closing = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    side = F.broadcast(docs.sparkSession.createDataFrame(closing, "_key long, _closes int, _after boolean"))
    own = F.struct(F.col("_part"), F.lit(False).alias("_copy"))
    copy = F.when(F.col("_closes").isNotNull(), F.struct(F.col("_closes").alias("_part"), F.lit(True).alias("_copy")))
    dealt = rows.join(side, "_key", "left").withColumn("_to", F.explode(F.array_compact(F.array(own, copy))))
    dealt = dealt.select("doc_id", "text", "_key", F.col("_to._part").alias("_part"), F.col("_to._copy").alias("_copy"))
    return dealt.repartitionById(buckets, F.col("_part")).sortWithinPartitions("_copy", "_key", "text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare with the edited and with the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null
    text is empty. Each task goes through its rows in order and holds one document at a time besides the next.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, closed = None, False
        for batch in batches:
            out = []
            for doc_id, text, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_copy"))):
                if closed:
                    break
                print_ = Fingerprint.of(text)
                if last:
                    before, before_text, before_print = last
                    other = edited(before_text, text)
                    changed = Fingerprint.of(other)
                    digest = hashlib.sha256(other.encode("utf-8", "surrogatepass")).hexdigest()
                    likes = before_print.likeness(changed), before_print.likeness(print_)
                    out.append((before, len(before_text), digest, str(before_print), str(changed), *likes))
                last, closed = (doc_id, text, print_), copy
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to its edited text and to the next document."""
    return compare_edits(read_table(spark, tables_dir, "documents"))
