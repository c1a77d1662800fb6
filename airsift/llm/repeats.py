"""Removing repeated passages: every byte covered by a long string that also starts elsewhere in the corpus.

Equal strings must meet to be found, without sorting the whole corpus in one place. In every string of the length
looked for, one position is marked by content alone: the smallest hash of a short gram. Equal strings have equal
marks, so the texts around marks that occur twice are dealt out by mark, and each task builds a suffix array of what
it gets. Where one mark has too much distinct text around it, such as a common line, its strings are dealt out again by
more of the bytes that they share. The sort has two stages: only suffixes not greater than their successor are sorted directly; all others are
put in order by one scan over the buckets of first bytes. Common prefixes of neighbours then show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.common import BROADCAST_ROWS, bound_batches, partitions, read_table, small_side
from airsift.session import stage

LENGTH = 400
# Bytes of a hashed gram.
GRAM = 32
# A suffix array is built over about this many bytes at a time.
CHUNK = 1 << 20

_ODD = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of every ``gram`` bytes; ``gram`` is a power of 2. Each step joins two neighbours half as long."""
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, _ODD
    while size < gram:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % 2**64, size * 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_ODD)
    return hashes ^ (hashes >> np.uint64(32))


def marks(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mark of every string of ``length`` bytes, as runs of strings with one mark: hash, first and last start."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    # Hashes lose their low bits to the distance from the end, so that the rightmost of equal ones is the smallest.
    low = np.uint64((1 << len(text).bit_length()) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    window, step = length - gram + 1, 1
    while step * 2 <= window:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    if window > step:
        keys = np.minimum(keys[: step - window], keys[window - step :])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    last = np.append(first[1:], len(keys)) - 1
    places = len(hashes) - 1 - (keys[first] & low).astype(np.int64)
    return hashes[places].view(np.int64), first, last


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """``starts`` in the order of the strings of ``length`` bytes that begin there.

    ``length`` bytes must follow each start, and be more than 256, so that a falling run of bytes ends within them.
    """
    falls = np.append(data[:-1] > data[1:], False)
    needed = np.zeros(len(data), bool)
    ends = np.zeros(len(data), np.int64)
    reach = starts
    while len(reach):  # a falling suffix takes its place from its successor
        needed[reach] = True
        reach = reach[falls[reach]] + 1
    ends[starts] = starts + length
    for i in range(1, 257):
        tail = starts[starts + i < len(data)] + i
        tail = tail[needed[tail] & (ends[tail] == 0)]
        if not len(tail):
            break
        ends[tail] = tail - i + length
    direct = np.flatnonzero(needed & ~falls)
    text = data.tobytes()
    strings = [text[i:j] for i, j in zip(direct.tolist(), ends[direct].tolist())]
    direct = direct[sorted(range(len(direct)), key=strings.__getitem__)]
    del strings
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[edges[byte] : edges[byte + 1]]])
        induced[byte] = []
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & falls[before]]
        heads = data[before]
        by_head = np.argsort(heads, kind="stable")
        cuts = np.flatnonzero(np.diff(heads[by_head])) + 1
        for part in np.split(before[by_head], cuts):
            if len(part):
                induced[data[part[0]]].append(part)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = np.concatenate(order)
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each neighbouring pair in ``order``, whether their common prefix has at least ``length`` bytes."""
    words = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    alive = np.arange(len(order) - 1)
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[order[alive] + at] == words[order[alive + 1] + at]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[alive] = True
    return same


def repeated_starts(segments: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each segment, the places where a string begins that also begins elsewhere in any of the segments."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    firsts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    starts = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    order = suffix_order(data, starts, length)
    same = common_prefixes(data, order, length)
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [np.flatnonzero(repeated[a : a + n]) for a, n in zip(firsts, sizes)]


def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every run of consecutive ``places``."""
    cut = np.flatnonzero(np.diff(places) > 1)
    return places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]


def cut_spans(text: str | None, spans: list | None, length: int = LENGTH) -> tuple[bytes, int]:
    """What is left of ``text`` without the strings starting in ``spans`` (first, last), and the removed runs."""
    data, out, at, n = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else [])):
        if first > at or not n:
            out.append(data[at:first])
            n += 1
        at = max(at, last + length)
    return b"".join([*out, data[at:]]), n


def halves(segment: bytes, at: int, width: int, length: int = LENGTH) -> Iterator[tuple[int, int, int, bytes]]:
    """Part the strings of ``segment`` by whether they reach further to the left or to the right of their common bytes.

    All its strings of ``length`` bytes hold the ``width`` bytes from ``at`` on. Each half holds half of the missing bytes
    more. Yields per half its key, where it begins in ``segment``, where its common bytes begin in it, and the half.
    """
    more = (length - width + 1) // 2
    cut = at - more + 1
    last = len(segment) - length
    for side, low, high, begin in ((b"l", 0, min(last, cut - 1), at - more), (b"r", max(0, cut), last, at)):
        if low <= high:
            key = hashlib.blake2b(side + segment[begin : begin + width + more], digest_size=8).digest()
            yield int.from_bytes(key, "little", signed=True), low, begin - low, segment[low : high + length]


def bounded_groups(segments: DataFrame, length: int = LENGTH, most: int = CHUNK) -> tuple[DataFrame, list[DataFrame]]:
    """Distinct segments (mark, code, n, segment), with at most ``most`` bytes of them to a mark, or a single one.

    Marks with more are parted into halves with marks of their own, again and again; in the end a half is one string.
    Also returns, per time, which half (code) begins where (start) in which segment (parent).
    """
    rows = segments.select("mark", "code", "segment", F.lit(1).cast("long").alias("n"), F.lit(None).cast("long").alias("at"), (F.col("last") - F.col("first") + length).alias("size"))
    ready, links, width = [], [], GRAM
    while True:
        distinct = rows.groupBy("mark", "code").agg(F.sum("n").alias("n"), F.max("segment").alias("segment"), F.max("at").alias("at"))
        sizes = rows.groupBy("mark", "code").agg(F.max("size").alias("size")).groupBy("mark").agg(F.sum("size").alias("size"))
        crowded = stage(sizes.where(F.col("size") > most).select("mark"), "crowded-marks") if width < length else None
        if crowded is None or crowded.isEmpty():
            ready.append(distinct.drop("at"))
            break
        crowded = small_side(crowded)
        ready.append(distinct.join(crowded, "mark", "left_anti").drop("at"))

        def part(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            names = ["parent", "start", "mark", "code", "segment", "n", "at", "size"]
            types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for batch in batches:
                out = []
                for mark, parent, n, segment, at in zip(*(batch.column(c).to_pylist() for c in ("mark", "code", "n", "segment", "at"))):
                    if at is None:  # the mark is the rightmost of equal grams in the first string
                        hashes = gram_hashes(np.frombuffer(segment[:length], np.uint8)).view(np.int64)
                        at = int(np.flatnonzero(hashes == mark)[-1])
                    for key, start, begin, half in halves(segment, at, width, length):
                        # Salted, so that a half never has the code of a segment that it was parted from.
                        code = hashlib.blake2b(half, digest_size=16, salt=width.to_bytes(16, "little")).digest()
                        out.append((parent, start, key, code, half, n, begin, len(half)))
                columns = list(zip(*out)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        schema = "parent binary, start long, mark long, code binary, segment binary, n long, at long, size long"
        rows = stage(distinct.join(crowded, "mark", "left_semi").mapInArrow(part, schema), "segment-halves")
        links.append(rows.select("parent", "start", "code"))
        width += (length - width + 1) // 2
    return reduce(DataFrame.unionByName, ready), links


def repeated_spans(texts: DataFrame, length: int = LENGTH, most: int = CHUNK) -> DataFrame:
    """Where strings of ``length`` bytes begin that begin elsewhere too: (u, v, first, last) per run of starts.

    ``texts`` holds distinct texts with their keys u and v. No mark has more than ``most`` bytes sorted at a time.
    """

    def find_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(5)]
            for u, v, text in zip(*(batch.column(c).to_pylist() for c in ("u", "v", "text"))):
                found = marks(text.encode("utf-8", "surrogatepass"), length)
                for column, x in zip(out, (np.full(len(found[0]), u), np.full(len(found[0]), v), *found)):
                    column.append(x)
            columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
            yield pa.RecordBatch.from_arrays(columns, ["u", "v", "mark", "first", "last"])

    found = texts.mapInArrow(find_marks, "u long, v long, mark long, first long, last long")
    twice = found.withColumn("n", F.count("*").over(Window.partitionBy("mark"))).where("n > 1").drop("n")
    twice = stage(twice, "repeated-marks")
    wanted = twice.groupBy("u", "v").agg(F.collect_list(F.struct("mark", "first", "last")).alias("marks"))
    if twice.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["u", "v", "mark", "first", "last", "code", "segment"]
        for batch in batches:
            for u, v, text, found in zip(*(batch.column(c).to_pylist() for c in ("u", "v", "text", "marks"))):
                data, rows, seen = text.encode("utf-8", "surrogatepass"), [], set()
                for m in found:
                    segment = data[m["first"] : m["last"] + length]
                    code = hashlib.blake2b(segment, digest_size=16).digest()
                    rows.append((u, v, m["mark"], m["first"], m["last"], code, None if code in seen else segment))
                    seen.add(code)
                types = [pa.int64()] * 5 + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "u long, v long, mark long, first long, last long, code binary, segment binary"
    segments = stage(texts.join(wanted, ["u", "v"]).mapInArrow(cut_segments, schema), "repeated-segments")

    # Equal segments are sorted once; of these every start is repeated.
    distinct, links = bounded_groups(segments, length, most)

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last, alone = [], 0, None, False

        def repeats() -> pa.RecordBatch:
            out = []
            for (code, n, segment), places in zip(held, repeated_starts([s for _, _, s in held], length)):
                if n > 1:
                    out.append((code, 0, len(segment) - length))
                elif len(places):
                    out += [(code, a, b) for a, b in zip(*runs(places))]
            columns = list(zip(*out)) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["code", "low", "high"])

        for batch in batches:
            for mark, code, n, segment in zip(*(batch.column(c).to_pylist() for c in ("mark", "code", "n", "segment"))):
                if mark != last and alone:  # nothing equals what has a mark of its own
                    size -= len(held.pop()[2])
                if size >= CHUNK and mark != last:
                    yield repeats()
                    held, size = [], 0
                held.append((code, n, segment))
                size, last, alone = size + len(segment), mark, mark != last and n == 1
        if alone:
            held.pop()
        if held:
            yield repeats()

    dealt = distinct.repartition(partitions(texts.sparkSession), "mark").sortWithinPartitions("mark")
    found = dealt.mapInArrow(sort_suffixes, "code binary, low long, high long")
    for link in reversed(links):
        found = stage(found, "repeats-in-halves")
        whole = link.join(small_side(found), "code").select(F.col("parent").alias("code"), (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
        found = found.unionAll(whole)
    return segments.drop("segment", "mark").join(found, "code").select("u", "v", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))


def without_repeats(docs: DataFrame, length: int = LENGTH, most: int = CHUNK) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, ``kept`` (the bytes left), n_removed and n_spans.

    Strings are judged on the input texts as UTF-8; matches never cross documents. A null text is empty. A text that
    occurs in several rows goes altogether, if it is as long as ``length``. Texts are told apart by 128 bits of hash.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({"u": F.xxhash64("text"), "v": F.xxhash64(F.lit(7), "text"), "n_bytes": F.octet_length("text").cast("long")})
    long = texts.where(F.col("n_bytes") >= length)
    copies = stage(long.groupBy("u", "v").agg(F.count("*").alias("n"), F.min("doc_id").alias("rep")).where("n > 1").drop("n"), "text-copies")
    marked = texts.join(small_side(copies.withColumn("copy", F.lit(True))), ["u", "v"], "left")
    pool = marked.where((F.col("n_bytes") >= length) & (F.col("copy").isNull() | F.col("doc_id").eqNullSafe(F.col("rep"))))
    spans = stage(repeated_spans(pool.select("u", "v", "text"), length, most), "repeated-spans")
    spans = spans.groupBy("u", "v").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_spans(t, s, length) for t, s in zip(text, found)], columns=["kept", "n_spans"])

    single = marked.where("copy IS NULL")
    with_spans = single.join(spans, ["u", "v"], "left")
    cleaned = with_spans.withColumn("_cut", F.when(F.col("spans").isNotNull(), cut("text", "spans")))
    left = cleaned.select("doc_id", "n_bytes", F.coalesce("_cut.kept", F.col("text").cast("binary")).alias("kept"), F.coalesce("_cut.n_spans", F.lit(0)).alias("n_spans"))
    gone = marked.where("copy").select("doc_id", "n_bytes", F.lit(b"").alias("kept"), F.lit(1).cast("long").alias("n_spans"))
    return left.unionAll(gone).withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document when strings of 400 bytes that occur elsewhere go."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
