"""Exact near-duplicate join of texts by the Jaccard likeness of their word shingles, as a metric-space join.

One minus the Jaccard likeness is a distance, so the triangle inequality holds. The join goes from regions to
documents:

1. Equal sets are joined once. Sets that share a smallest hash meet a pivot there; those within the join distance
   of it form its region, with the pivot as centre and the farthest member as radius. All other sets are regions of
   their own.
2. Regions can only hold linked documents if these share one of their rarest shingles, which every task finds with
   the same fixed-size sketch of shingle counts. Such pairs of regions are measured between their pivots.
3. Pairs of regions that lie closer than the join distance and both radii, but whose pivots are not linked, are joined
   again member by member: only members near enough to the border can have a link across it.

Every pair of documents that is left out is proven to be too far apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airsift.llm.common import bound_batches, free_worker_cache, read_table, small_side
from airsift.llm.components import components
from airsift.session import stage

WORDS = 5
MIN_PERCENT = 75
# Pivots that each set meets.
MEETINGS = 4
# The sketch has this many slices of this many counts, whatever the size of the corpus.
SLICES, SLICE = 32, 1 << 16
# Bytes of a text that are hashed at once.
SPAN = 1 << 18
# Bytes of short texts that are hashed together; more would not stay in a core's cache.
TOGETHER = 1 << 15
# Texts whose shingles are worked on at once.
GROUP = 32

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
_SHIFT = np.uint64(29)


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    Words are hashed all at once: each byte has a random number, times a power of an odd base by its place, and running
    sums give each word's part, shifted back to its start. A word longer than a span of ``SPAN`` bytes is hashed alone.
    """

    def __init__(self, words: int = WORDS):
        free_worker_cache()
        rng = np.random.default_rng(7)
        self.words = words
        self.letters = rng.integers(0, 1 << 64, 256, dtype=np.uint64)
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        base = int(_MIX[1])
        self.shift, self.back = (np.cumprod(np.array([1] + [b % 2**64] * (SPAN - 1), np.uint64)) for b in (base, pow(base, -1, 2**64)))

    def word_hashes(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """One hash per word, in order, and where each word starts."""
        import xxhash

        cells = np.frombuffer(data, np.uint8)
        space = np.ones(len(cells) + 2, bool)
        np.take(self.space, cells, out=space[1:-1])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        out, i = np.zeros(len(starts), np.uint64), 0
        while i < len(starts):
            first = starts[i]
            j = int(np.searchsorted(ends, first + SPAN, "right"))
            if j == i:
                out[i] = xxhash.xxh64_intdigest(data[first : ends[i]])
                i += 1
                continue
            part = self.letters[cells[first : ends[j - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * self.shift[: len(part)], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * self.back[starts[i:j] - first]
            i = j
        return out, starts

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of lower-cased words; a text with fewer words is one shingle, one without words has none."""
        return self.each([text])[0]

    def each(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The shingles of each text. Short texts are hashed together, as each step on its own costs more than its words."""
        out, part, size = [], [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass").lower()
            if part and size + len(data) > TOGETHER:
                out += self._shingles(part)
                part, size = [], 0
            part.append(data)
            size += len(data) + 1
        return out + self._shingles(part) if part else out

    def groups(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """The shingles of ``texts`` in order, a few texts at a time."""
        for i in range(0, len(texts), GROUP):
            yield self.each(texts[i : i + GROUP].to_pylist())

    def _shingles(self, parts: list[bytes]) -> list[np.ndarray]:
        hashes, starts = self.word_hashes(b" ".join(parts))
        # The first word of each text, and the end of the last.
        edges = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in parts)]))
        n, k = len(hashes), self.words
        whole = self._runs(hashes, k) if n >= k else hashes[:0]
        new = np.ones(len(whole), bool)
        spans = [(a, b - k + 1) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        for a, b in spans:
            if b > a:
                whole[a:b].sort()
        np.not_equal(whole[1:], whole[:-1], out=new[1:])
        out = []
        for a, b in spans:
            if b > a:
                new[a] = True
                out.append(whole[a:b][new[a:b]])
            else:
                words = hashes[a : b + k - 1]
                out.append(self._runs(words, len(words)) if len(words) else words)
        return out

    @staticmethod
    def _runs(hashes: np.ndarray, k: int) -> np.ndarray:
        """One hash for every ``k`` words in a row."""
        n = len(hashes) - k + 1
        out = np.full(n, k, dtype=np.uint64)
        for i in range(k):
            out ^= out >> _SHIFT
            out *= _MIX[i % len(_MIX)]
            out += hashes[i : i + n]
        return _mixed(out, 0)


def _mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    out = (hashes ^ (hashes >> np.uint64(32))) * _MIX[seed]
    return out ^ (out >> _SHIFT)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLICES * SLICE)).astype(np.int64)


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n, ``same`` (equal for equal sets) and ``meets``; and each task's counts by slice."""
    names = ["doc_id", "n", "same", "meets", "slice", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32())]

    def batch_of(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts = Shingler(words), np.zeros(SLICES * SLICE, dtype=np.int32)
        for batch in batches:
            sizes, same, meets = [], [], []
            for sets in shingler.groups(batch.column("text")):
                sizes += (lengths := [len(x) for x in sets])
                filled = np.flatnonzero(lengths)
                sums, lows = np.full(len(sets), None), np.full(len(sets), None)
                if len(filled):
                    found = np.concatenate(sets)
                    starts = np.cumsum([0, *lengths[:-1]])[filled]
                    # Slots repeat within a text at most by chance; counts only set an order, so that does no harm.
                    np.add.at(counts, _slot(found), np.int32(1))
                    mixed = [_mixed(found, i + 1) for i in range(MEETINGS)]
                    sums[filled] = np.add.reduceat(mixed[0], starts).view(np.int64)
                    least = np.stack([np.minimum.reduceat(x, starts) for x in mixed], 1).view(np.int64)
                    for i, low in zip(filled, least):
                        lows[i] = low
                same += sums.tolist()
                meets += lows.tolist()
            empty = [None] * len(sizes)
            yield batch_of([batch.column("doc_id"), sizes, same, meets, empty, empty])
        for i, part in enumerate(counts.reshape(SLICES, SLICE)):
            if part.any():
                yield batch_of([[None], [None], [None], [None], [i], [part]])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(compute, "doc_id long, n long, same long, meets array<long>, slice int, counts array<int>")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """The tasks' counts added up: 2 million numbers, however many shingles there are."""
    parts = sets.where("slice IS NOT NULL").select("slice", array_to_vector("counts").alias("v"))
    counts = np.zeros((SLICES, SLICE), dtype=np.float32)
    for row in parts.groupBy("slice").agg(vector_to_array(Summarizer.sum(F.col("v")), "float32").alias("v")).toLocalIterator():
        counts[row["slice"]] = row["v"]
    return counts.reshape(-1)


def distances(docs: DataFrame, pairs: DataFrame, words: int = WORDS) -> DataFrame:
    """Staged ``pairs`` (a, b) of doc_ids with the sizes of their sets' ``common`` part and ``union``."""
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "measured-ids")
    texts = docs.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi")

    names = pairs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last, kept = Shingler(words), None, None
        for batch in batches:
            common, union = [], []
            others = iter(batch.column("_b"))
            for sets in shingler.groups(batch.column("_a")):
                for found, b in zip(sets, others):
                    if (text := b.as_py()) != last:
                        last, kept = text, shingler(text)
                    common.append(len(np.intersect1d(found, kept, assume_unique=True)))
                    union.append(len(found) + len(kept) - common[-1])
            columns = [*(batch.column(c) for c in names), pa.array(common, pa.int64()), pa.array(union, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "common", "union"])

    left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_a")), "a")
    both = left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_b")), "b")
    schema = T.StructType([*pairs.schema.fields, T.StructField("common", T.LongType()), T.StructField("union", T.LongType())])
    return both.select(*names, "_a", "_b").mapInArrow(measure, schema)


def rare_shingles(docs: DataFrame, roles: DataFrame, counts: np.ndarray, min_percent: int, words: int = WORDS) -> DataFrame:
    """Rows (shingle, member, joined): of each set, as many of its rarest shingles as a linked set cannot all lack.

    ``roles`` gives the component that a doc_id is known to belong to, by default itself, and which are mere copies.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            keys = []
            for sets in shingler.groups(batch.column("text")):
                for found in sets:
                    # A linked set shares at least this many; of the others and one more, it shares one.
                    least = -(-len(found) * min_percent // 100)
                    # Sets are in ascending order, so a stable sort leaves equally rare shingles in the same order in all.
                    rarest = np.argsort(shared.value[_slot(found)], kind="stable")[: len(found) - least + 1]
                    keys.append(found[rarest].view(np.int64))
            sizes = [len(x) for x in keys]
            owners, groups = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc_id", "joined"))
            columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (keys, [owners], [groups])]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "member", "joined"])

    placed = docs.select("doc_id", "text").join(small_side(roles), "doc_id", "left")
    kept = placed.where("text IS NOT NULL AND doc_id IS NOT NULL AND NOT coalesce(copy, false)")
    placed = kept.select("doc_id", F.coalesce("joined", "doc_id").alias("joined"), "text")
    return placed.mapInArrow(compute, "shingle long, member long, joined long")


def linked_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked when ``100 * common >= min_percent * union`` holds for their sets of shingles. Texts
    without words are linked with nothing. Rows that share a doc_id are one document with several texts. Rows with a
    null doc_id are not linked and have a null component_id. Two different sets are taken for equal with a chance of
    one in 2^64.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    near = 1 - min_percent / 100
    computed = stage(shingle_sets(docs, words), "shingle-sets")
    counts = shingle_counts(computed)
    sets = computed.where("slice IS NULL").drop("slice", "counts")
    known = sets.where("same IS NOT NULL AND doc_id IS NOT NULL")
    nodes = stage(known.groupBy("same").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("meets").alias("meets")), "distinct-sets")

    def linked(measured: DataFrame) -> DataFrame:
        return measured.where(100 * F.col("common") >= min_percent * F.col("union"))

    # Regions around pivots. Sets of too unlike sizes can't be linked, so they need no measuring.
    met = nodes.select("rep", "n", F.posexplode("meets").alias("i", "low"))
    pivots = met.groupBy("i", "low").agg(F.min_by(F.struct("rep", "n"), "rep").alias("p"), F.count("*").alias("m")).where("m > 1")
    likes = 100 * F.least("n", "p.n") >= min_percent * F.greatest("n", "p.n")
    meetings = met.join(pivots, ["i", "low"]).where((F.col("rep") != F.col("p.rep")) & likes)
    meetings = stage(meetings.select(F.col("rep").alias("a"), F.col("p.rep").alias("b")).distinct(), "pivot-meetings")
    first = stage(linked(distances(docs, meetings, words)), "pivot-links")
    away = 1 - F.col("common") / F.col("union")
    centres = first.join(first.select(F.col("a").alias("b")).distinct(), "b", "left_anti")
    members = stage(centres.groupBy("a").agg(F.min(F.struct(away, "b")).alias("m")).select(F.col("a").alias("doc_id"), F.col("m.b").alias("region"), F.col("m.col1").alias("away")), "region-members")
    joined = components(first.select("a", "b")).toDF("doc_id", "joined")
    reps = nodes.select(F.col("rep").alias("doc_id")).distinct()
    copies = known.select("doc_id").distinct().join(reps, "doc_id", "left_anti")
    roles = joined.withColumn("copy", F.lit(False)).unionAll(copies.select("doc_id", "doc_id", F.lit(True)))

    # Pairs of regions, not connected yet, that share a rare shingle and are near enough by the sizes of their pivots.
    rare = rare_shingles(docs, stage(roles, "region-roles"), counts, min_percent, words)
    group = Window.partitionBy("shingle")
    shared = rare.withColumns({"lo": F.min("joined").over(group), "hi": F.max("joined").over(group)}).where("lo < hi")
    shared = shared.select("shingle", "member", "joined").distinct().join(members.withColumnRenamed("doc_id", "member"), "member", "left")
    shared = shared.withColumns({"region": F.coalesce("region", "member"), "away": F.coalesce("away", F.lit(0.0))})
    radius = members.groupBy("region").agg(F.max("away").alias("radius"))
    sizes = nodes.groupBy(F.col("rep").alias("region")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    regions = sizes.join(radius, "region", "left").withColumn("radius", F.coalesce("radius", F.lit(0.0)))
    shared = stage(shared.join(regions, "region"), "shared-shingles")
    by_region = shared.drop("member", "away").distinct()
    p, q = by_region.alias("p"), by_region.alias("q")
    reach = F.lit(near + 1e-9) + F.col("p.radius") + F.col("q.radius")
    fits = (F.col("p.most") >= (1 - reach) * F.col("q.least")) & (F.col("q.most") >= (1 - reach) * F.col("p.least"))
    pairs = p.join(q, (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.region") < F.col("q.region")) & (F.col("p.joined") != F.col("q.joined")) & fits)
    pairs = pairs.select(F.col("q.region").alias("a"), F.col("p.region").alias("b"), (F.col("p.radius") + F.col("q.radius")).alias("radii")).distinct()
    second = stage(distances(docs, stage(pairs, "region-pairs"), words), "region-distances")

    twice = known.join(nodes.select("same", "rep"), "same").groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b")
    groups = components(first.select("a", "b").unionAll(linked(second).select("a", "b")).unionAll(twice.select("a", "b")))

    # Regions that touch, but are not yet connected: members that share a rare shingle and lie near enough to the border
    # by the triangle inequality. Pivots were measured before.
    group_of = groups.select(F.col("id").alias("a"), F.col("component_id").alias("_a"))
    apart = second.join(group_of, "a", "left").join(group_of.toDF("b", "_b"), "b", "left").where("NOT coalesce(_a, a) <=> coalesce(_b, b)")
    touching = apart.where((F.col("radii") > 0) & (away <= near + 1e-9 + F.col("radii"))).select("a", "b", away.alias("gap"))
    touching = stage(touching, "touching-regions")
    x, y = (shared.join(touching.select(F.col(side).alias("region")).distinct(), "region", "left_semi").alias(name) for name, side in (("x", "a"), ("y", "b")))
    apart = (F.col("x.region") > F.col("y.region")) & (F.col("x.joined") != F.col("y.joined")) & (F.col("x.away") + F.col("y.away") > 0)
    meet = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart)
    meet = meet.select(F.col("x.region").alias("a"), F.col("y.region").alias("b"), F.col("x.member").alias("x"), F.col("y.member").alias("y"), (F.col("x.away") + F.col("y.away")).alias("inside"))
    borders = meet.distinct().join(touching, ["a", "b"]).where(F.col("inside") + near + 1e-9 >= F.col("gap"))
    borders = stage(borders.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "border-pairs")
    third = stage(linked(distances(docs, borders, words)), "border-links")
    if not third.isEmpty():
        groups = components(groups.toDF("a", "b").unionAll(third.select("a", "b")))
    found = nodes.select("same", "rep").join(groups, F.col("rep") == F.col("id"), "left").select("same", F.coalesce("component_id", "rep").alias("_group"))
    placed = sets.select("doc_id", F.col("n").alias("n_shingles"), "same").join(found, "same", "left")
    return placed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` without near duplicates: of each linked group the row with the smallest doc_id stays.

    Of rows that share a doc_id, that of the smallest text stays. Rows with a null doc_id all stay.
    """
    found = linked_documents(docs, min_percent)
    dropped = stage(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)
    repeated = stage(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    again = kept.join(small_side(repeated), "doc_id", "left_semi").withColumn("_row", first).where("_row = 1")
    return kept.join(small_side(repeated), "doc_id", "left_anti").select(docs.columns).unionAll(again.select(docs.columns))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, likeness of 75 % or more."""
    return linked_documents(read_table(spark, tables_dir, "documents"))
