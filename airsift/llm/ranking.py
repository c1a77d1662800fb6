"""Ranked lexical search: for each query the documents with the highest term weights, exactly.

Documents become sparse vectors over the terms that queries ask for, in shards of a fixed size. Within a shard each
term's posting list is clustered into blocks of similar documents, and each block keeps the largest value that any of
its documents has in each coordinate. A query goes through the lists of its terms, rarest first. A block's summary
bounds the score of every document in it that no earlier list held, so a block is skipped only if that bound is below
the lowest score that is still among the best.

All scores are whole numbers far below 2^53, so the doubles that hold them are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.common import bound_batches, read_table
from airsift.session import stage

BEST = 50
SHARD = 1024
BLOCK = 32
# Queries searched in one pass over the documents.
QUERIES_AT_A_TIME = 1000
NO_ID = -(2**63)

# Bytes of terms: ASCII letters, lower-cased, and digits, and all bytes of other characters. The rest parts terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of any other non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def document_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Rows (doc_id, n, terms, counts): a document's number of terms, and those of ``terms`` in it by position."""
    places = {term: i for i, term in enumerate(terms)}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                known = Counter(map(places.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                found.append(np.fromiter(known, np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int64, len(known)))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(compute, "doc_id long, n long, terms array<int>, counts array<long>")


class TermBlocks:
    """One term's posting list in a shard, as blocks of similar documents with their largest values.

    ``summary`` has one row per block and one column per term from ``first`` on; terms are ordered rarest first.
    """

    def __init__(self, values: np.ndarray, sketch: np.ndarray, first: int):
        docs = np.flatnonzero(values[:, first])
        centres = docs[:: BLOCK]
        nearest = np.argmax(sketch[docs] @ sketch[centres].T, axis=1) if len(centres) > 1 else np.zeros(len(docs), int)
        self.docs = docs[np.argsort(nearest, kind="stable")]
        self.starts = np.flatnonzero(np.diff(np.sort(nearest), prepend=-1)) if len(docs) else np.zeros(0, int)
        self.first = first
        self.summary = np.maximum.reduceat(values[self.docs, first:], self.starts, axis=0) if len(docs) else np.zeros((0, values.shape[1] - first))

    def members(self, needed: np.ndarray) -> np.ndarray:
        """The documents of the blocks where ``needed`` is true."""
        return self.docs[np.repeat(needed, np.diff(self.starts, append=len(self.docs)))]


class BestDocuments:
    """The best documents found so far for each query: highest score first, equal scores by ascending id."""

    def __init__(self, queries: int, best: int):
        self.best, self.found = best, [(np.zeros(0, np.int64), np.zeros(0))] * queries
        # A document must reach this score; those without any weight never do.
        self.least = np.ones(queries)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        if not good.any():
            return
        ids, scores = np.concatenate([self.found[query][0], ids[good]]), np.concatenate([self.found[query][1], scores[good]])
        order = np.lexsort((ids, -scores))[: self.best]
        self.found[query] = ids[order], scores[order]
        if len(order) == self.best:
            self.least[query] = scores[order[-1]]


def search_shard(ids: np.ndarray, values: np.ndarray, wanted: np.ndarray, top: BestDocuments) -> int:
    """Add the shard's best documents to ``top``; returns how many scores it had to compute.

    ``values`` holds each document's weight of each term, rarest term first; ``wanted`` (terms by queries) is 1 where a
    query has a term.
    """
    rng = np.random.default_rng(5)
    sketch = values @ rng.choice([-1.0, 1.0], size=(values.shape[1], 32))
    sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
    seen = np.zeros((wanted.shape[1], len(ids)), bool)
    scored = 0
    for term in np.flatnonzero(values.any(axis=0)):
        blocks = TermBlocks(values, sketch, term)
        queries = np.flatnonzero(wanted[term])
        bounds = blocks.summary @ wanted[term:, queries]
        needed = bounds >= top.least[queries]
        for i in np.flatnonzero(needed.any(axis=0)):
            query = queries[i]
            docs = blocks.members(needed[:, i])
            docs = docs[~seen[query, docs]]
            seen[query, docs] = True
            scored += len(docs)
            asked = np.flatnonzero(wanted[:, query])
            top.add(query, ids[docs], values[np.ix_(docs, asked)].sum(axis=1))
    return scored


def search(vectors: DataFrame, terms: list[bytes], queries: list[tuple[int | None, set[bytes]]], best: int = BEST) -> DataFrame:
    """The best documents of every task for each query, as (item_id, doc_id, score); ``vectors`` is staged."""
    total = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_docs, length = total[0], total[1] or 1
    held = np.zeros(len(terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    # Columns of a shard: rarest term first.
    column = np.empty(len(terms), np.int64)
    column[np.argsort(held, kind="stable")] = np.arange(len(terms))
    places = {term: i for i, term in enumerate(terms)}
    rows = [column[[places[t] for t in asked]] for _, asked in queries]
    names = [item for item, _ in queries]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((len(terms), len(rows)))
        for i, asked in enumerate(rows):
            wanted[asked, i] = 1
        top = BestDocuments(len(rows), best)
        for whole in batches:
            for batch in (whole.slice(i, SHARD) for i in range(0, whole.num_rows, SHARD)):
                ids = np.array([NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()], np.int64)
                sizes = batch.column("n").to_numpy()
                found = batch.column("terms")
                docs = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                term, count = found.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
                spread = 50 + 50 * sizes[docs] * n_docs // length
                values = np.zeros((len(ids), len(terms)))
                values[docs, column[term]] = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * spread))
                search_shard(ids, values, wanted, top)
        for name, (ids, scores) in zip(names, top.found):
            columns = [pa.array([name] * len(ids), pa.int64()), pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(scores.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(compute, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """For each query (item_id, text) its ``best`` documents (doc_id, text): item_id, rank, doc_id and score.

    A term's weight falls with the number of documents that hold it; its repeats in a document count less and less, and
    less in long documents. Only scores above 0 count; equal scores go by ascending doc_id. Queries that share an
    item_id are one query with the terms of all. Null and empty texts match nothing. A null doc_id comes before others;
    each row of ``docs`` is a document of its own. Queries are searched in blocks, each against all documents.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_set("text")).alias("text")).toLocalIterator()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    while block := [(row["item_id"], set(terms_of(row["text"]))) for row in islice(items, QUERIES_AT_A_TIME)]:
        terms = sorted(set().union(*(asked for _, asked in block)))
        if terms:
            vectors = stage(document_vectors(docs, terms), "document-vectors")
            found = found.unionAll(search(vectors, terms, block, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
