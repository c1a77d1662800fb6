"""Packing documents into training sequences of a fixed length by minimum bin slack.

Each sequence is filled on its own: it takes the longest piece left, and a subset-sum over the lengths
still available, held as the bits of one integer, finds the fullest combination that fits beside it.
Lengths are few (at most the sequence length), so the packing works on their counts: a combination is
taken as many times as the counts allow. What the driver handles is thus bounded by the sequence
length, not by the number of documents; Spark deals the pieces of each length out to the places found.
Pieces that fill a sequence alone need no partner: they get their places where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.common import bound_batches, read_table
from airsift.llm.tokens import CACHE_WORDS, WordEncoder, tokenizer_json
from airsift.session import stage

SEQUENCE_TOKENS = 4096
# Pieces of one length are numbered in this many groups, so that no length is ranked by a single task.
RANK_GROUPS = 64

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame, content: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS, cache_words: int = CACHE_WORDS
) -> DataFrame:
    """Cut each document's ids into pieces of at most ``sequence_tokens``; a null text is empty.

    Returns doc_id, piece, start, length and ids per piece; ``ids`` holds the token ids as little-endian unsigned
    32-bit numbers. Every row of ``docs`` gives pieces of its own, rows with null or repeated ids too.
    Each Python worker keeps the ids of up to ``cache_words`` words; fewer take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value, cache_words)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist(), end_id)):
                for k, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start : start + sequence_tokens]
                    rows.append((doc_id, k, start, len(part), part.tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            names = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, out of ``counts``, whose sum comes nearest to ``room`` without passing it.

    Bit ``s`` of the integer is set when some combination sums to ``s``. ``steps`` keeps the bits before
    each added piece, from which the combination is read back. Longer lengths are tried first.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken.append(length)
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` pieces of each length; rows (length, first rank, copies, first sequence, offset).

    Row ``(n, r, m, s, o)`` places the pieces of length ``n`` ranked ``r`` to ``r + m - 1`` into the
    sequences ``s`` to ``s + m - 1``, each at offset ``o``.
    """
    left, ranks, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = [longest, *fullest(others, sequence_tokens - longest)]
        copies = min(left[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for n in chosen:
            plan.append((n, ranks[n], copies, sequence, offset))
            ranks[n] += copies
            left[n] -= copies
            offset += n
        for n in set(chosen):
            if not left[n]:
                del left[n]
        sequence += copies
    return plan


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, by its long column ``length``.

    ``pieces`` is read twice and must give the same rows each time, so pass a staged table. Lengths are
    from 1 to ``sequence_tokens``; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    full, pieces = pieces.where(F.col("length") == sequence_tokens), pieces.where(F.col("length") < sequence_tokens)
    group = F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "length"]), F.lit(RANK_GROUPS)).cast("int")
    rows = pieces.withColumn("_group", group)
    sizes = rows.groupBy("length", "_group").count().collect()
    counts: dict[int, int] = {}
    firsts = []
    for length, part, n in sorted(sizes):
        firsts.append((length, part, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    plan = plan_sequences(counts, sequence_tokens)
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, rank, copies, sequence, offset in plan:
        spans.setdefault(length, []).append((rank, copies, sequence, offset))
    order = [F.col(c) for c in pieces.columns if c != "length"]
    ranked = (
        rows.join(F.broadcast(spark.createDataFrame(firsts, "length long, _group int, _first long")), ["length", "_group"])
        .withColumn("_rank", F.col("_first") + F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    )
    shared = spark.sparkContext.broadcast(spans)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import numpy as np
        import pandas as pd

        out = np.zeros((len(length), 2), dtype=np.int64)
        ranks = rank.to_numpy()
        for n, at in length.groupby(length).indices.items():
            table = np.array(shared.value[n])
            found = table[np.searchsorted(table[:, 0], ranks[at], side="right") - 1]
            out[at, 0], out[at, 1] = found[:, 2] + ranks[at] - found[:, 0], found[:, 3]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("_place", place("length", "_rank"))
    placed = placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
    # Sequences of mixed pieces count up from 0, those of a full piece down from -1.
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionAll(alone)


def packed_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, cache_words: int = CACHE_WORDS) -> DataFrame:
    """Cut ``docs`` into token pieces and pack them: each piece with its ids, its sequence and its offset there."""
    bound_batches(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_json(), sequence_tokens=sequence_tokens, cache_words=cache_words)
    return pack(stage(pieces, "pieces"), sequence_tokens)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens: one row per piece with its place and its ids' checksum."""
    packed = packed_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
