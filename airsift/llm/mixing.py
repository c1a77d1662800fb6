"""Mixing sources to target weights: how often each document is repeated so that sources meet their shares.

Sizes are words. Every source's share of the mix follows its weight, up to a highest repetition rate; what a
capped source cannot take is shared among the others by weight. Documents are then taken ``floor(rate)``
times, plus once more with the probability of the fraction, drawn from a hash of the document: the same
documents are taken on every run and on every executor. Draws are read against those of the whole source, which
keeps the mix near its targets where sources have few documents. Built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.common import read_table, small_side
from airsift.session import stage

WEIGHTS = (5, 2, 1)
MAX_RATE = 3
# Hash values are read as fractions with this many steps.
STEPS = 1 << 52
# A source's draws are added up in this many bins.
BINS = 1024


def n_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that belongs to the document, whoever computes it."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(STEPS)) / F.lit(STEPS)


def source_rates(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE, seed: int = 17) -> DataFrame:
    """Per source: source_size, its target size, the ``rate`` at which its documents are taken, and the ``cut``.

    Sources take the ``weights`` in turn in code-point order, a null source last. Windows run over one row
    per source. In order of how soon a source reaches ``max_rate`` times its size, sources are capped as
    long as the level that the rest would get passes their cap.

    Documents whose draw lies below ``cut`` are taken once more. It is the point up to which the source's draws
    hold the fraction of its words that the rate asks for, so that small sources meet their targets as well.
    """
    drawn = docs.groupBy("source", F.floor(_draw(seed) * BINS).alias("_bin")).agg(F.sum(n_words()).alias("_words"))
    drawn = stage(drawn, "drawn-words")
    sizes = drawn.groupBy("source").agg(F.sum("_words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))) + 1))
    cap = F.col("source_size") * max_rate
    by_cap = Window.orderBy(cap / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everywhere = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rest = F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = weighted.withColumn("_level", room / rest)
    # The first level that passes no cap; of sources that reach their caps together, the first has the highest.
    fits = F.when(F.col("_level") * F.col("_weight") <= cap, F.struct(cap / F.col("_weight"), (-F.col("_level")).alias("down")))
    target = F.least(F.coalesce(-F.min(fits).over(everywhere)["down"] * F.col("_weight"), cap), cap).cast("double")
    rates = levels.withColumn("target", target).select(
        "source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )

    # The first bin with which a source's words pass the fraction asked for, and how much of that bin is needed.
    so_far = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_words")
    binned = drawn.withColumn("_before", so_far).withColumnRenamed("source", "_source")
    needed = (F.col("rate") - F.floor("rate")) * F.col("source_size") - F.col("_before")
    reached = F.when(needed < F.col("_words"), (F.col("_bin") + F.try_divide(needed, "_words")) / BINS)
    cuts = binned.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source", "source_size", "target", "rate")
    return cuts.agg(F.coalesce(F.min_by(reached, F.when(reached.isNotNull(), F.col("_bin"))), F.lit(0.0)).alias("cut"))


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target and ``copies``, how many times the mix takes each row.

    Equal rows are taken equally often. ``rates`` is one staged row per source, computed with the same ``seed``; it is
    broadcast if it is small.
    """
    side = small_side(rates.withColumnsRenamed({"source": "_source", "rate": "_rate", "cut": "_cut"}))
    joined = docs.drop("source_size", "target", "copies").join(side, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.floor("_rate") + (_draw(seed) < F.col("_cut")).cast("long")
    return joined.withColumn("copies", copies.cast("long")).drop("_source", "_rate", "_cut")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE, seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, whatever their names, each row as often as the mix takes it."""
    own = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    taken = with_copies(docs.withColumnsRenamed(own), stage(source_rates(docs, weights, max_rate, seed), "source-rates"), seed)
    columns = [F.col(own.get(c, c)).alias(c) for c in docs.columns]
    repeated = taken.where("copies > 1").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"), F.lit(1))))
    return taken.where("copies = 1").select(columns).unionAll(repeated.select(columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source: each one's words, its source's size and target, and the words taken."""
    docs = read_table(spark, tables_dir, "documents")
    taken = with_copies(docs, stage(source_rates(docs), "source-rates"))
    return taken.select("doc_id", n_words().alias("size"), "source_size", "target", (n_words() * F.col("copies")).alias("taken"), "source")
