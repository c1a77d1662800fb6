"""Dense row numbers over a global order, without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Instead rows are
cut into buckets that follow the order, each bucket is counted (one small row per bucket, so
the offsets are broadcast with a proven size bound), and rows are numbered within their bucket
plus the bucket's offset.

When the leading order column is an integer, buckets are equal-width ranges of it: a pure
function of the row, so a recomputation after a lost executor puts every row in the same
bucket and no checkpoint is needed. Other orders (such as a CSV line position) are range-
partitioned instead; since range bounds come from sampling, that tagged frame is checkpointed
to the shared folder before it is counted.

The counting pass can also check required columns for nulls, so validation costs no extra pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airsift.session import ensure_checkpoint_dir

# Upper bound on the rows a numeric bucket can hold (keys are unique, so at most its width).
MAX_BUCKET_ROWS = 4_000_000


def _raise_on_nulls(counts: list, required: tuple[str, ...]) -> None:
    bad = {c: sum(r[f"_null_{c}"] for r in counts) for c in required}
    bad = {c: n for c, n in bad.items() if n}
    if bad:
        raise ValueError(f"required columns hold nulls: {bad}")


def _offsets(spark, counts: list, start: int) -> DataFrame:
    running, rows = start, []
    for r in sorted(counts, key=lambda r: r["_bucket"]):
        rows.append((r["_bucket"], running, r["_first"]))
        running += r["_n"]
    schema = T.StructType(
        [
            T.StructField("_bucket", T.LongType()),
            T.StructField("_offset", T.LongType()),
            T.StructField("_first", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _count_buckets(df: DataFrame, required: tuple[str, ...], first: Column) -> list:
    aggs = [F.count(F.lit(1)).alias("_n"), first.alias("_first")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    counts = df.groupBy("_bucket").agg(*aggs).collect()
    _raise_on_nulls(counts, required)
    return counts


def _numeric_ids(df, order, id_column, start, partitions, required, bounds):
    spark = df.sparkSession
    lead = F.col(order[0]) if isinstance(order[0], str) else order[0]
    if bounds is None:
        bounds = df.agg(F.min(lead), F.max(lead)).first()[:]
    lo, hi = bounds
    if lo is None:
        return df.withColumn(id_column, F.lit(None).cast("long")), 0
    span = int(hi) - int(lo) + 1
    n = max(partitions, math.ceil(span / MAX_BUCKET_ROWS))
    width = max(1, math.ceil(span / n))
    bucket = F.least(F.floor((lead - F.lit(int(lo))) / F.lit(width)), F.lit(n - 1)).cast("long")
    bucketed = df.withColumn("_bucket", bucket)
    counts = _count_buckets(bucketed, required, F.lit(0).cast("long"))
    offsets = F.broadcast(_offsets(spark, counts, start))
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_pos", F.row_number().over(within) - 1).join(offsets, "_bucket")
    out = numbered.withColumn(id_column, (F.col("_offset") + F.col("_pos")).cast("long")).drop(
        "_bucket", "_pos", "_offset", "_first"
    )
    return out, sum(r["_n"] for r in counts)


def _ranged_ids(df, order, id_column, start, partitions, required):
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_bucket", F.spark_partition_id().cast("long")).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = _count_buckets(tagged, required, F.min("_pos"))
    offsets = F.broadcast(_offsets(spark, counts, start))
    numbered = tagged.join(offsets, "_bucket")
    out = numbered.withColumn(id_column, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")).drop(
        "_bucket", "_pos", "_offset", "_first"
    )
    return out, sum(r["_n"] for r in counts)


def rank_in_order(df: DataFrame, key: Column, order: list[Column | str], rank_column: str) -> DataFrame:
    """Add ``rank_column`` numbering rows 1, 2, ... in ``order`` (unique), for keys with gaps of any size.

    ``key`` is a whole number that never falls in this order. Buckets are cut at its approximate quantiles, so they
    hold about equally many rows however the keys are spread, and are a pure function of the key. Each row's rank is its
    place in its bucket after the rows of the buckets before.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else None
    bucket = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
        bucket = F.size(F.filter(bounds, lambda c: c <= F.coalesce(key, F.lit(-(2**63)))))
    bucketed = df.withColumn("_bucket", bucket.cast("long"))
    offsets = F.broadcast(_offsets(df.sparkSession, _count_buckets(bucketed, (), F.lit(0).cast("long")), 0))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    ranked = bucketed.withColumn("_pos", place).join(offsets, "_bucket")
    return ranked.withColumn(rank_column, F.col("_offset") + F.col("_pos")).drop("_bucket", "_pos", "_offset", "_first")


def number_in_order(
    df: DataFrame,
    order: list[Column | str],
    id_column: str = "id",
    start: int = 1,
    partitions: int | None = None,
    required: tuple[str, ...] = (),
    bounds: tuple[int, int] | None = None,
) -> tuple[DataFrame, int]:
    """Add ``id_column`` numbering rows ``start, start+1, ...`` in ``order`` (which must be unique).

    Returns the numbered frame and its row count. ``required`` columns are checked for nulls
    while counting; a null raises ``ValueError`` before anything is numbered. ``bounds`` optionally gives the leading integer key's range
    when it is known more cheaply than from ``df`` itself (any range covering it works).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lead = order[0]
    lead_type = df.select(lead).schema.fields[0].dataType
    if isinstance(lead_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return _numeric_ids(df, order, id_column, start, n, required, bounds)
    return _ranged_ids(df, order, id_column, start, n, required)


def dense_ids(
    df: DataFrame,
    order: list[Column | str],
    id_column: str = "id",
    start: int = 1,
    partitions: int | None = None,
    required: tuple[str, ...] = (),
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """:func:`number_in_order` without the row count."""
    return number_in_order(df, order, id_column, start, partitions, required, bounds)[0]
