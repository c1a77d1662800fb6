"""What the corpus operators share: reading tables, bounded batches, checked broadcasts, global order."""

from __future__ import annotations

import ctypes
import sys
from itertools import islice
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Python workers receive texts in Arrow batches of about this size, however long single texts are.
BATCH_BYTES = 4 << 20
# A side of a join is broadcast only after it was counted and found to have no more rows than this.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder, with Arrow batches bounded by bytes for its texts."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python workers by bytes, so long texts don't pile up in one."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` narrow rows; else left to a shuffled join.

    ``df`` is counted, so pass a staged table, not a long plan.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def id_order(column: str = "doc_id") -> Column:
    """Sort key of an integer id column: nulls before every id."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(2**63)))


def order_buckets(df: DataFrame, key: str, buckets: int) -> Column:
    """A bucket number from 0 to ``buckets`` - 1 that rises with the long column ``key``.

    The bounds are approximate quantiles of the key, so that buckets hold about equally many rows. The
    bucket is a pure function of the key: a task that runs again deals its rows out in the same way.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(key, shares, 10_000)).first()[0] if shares else None
    if not bounds:
        return F.lit(0)
    array = F.array(*[F.lit(int(b)).cast("long") for b in sorted(set(bounds))])
    return F.size(F.filter(array, lambda b: b <= F.col(key)))


def worker_cache(name: str, max_entries: int) -> dict:
    """A dict that a Python worker keeps from task to task; the older half goes when it has ``max_entries``.

    A worker keeps one such dict: asking for another name drops the one before.
    """
    kept = sys.modules.setdefault("airsift_worker_cache", ModuleType("airsift_worker_cache"))
    if getattr(kept, "owner", None) != name:
        kept.owner, kept.cache = name, {}
        release_memory()
    if len(kept.cache) >= max_entries:
        for key in list(islice(kept.cache, len(kept.cache) // 2)):
            del kept.cache[key]
    return kept.cache


def free_worker_cache() -> None:
    """Give up what a former operator's tasks left in this Python worker; for operators that keep nothing themselves."""
    kept = sys.modules.get("airsift_worker_cache")
    if kept is not None and getattr(kept, "cache", None):
        kept.owner, kept.cache = None, {}
        release_memory()


def release_memory() -> None:
    """Return memory that this process has freed to the system, which otherwise happens late or never."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
