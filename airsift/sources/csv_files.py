"""CSV sources and sinks: the messy readings file, staged files and dashboard exports.

Spark's CSV defaults are tuned for tidy data and would change it: the writer trims padding and
writes timestamps with a ``T`` and milliseconds. These options keep text exactly as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import schemas
from airsift.sources import store

# Options that read or write CSV text unchanged: header line, padding kept, plain timestamps.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "false",
}


# Words that mean "no value" in spreadsheets and data tools.
NA_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``ingest_seq``, an orderable position of each line in the landed files.

    CSV has no row index, and scan partitions are packed by size rather than file order, so the
    position is the file path, the split's start offset, and the row's rank within the split.
    """
    return df.withColumn(
        "ingest_seq",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def read_raw_csv(spark: SparkSession, path: str, na_words: Sequence[str] = NA_WORDS) -> DataFrame:
    """Read landed messy readings with every field as text, plus their line order.

    Blank fields become null, and so do ``na_words`` in every text column.
    """
    raw = spark.read.schema(schemas.RAW_READINGS_CSV).options(**CSV_OPTIONS).csv(path)
    raw = with_line_order(raw).withColumn("reading_id", F.col("reading_id").try_cast("long"))
    for name in ("city", "reading_time", "pm2_5"):
        raw = raw.withColumn(name, F.when(~F.col(name).isin(*na_words), F.col(name)))
    return raw.select("ingest_seq", "reading_id", "city", "reading_time", "pm2_5")


def write_csv(
    spark: SparkSession, df: DataFrame, root: str, single_file: bool = False, version: int | None = None
) -> int:
    """Replace the CSV output stored at ``root`` with ``df``; returns the commit version.

    ``single_file`` writes one file, for small per-site reports read by desktop tools.
    """
    out = df.coalesce(1) if single_file else df
    return store.commit(spark, root, out, mode=store.REPLACE, fmt="csv", options=CSV_OPTIONS, version=version)


def read_written_csv(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current content of a CSV output written by :func:`write_csv`."""
    return store.read_table(spark, root, schema, options=CSV_OPTIONS)


def write_live_snapshot(spark: SparkSession, snapshot: DataFrame, root: str) -> bool:
    """Replace the staged live file, but only if at least one site succeeded.

    When every site failed the previous snapshot stays in place; returns whether it wrote.
    """
    if snapshot.isEmpty():
        return False
    write_csv(spark, snapshot, root)
    return True
