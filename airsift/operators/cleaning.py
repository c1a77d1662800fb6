"""Cleaning the messy readings file.

The per-row fixes (names, times, values, flags) are narrow projections that stay inside one
whole-stage-codegen span. The only shuffle is the keep-first de-duplication by reading id, which
is hash-partitioned on the id; ids repeat a handful of times at most, so the hot sites that skew
the city column do not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions.text import clean_site_name
from airsift.functions.times import with_mixed_timestamp
from airsift.functions.values import coerce_pm25, is_missing, is_outlier

CLEANED_COLUMNS = ["reading_id", "city", "reading_time", "pm2_5", "is_missing", "is_outlier"]


def normalize_names(df: DataFrame, column: str = "city") -> DataFrame:
    """Strip outer white space and title-case each run of letters; no registry lookup."""
    return df.withColumn(column, clean_site_name(F.col(column)))


def parse_timestamps(df: DataFrame, column: str = "reading_time") -> DataFrame:
    """Year-first with seconds, else day-first, else null; the row is always kept."""
    return with_mixed_timestamp(df, column)


def standardize_values(
    df: DataFrame, column: str = "pm2_5", outlier_threshold: float = settings.OUTLIER_THRESHOLD
) -> DataFrame:
    """Coerce the value to a number (non-numeric and negative become null) and flag it."""
    value: Column = coerce_pm25(F.col(column))
    return (
        df.withColumn(column, value)
        .withColumn("is_missing", is_missing(F.col(column)))
        .withColumn("is_outlier", is_outlier(F.col(column), outlier_threshold))
    )


def keep_first_per_id(df: DataFrame, key: str = "reading_id", order: str = "ingest_seq") -> DataFrame:
    """One row per ``key``: the one earliest in ``order``, whatever its quality.

    A ``min_by`` aggregate: each task keeps only the earliest row per key before the shuffle
    (map-side partial aggregation), so repeated lines cost nothing downstream, and a key never
    gathers more than one row in any buffer.
    """
    others = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*others), F.col(order)).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def standardize_readings(
    kept: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD, keep_order: bool = False
) -> DataFrame:
    """The per-row part of cleaning, for rows already reduced to one per reading id."""
    cleaned = standardize_values(parse_timestamps(normalize_names(kept)), outlier_threshold=outlier_threshold)
    return cleaned.select(*(CLEANED_COLUMNS + (["ingest_seq"] if keep_order else [])))


def clean_readings(
    raw: DataFrame,
    outlier_threshold: float = settings.OUTLIER_THRESHOLD,
    keep_order: bool = False,
) -> DataFrame:
    """Clean raw readings: one typed, flagged row per reading id.

    ``raw`` has ``ingest_seq`` (line order), ``reading_id`` and text ``city``, ``reading_time``
    and ``pm2_5``. With ``keep_order`` the line position is kept as ``ingest_seq`` for numbering.
    """
    return standardize_readings(keep_first_per_id(raw), outlier_threshold, keep_order)


def conflicting_lines(raw: DataFrame) -> DataFrame:
    """Repeated lines that contradict the line kept for their reading id, once both are cleaned.

    Columns: ingest_seq, reading_id, kept_ingest_seq, the line's own cleaned city, reading_time and pm2_5, and
    ``value_lost``: the kept line has no usable value, but this one has. Only ids with more than one line are kept from
    the counting pass, so all other lines leave at the join.
    """
    line = F.struct("ingest_seq", "city", "reading_time", "pm2_5")
    repeated = raw.groupBy("reading_id").agg(F.min_by(line, "ingest_seq").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    kept = standardize_readings(repeated.select("reading_id", "_kept.*"), keep_order=True)
    kept = kept.select("reading_id", *[F.col(c).alias(f"kept_{c}") for c in ("ingest_seq", "city", "reading_time", "pm2_5")])
    others = raw.join(kept.select("reading_id", "kept_ingest_seq"), "reading_id").filter(F.col("ingest_seq") != F.col("kept_ingest_seq"))
    pairs = standardize_readings(others.drop("kept_ingest_seq"), keep_order=True).join(kept, "reading_id")
    agrees = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in ("city", "reading_time", "pm2_5")]
    lost = (F.col("kept_pm2_5").isNull() & F.col("pm2_5").isNotNull()).alias("value_lost")
    return pairs.filter(~(agrees[0] & agrees[1] & agrees[2])).select(
        "ingest_seq", "reading_id", "kept_ingest_seq", "city", "reading_time", "pm2_5", lost
    )


def cleaning_summary(
    raw: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD, cleaned: DataFrame | None = None
) -> DataFrame:
    """Repeated ids removed, rows kept, and kept rows flagged missing or outlier.

    One aggregate over the raw rows (only counted) and the cleaned rows together, so the raw
    count needs no column data and no second job. ``cleaned`` may give the cleaned rows, if they are at hand.
    """
    if cleaned is None:
        cleaned = clean_readings(raw, outlier_threshold=outlier_threshold)
    raw_side = raw.select(
        F.lit(1).alias("_raw"), F.lit(None).cast("boolean").alias("is_missing"), F.lit(None).cast("boolean").alias("is_outlier")
    )
    kept_side = cleaned.select(F.lit(0).alias("_raw"), "is_missing", "is_outlier")
    counts = raw_side.unionByName(kept_side).agg(
        F.count_if(F.col("_raw") == 1).alias("raw_rows"),
        F.count_if(F.col("_raw") == 0).alias("cleaned_rows"),
        F.count_if(F.col("is_missing")).alias("missing_count"),
        F.count_if(F.col("is_outlier")).alias("outlier_count"),
    )
    return counts.select(
        (F.col("raw_rows") - F.col("cleaned_rows")).alias("duplicates_removed"),
        F.col("cleaned_rows").cast("long"),
        F.col("missing_count").cast("long"),
        F.col("outlier_count").cast("long"),
    )
