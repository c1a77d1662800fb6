"""Conforming live and cleaned readings into the stored, source-tagged readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import schemas, settings
from airsift.functions.times import parse_feed_hour
from airsift.functions.values import coerce_pm25, is_outlier
from airsift.operators.ids import number_in_order

def _flags(value: Column, outlier_threshold: float) -> list[Column]:
    return [
        value.isNull().cast("int").alias("is_missing"),
        is_outlier(value, outlier_threshold).cast("int").alias("is_outlier"),
    ]


def number_live_rows(live: DataFrame, sites: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Number live rows 1..n in registry order (within each ``group``, e.g. per poll).

    Cities outside the registry follow the registry sites, by name. Each numbering group holds
    at most one row per site.
    """
    group = group or []
    with_order = live.join(sites.select("city", "site_order"), "city", "left")
    order = [F.col("site_order").asc_nulls_last(), F.col("city")]
    window = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return with_order.withColumn("source_reading_id", F.row_number().over(window).cast("long"))


def conform_live(
    numbered: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD
) -> DataFrame:
    """Live rows as table rows: feed hour parsed, value coerced and flagged, tagged ``live``.

    Keeps ``site_order`` and any ``poll_rank`` for numbering the table's ids.
    """
    value = coerce_pm25(F.col("pm2_5"))
    extra = [c for c in ("poll_rank", "site_order") if c in numbered.columns]
    return numbered.select(
        "source_reading_id",
        "city",
        parse_feed_hour(F.col("reading_time")).alias("reading_time"),
        value.alias("pm2_5"),
        *_flags(value, outlier_threshold),
        F.lit(settings.SOURCE_LIVE).alias("source"),
        *extra,
    )


def conform_cleaned(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows as table rows: flags as 0/1, ``reading_id`` as ``source_reading_id``, tagged ``dirty``."""
    extra = ["ingest_seq"] if "ingest_seq" in cleaned.columns else []
    return cleaned.select(
        F.col("reading_id").alias("source_reading_id"),
        "city",
        "reading_time",
        "pm2_5",
        F.col("is_missing").cast("int").alias("is_missing"),
        F.col("is_outlier").cast("int").alias("is_outlier"),
        F.lit(settings.SOURCE_DIRTY).alias("source"),
        *extra,
    )


REQUIRED = ("city", "source_reading_id")


def assign_ids(
    live: DataFrame | None,
    dirty: DataFrame | None,
    live_order: list[str] | None = None,
    start: int = 1,
    dirty_bounds: tuple[int, int] | None = None,
    required: tuple[str, ...] = REQUIRED,
) -> DataFrame:
    """Union live and dirty rows (no de-duplication across sources) and number them densely.

    Live rows come first in ``live_order``, then dirty rows by their line position ``ingest_seq``
    (``dirty_bounds`` may give its range, e.g. from the raw table). Required columns are checked
    for nulls while rows are counted, so a bad row fails the job before anything is written.
    """
    parts, next_id = [], start
    if live is not None:
        numbered, n = number_in_order(
            live, [F.col(c) for c in live_order or ["source_reading_id"]], start=next_id, required=required
        )
        parts.append(numbered.select(*schemas.READINGS_COLUMNS))
        next_id += n
    if dirty is not None:
        numbered, _ = number_in_order(dirty, [F.col("ingest_seq")], start=next_id, required=required, bounds=dirty_bounds)
        parts.append(numbered.select(*schemas.READINGS_COLUMNS))
    return union_sources(*parts)


def union_sources(*tables: DataFrame) -> DataFrame:
    """Bag union of conformed tables by column name; nothing is de-duplicated across sources."""
    table = tables[0]
    for part in tables[1:]:
        table = table.unionByName(part)
    return table


def validate_required(table: DataFrame, required: tuple[str, ...] = ("city", "source_reading_id")) -> None:
    """Fail when a required column holds a null; runs as its own action before anything is written."""
    nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    bad = {c: nulls[c] for c in required if nulls[c]}
    if bad:
        raise ValueError(f"required columns hold nulls: {bad}")


def enforce_schema(df: DataFrame) -> DataFrame:
    """Columns in table order and types; absent flag columns default to 0, any other absent column is an error."""
    flags = ("is_missing", "is_outlier")
    absent = [c for c in schemas.READINGS_COLUMNS if c not in df.columns and c not in flags]
    if absent:
        raise ValueError(f"required columns are absent: {absent}")
    column = lambda f: F.col(f.name) if f.name in df.columns else F.lit(0)
    return df.select(*[column(f).cast(f.dataType).alias(f.name) for f in schemas.READINGS.fields])
