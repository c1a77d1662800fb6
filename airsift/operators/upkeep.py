"""Keeping the stored readings table right: flags, live values and agreement with the raw file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import schemas, settings
from airsift.functions.text import strip_outer_space
from airsift.functions.values import is_outlier
from airsift.operators.ids import dense_ids
from airsift.sources.csv_files import NA_WORDS


def with_rules(readings: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD) -> DataFrame:
    """``readings`` with ``new_pm2_5``, ``new_is_missing`` and ``new_is_outlier`` by the value rules, and ``changed``.

    A null, NaN or negative value is missing; a value above the threshold is an outlier.
    """
    value = F.when((F.col("pm2_5") >= 0) & ~F.isnan("pm2_5"), F.col("pm2_5"))
    new = {"pm2_5": value, "is_missing": value.isNull().cast("int"), "is_outlier": is_outlier(value, outlier_threshold).cast("int")}
    same = [F.col(c).eqNullSafe(v) for c, v in new.items()]
    return readings.withColumns({f"new_{c}": v for c, v in new.items()} | {"changed": ~(same[0] & same[1] & same[2])})


def reconcile(readings: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Reading ids for which the stored dirty rows are not exactly the ``cleaned`` file's row.

    Columns: reading_id, status (not stored, not in file, altered or doubled) and stored_rows. Both sides meet once by
    reading id, and the counts need no further shuffle.
    """
    values = ["city", "reading_time", "pm2_5", "is_missing", "is_outlier"]
    stored = readings.filter(F.col("source") == settings.SOURCE_DIRTY).select("source_reading_id", *values)
    file = cleaned.select("reading_id", *[F.col(c).alias(f"_{c}") for c in values[:3]], *[F.col(c).cast("int").alias(f"_{c}") for c in values[3:]])
    both = stored.join(file, F.col("source_reading_id") == F.col("reading_id"), "full_outer")
    agrees = F.lit(True)
    for c in values:
        agrees = agrees & F.col(c).eqNullSafe(F.col(f"_{c}"))
    in_file = F.col("reading_id").isNotNull()
    counts = both.groupBy(F.coalesce("reading_id", "source_reading_id").alias("reading_id")).agg(
        F.count("source_reading_id").alias("stored_rows"), F.max(in_file).alias("_in_file"), F.count_if(~agrees).alias("_unlike")
    )
    status = (
        F.when(F.col("stored_rows") == 0, "not stored").when(~F.col("_in_file"), "not in file").when(F.col("_unlike") > 0, "altered").when(F.col("stored_rows") > 1, "doubled")
    )
    return counts.select("reading_id", status.alias("status"), "stored_rows").filter(F.col("status").isNotNull())


def names_no_site() -> Column:
    """Whether a raw line's city is blank or a placeholder word."""
    city = strip_outer_space(F.col("city"))
    return F.coalesce((city == "") | city.isin(*NA_WORDS), F.lit(True))


def unusable_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that name no site, unchanged, with ``loaded_ingest_seq``: the line loaded for their reading id."""
    bad = raw.filter(names_no_site())
    usable = raw.filter(~names_no_site()).join(bad.select("reading_id").distinct(), "reading_id", "left_semi")
    loaded = usable.groupBy("reading_id").agg(F.min("ingest_seq").alias("loaded_ingest_seq"))
    return bad.join(loaded, "reading_id", "left").select("ingest_seq", "reading_id", "city", "reading_time", "pm2_5", "loaded_ingest_seq")


def matched_live(readings: DataFrame, history: DataFrame) -> DataFrame:
    """``readings`` with the hourly history's value (``_value``, ``_flag``) where a live row has its city and hour."""
    known = history.select(F.col("city").alias("_city"), F.col("reading_time").alias("_time"), F.col("pm2_5").alias("_value"), F.col("is_outlier").alias("_flag"))
    same = (F.col("source") == settings.SOURCE_LIVE) & (F.col("city") == F.col("_city")) & (F.col("reading_time") == F.col("_time"))
    return readings.join(known, same, "left").drop("_city", "_time")


def corrected_live(matched: DataFrame) -> DataFrame:
    """The rows of :func:`matched_live` with the history's values taken over."""
    found = F.col("_value").isNotNull()
    new = {"pm2_5": F.col("_value"), "is_missing": F.lit(0), "is_outlier": F.col("_flag")}
    return matched.select(*[F.when(found, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in schemas.READINGS_COLUMNS])


def missing_live(readings: DataFrame, history: DataFrame, next_id: int) -> DataFrame:
    """Hours of the history that no live row has, as table rows numbered by city and time from ``next_id`` on."""
    stored = readings.filter(F.col("source") == settings.SOURCE_LIVE).select("city", "reading_time")
    new = history.join(stored, ["city", "reading_time"], "left_anti").select("city", "reading_time", "pm2_5", "is_outlier")
    numbered = dense_ids(new, ["city", "reading_time"], "source_reading_id")
    rows = {"id": F.col("source_reading_id") + (next_id - 1), "is_missing": F.lit(0), "source": F.lit(settings.SOURCE_LIVE)}
    return numbered.withColumns(rows).select(*schemas.READINGS_COLUMNS)
