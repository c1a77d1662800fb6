"""Jobs that build or change the stored readings table.

The table is a store folder (see :mod:`airsift.sources.store`): every change is validated as its
own action first and then committed atomically, so a failed job leaves the table as it was.
The ``*_job`` functions take explicit paths; the two-argument functions run the same job over a
tables folder, writing a new table under the session's shared folder, and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import schemas
from airsift.operators import cleaning, conform, feed, names, reports
from airsift.session import scratch_path, stage
from airsift.sources import store
from airsift.sources.tables import (
    read_live_staged,
    read_raw_readings,
    read_responses,
    read_sites,
    table_path,
)


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    return store.read_table(spark, root, schemas.READINGS)


def _cleaned_rows(raw: DataFrame) -> DataFrame:
    """The conformed dirty rows, cleaned once and staged, since numbering passes over them twice."""
    return stage(conform.conform_cleaned(cleaning.clean_readings(raw, keep_order=True)), "cleaned-rows")


def _line_bounds(raw: DataFrame) -> tuple[int, int] | None:
    """Range of the raw line positions (one column scan), when they are integers."""
    if raw.schema["ingest_seq"].dataType.typeName() not in ("long", "integer"):
        return None
    return raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()[:]


def build_from_staged(live_staged: DataFrame, raw: DataFrame, sites: DataFrame) -> DataFrame:
    """The whole table from one staged live snapshot and the messy readings.

    Live rows are numbered 1..n in registry order and come first; dirty rows follow in line order.
    """
    live = conform.conform_live(conform.number_live_rows(live_staged, sites))
    return conform.assign_ids(live, _cleaned_rows(raw), ["source_reading_id"], dirty_bounds=_line_bounds(raw))


def build_from_responses(responses: DataFrame, raw: DataFrame, sites: DataFrame) -> DataFrame:
    """The whole table straight from landed feed responses and the messy readings.

    Every poll's successful sites become live rows, numbered per poll in registry order; ids run
    over live rows by poll id then registry order, then dirty rows in line order.
    """
    snapshot = stage(feed.extract_live(responses), "live-rows")
    numbered = conform.number_live_rows(snapshot.drop("fetched_at"), sites, group=["poll_id"])
    live = conform.conform_live(numbered.withColumnRenamed("poll_id", "poll_rank"))
    return conform.assign_ids(
        live, _cleaned_rows(raw), ["poll_rank", "source_reading_id"], dirty_bounds=_line_bounds(raw)
    )


def replace_table(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Atomically replace the stored table at ``root`` with ``table``.

    ``table`` comes from :func:`conform.assign_ids`, which has already failed the job if a
    required column holds a null, so nothing is written for a bad input.
    """
    store.commit(spark, root, conform.enforce_schema(table), mode=store.REPLACE)
    return read_stored(spark, root)


def load_staged_job(spark: SparkSession, live_staged: DataFrame, raw: DataFrame, sites: DataFrame, root: str) -> DataFrame:
    return replace_table(spark, build_from_staged(live_staged, raw, sites), root)


def ingest_job(spark: SparkSession, responses: DataFrame, raw: DataFrame, sites: DataFrame, root: str) -> DataFrame:
    return replace_table(spark, build_from_responses(responses, raw, sites), root)


def next_id(current: DataFrame) -> int:
    """One more than the table's largest id; 1 for an empty table."""
    return (current.agg(F.max("id")).first()[0] or 0) + 1


def append_cleaned_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Append a cleaned batch as new dirty rows; existing rows and files stay untouched.

    New ids continue after the largest existing id, in line order. Nothing is de-duplicated
    against existing rows.
    """
    current = read_stored(spark, root)
    rows = _cleaned_rows(raw)
    new = conform.assign_ids(None, rows, start=next_id(current), dirty_bounds=_line_bounds(raw))
    store.commit(spark, root, conform.enforce_schema(new), mode=store.APPEND)
    return read_stored(spark, root)


def upsert_dirty_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Merge a cleaned batch: update dirty rows whose reading id reappears, insert the rest.

    Matched rows keep their ids and take the batch's city, time, value and flags; unmatched batch
    rows get new ids after the largest existing one, in line order. The merged table is one
    commit, so a failure leaves the previous version in place; merging twice changes nothing.
    """
    current = read_stored(spark, root)
    incoming = conform.conform_cleaned(cleaning.clean_readings(raw, keep_order=True)).select(
        F.col("source_reading_id").alias("_rid"),
        F.col("city").alias("_city"),
        F.col("reading_time").alias("_time"),
        F.col("pm2_5").alias("_value"),
        F.col("is_missing").alias("_missing"),
        F.col("is_outlier").alias("_outlier"),
        "ingest_seq",
        F.lit(True).alias("_new"),
    )
    is_dirty = F.coalesce(F.col("source") == F.lit("dirty"), F.lit(False))
    # Live rows never match; they pass by the join, as many of them share few ids.
    others = current.filter(~is_dirty)
    stored = current.filter(is_dirty).drop("source").withColumn("_stored", F.lit(True))
    # Cleaning leaves the batch dealt out by reading id, so it meets the stored rows once, without another shuffle.
    both = stage(stored.join(incoming, F.col("source_reading_id") == F.col("_rid"), "full_outer"), "merged-rows")
    new = {"city": "_city", "reading_time": "_time", "pm2_5": "_value", "is_missing": "_missing", "is_outlier": "_outlier"}
    batch = both.filter("_new").select(F.col("_rid").alias("source_reading_id"), *[F.col(v).alias(c) for c, v in new.items()], "ingest_seq", "_stored")
    conform.validate_required(batch)
    merged = both.filter("_stored").select(
        "id", "source_reading_id", *[F.when(F.col("_new"), F.col(v)).otherwise(F.col(c)).alias(c) for c, v in new.items()], F.lit("dirty").alias("source")
    )
    inserts = batch.filter("_stored IS NULL").drop("_stored").withColumn("source", F.lit("dirty"))
    inserted = conform.assign_ids(None, inserts, start=next_id(current), dirty_bounds=_line_bounds(raw))
    table = conform.enforce_schema(merged.unionByName(others).unionByName(inserted))
    store.commit(spark, root, table, mode=store.REPLACE)
    return read_stored(spark, root)


def repair_names_job(spark: SparkSession, sites: DataFrame, root: str, max_distance: int = names.MAX_DISTANCE) -> DataFrame:
    """Correct misspelt site names in the stored table; returns the rows concerned, with the text before.

    Rows without a single near registry name are returned too, but stay as they are.
    """
    current = read_stored(spark, root)
    matches = stage(names.match_names(current, sites, max_distance), "matched-names")
    if not matches.filter(F.col("matched_city").isNotNull()).isEmpty():
        store.commit(spark, root, conform.enforce_schema(names.with_matched_names(current, matches)), mode=store.REPLACE)
    return names.misspelt_readings(current, matches)


def adopt_readings(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Make the given readings table the first version of the store at ``root``, without copying."""
    store.adopt(spark, root, [table_path(tables_dir, "readings")])


def load_readings_job(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Rebuild the readings table at ``root`` from a tables folder's staged snapshot and raw readings."""
    return load_staged_job(
        spark,
        read_live_staged(spark, tables_dir),
        read_raw_readings(spark, tables_dir),
        read_sites(spark, tables_dir),
        root,
    )


def repair_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings under names that no registry site has, and the site each is reassigned to."""
    root = scratch_path(spark, "readings")
    adopt_readings(spark, tables_dir, root)
    return repair_names_job(spark, read_sites(spark, tables_dir), root)


def _report_load(table: DataFrame) -> DataFrame:
    n = reports.load_summary(table).first()
    print(f"loaded {n['live_rows']} live and {n['dirty_rows']} dirty rows, {n['total_rows']} in total")
    return table


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the readings table from the staged live snapshot and the messy readings file."""
    return _report_load(load_readings_job(spark, tables_dir, scratch_path(spark, "readings")))


def ingest_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the readings table straight from landed responses and the messy readings file."""
    table = ingest_job(
        spark,
        read_responses(spark, tables_dir),
        read_raw_readings(spark, tables_dir),
        read_sites(spark, tables_dir),
        scratch_path(spark, "readings"),
    )
    return _report_load(table)


def append_cleaned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned messy readings to (a store adopting) the given readings table."""
    root = scratch_path(spark, "readings")
    adopt_readings(spark, tables_dir, root)
    return append_cleaned_job(spark, read_raw_readings(spark, tables_dir), root)


def upsert_dirty_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned messy readings into (a store adopting) the given readings table."""
    root = scratch_path(spark, "readings")
    adopt_readings(spark, tables_dir, root)
    return upsert_dirty_job(spark, read_raw_readings(spark, tables_dir), root)
