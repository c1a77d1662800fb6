"""Jobs that check and correct the stored readings table.

The ``*_job`` functions take the table's folder; the two-argument functions adopt a tables folder's readings as a new
table under the session's shared folder and run the same job on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import schemas, settings
from airsift.operators import cleaning, conform, history, upkeep
from airsift.plans import load
from airsift.session import scratch_path, stage
from airsift.sources import store
from airsift.sources.tables import read_live_staged, read_raw_readings, read_readings, read_responses, read_sites


def _adopted(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_path(spark, "readings")
    load.adopt_readings(spark, tables_dir, root)
    return root


def reflag_job(spark: SparkSession, root: str, outlier_threshold: float = settings.OUTLIER_THRESHOLD) -> DataFrame:
    """Apply the value rules to the stored table again; returns the changed rows, new and old.

    A table that already follows the rules is not written.
    """
    ruled = upkeep.with_rules(load.read_stored(spark, root), outlier_threshold)
    values = ["pm2_5", "is_missing", "is_outlier"]
    changed = stage(
        ruled.filter("changed").select("id", *[F.col(f"new_{c}").alias(c) for c in values], *[F.col(c).alias(f"old_{c}") for c in values]), "reflagged"
    )
    if not changed.isEmpty():
        table = ruled.select(*[F.col(f"new_{c}").alias(c) if c in values else c for c in schemas.READINGS_COLUMNS])
        store.commit(spark, root, conform.enforce_schema(table))
    return changed


def reflag_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose value or flags break the rules, as they were and as they are after correction."""
    return reflag_job(spark, _adopted(spark, tables_dir))


def reconcile_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading ids that the stored table has lost, altered, doubled or not from the raw file; prints how many of each."""
    cleaned = cleaning.clean_readings(read_raw_readings(spark, tables_dir))
    found = stage(upkeep.reconcile(read_readings(spark, tables_dir), cleaned), "reconciled")
    counts = {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}
    print("reading ids " + ", ".join(f"{s}: {counts.get(s, 0)}" for s in ("not stored", "not in file", "altered", "doubled")))
    return found


def load_with_quarantine_job(spark: SparkSession, live_staged: DataFrame, raw: DataFrame, sites: DataFrame, root: str, quarantine_root: str) -> DataFrame:
    """Rebuild the table at ``root`` from lines that name a site; returns the others, as the quarantine keeps them.

    A null in a required column of the rest, or an absent one, fails the job before either table changes.
    """
    table = load.build_from_staged(live_staged, raw.filter(~upkeep.names_no_site()), sites)
    bad = stage(upkeep.unusable_lines(raw), "unusable-lines")
    table = load.replace_table(spark, table, root)
    store.commit(spark, quarantine_root, bad)
    print(f"loaded {table.filter(F.col('source') == settings.SOURCE_DIRTY).count()} readings, set {bad.count()} lines aside")
    return store.read_table(spark, quarantine_root, bad.schema)


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that name no site, set aside while the others are loaded."""
    run = scratch_path(spark, "load")
    tables = read_live_staged(spark, tables_dir), read_raw_readings(spark, tables_dir), read_sites(spark, tables_dir)
    return load_with_quarantine_job(spark, *tables, f"{run}/readings", f"{run}/quarantine")


def sync_live_job(spark: SparkSession, hours: DataFrame, root: str) -> DataFrame:
    """Merge the hourly history ``hours`` into the stored live readings, in one commit; returns the whole table."""
    current = load.read_stored(spark, root)
    matched = upkeep.matched_live(current, hours)
    new = stage(upkeep.missing_live(current, hours, load.next_id(current)), "missing-live")
    unlike = ~(F.col("pm2_5").eqNullSafe(F.col("_value")) & (F.col("is_missing") == 0) & (F.col("is_outlier") == F.col("_flag")))
    corrected = matched.filter(F.col("_value").isNotNull() & unlike).count()
    inserted = new.count()
    if corrected or inserted:
        store.commit(spark, root, conform.enforce_schema(upkeep.corrected_live(matched).unionByName(new)))
    print(f"corrected {corrected} live readings, inserted {inserted}")
    return load.read_stored(spark, root)


def sync_live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table with its live rows corrected and completed from all hours that the feed reported."""
    responses = read_responses(spark, tables_dir)
    hours = history.hourly_history(history.reported_hours(history.hourly_values(responses), responses))
    return sync_live_job(spark, stage(hours, "hourly-history"), _adopted(spark, tables_dir))
