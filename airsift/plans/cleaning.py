"""Cleaning jobs over the messy readings table."""

from pyspark.sql import DataFrame, SparkSession

from airsift import schemas
from airsift.operators import cleaning
from airsift.session import scratch_path, stage
from airsift.sources import csv_files, store
from airsift.sources.tables import read_raw_readings


def clean_dirty_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned, flagged row per reading id of the messy readings table.

    The run also writes the rows as CSV and prints what cleaning removed and flagged.
    """
    raw = read_raw_readings(spark, tables_dir)
    cleaned = write_cleaned(spark, raw, scratch_path(spark, "cleaned-csv"))
    n = cleaning.cleaning_summary(raw, cleaned=cleaned).first()
    print(f"removed {n['duplicates_removed']} repeated ids, kept {n['cleaned_rows']} rows: {n['missing_count']} missing, {n['outlier_count']} outliers")
    return cleaned


def write_cleaned(spark: SparkSession, raw: DataFrame, output_root: str) -> DataFrame:
    """Clean ``raw`` once, replace the cleaned CSV output at ``output_root`` and return the rows."""
    cleaned = stage(cleaning.clean_readings(raw), "cleaned")
    csv_files.write_csv(spark, cleaned, output_root)
    return cleaned


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids removed, rows kept, and kept rows flagged missing or outlier."""
    return cleaning.cleaning_summary(read_raw_readings(spark, tables_dir))


def quarantine_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the messy readings that contradict the line kept for their id, as the quarantine table holds them."""
    return quarantine_job(spark, read_raw_readings(spark, tables_dir), scratch_path(spark, "quarantine"))


def quarantine_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the quarantine table at ``root`` with the conflicting lines of ``raw`` and return it."""
    store.commit(spark, root, cleaning.conflicting_lines(raw))
    return store.read_table(spark, root, schemas.CONFLICTING_LINES)


def clean_file(spark: SparkSession, raw_csv_path: str, output_root: str) -> DataFrame:
    """Clean a landed CSV of raw readings and replace the cleaned CSV output at ``output_root``.

    Returns the cleaning summary of this run.
    """
    raw = csv_files.read_raw_csv(spark, raw_csv_path)
    return cleaning.cleaning_summary(raw, cleaned=write_cleaned(spark, raw, output_root))
