"""Dashboard exports: the four report CSVs written from the stored readings table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airsift import settings
from airsift.operators import reports
from airsift.session import scratch_path
from airsift.sources import csv_files
from airsift.sources.tables import read_readings

EXPORT_SUMMARY = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def dashboard_reports(readings: DataFrame, anchor: datetime.datetime = settings.TREND_ANCHOR) -> dict[str, DataFrame]:
    """The four exported reports, keyed by export name."""
    return {
        "breaches": reports.breaches(readings),
        # Its aggregate runs spread out, not in the one task that writes the file.
        "trend": reports.trend_labels(readings, anchor).repartition(1),
        "ranking": reports.site_ranking_export(readings),
        "data_quality": reports.data_quality(readings),
    }


def export_job(
    spark: SparkSession, readings: DataFrame, out_dir: str, anchor: datetime.datetime = settings.TREND_ANCHOR
) -> DataFrame:
    """Replace the four CSV exports under ``out_dir`` and return their row counts.

    Each report is its own scan of the table with only its columns and filter, which costs less
    than caching the whole table for all four. Each count is taken from the export as written
    (a scan of the output, not of the input), so it is exactly what a reader will see.
    The per-site reports are small and written as one file each; breaches keep their
    partitions, whose file order follows the sort.
    """
    counts = []
    for name, report in dashboard_reports(readings, anchor).items():
        root = f"{out_dir}/{name}"
        csv_files.write_csv(spark, report, root, single_file=name != "breaches")
        counts.append((name, csv_files.read_written_csv(spark, root, report.schema).count()))
    return spark.createDataFrame(counts, EXPORT_SUMMARY)


def export_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard exports of the given readings table and report their row counts."""
    return export_job(spark, read_readings(spark, tables_dir), scratch_path(spark, "dashboard"))
