"""Cleaning the messy readings: keep-first de-duplication, flags, idempotence, CSV round trip."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from airsift import schemas
from airsift.operators import cleaning
from airsift.sources import csv_files
from airsift.sources.tables import read_raw_readings

# Raw lines as typed by hand; made up for the test, with the defects the landed files carry.
RAW = [
    (1, 7, "  pune ", "2024-02-03 04:00:00", "N/A"),
    (2, 8, "PUNE", "03/02/2024 04:00", "15.0"),
    (3, 9, "pimpri-chinchwad", "31/02/2024 10:00", "5000.0"),
    (4, 7, "Pune", "2024-02-03 05:00:00", "42.0"),
    (5, 10, None, "unknown", "-1"),
    (6, 11, "\tsector 9a\t", None, "0"),
    (7, 8, "Pune", "2024-02-03 06:00:00", "16.0"),
    (8, 12, "x", "2024-02-03 04:00:00", "inf"),
]


def raw_frame(spark):
    return spark.createDataFrame(RAW, schemas.RAW_READINGS)


def test_first_line_per_id_wins_whatever_its_quality(spark):
    rows = {r.reading_id: r for r in cleaning.clean_readings(raw_frame(spark)).collect()}
    assert sorted(rows) == [7, 8, 9, 10, 11, 12]
    assert rows[7].is_missing and rows[7].pm2_5 is None and rows[7].city == "Pune"
    assert rows[8].pm2_5 == 15.0 and not rows[8].is_outlier and rows[8].reading_time == datetime.datetime(2024, 2, 3, 4)
    assert rows[9].is_outlier and rows[9].reading_time is None and rows[9].city == "Pimpri-Chinchwad"
    assert rows[10].city is None and rows[10].is_missing and not rows[10].is_outlier
    assert rows[11].pm2_5 == 0.0 and rows[11].city == "Sector 9A"
    assert rows[12].pm2_5 == float("inf") and rows[12].is_outlier


def test_flags_are_never_both_set(spark, medium_dir):
    cleaned = cleaning.clean_readings(read_raw_readings(spark, medium_dir))
    assert cleaned.filter(F.col("is_missing") & F.col("is_outlier")).count() == 0
    assert cleaned.filter(F.col("is_missing").isNull() | F.col("is_outlier").isNull()).count() == 0


def test_summary_counts_reconcile(spark):
    summary = cleaning.cleaning_summary(raw_frame(spark)).first()
    assert summary.asDict() == {"duplicates_removed": 2, "cleaned_rows": 6, "missing_count": 2, "outlier_count": 2}


def test_cleaning_twice_changes_nothing(spark, small_dir):
    once = cleaning.clean_readings(read_raw_readings(spark, small_dir), keep_order=True)
    as_text = once.select(
        "ingest_seq",
        "reading_id",
        "city",
        F.date_format("reading_time", "yyyy-MM-dd HH:mm:ss").alias("reading_time"),
        F.col("pm2_5").cast("string").alias("pm2_5"),
    )
    twice = cleaning.clean_readings(as_text)
    first = once.drop("ingest_seq")
    assert first.exceptAll(twice).count() == 0 and twice.exceptAll(first).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    raw = read_raw_readings(spark, small_dir)
    a = cleaning.clean_readings(raw)
    b = cleaning.clean_readings(raw.repartition(13, "city"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_padding_order_and_nulls(spark, scratch, tmp_path):
    # A made-up landed CSV with padded names, a blank value and a repeated id.
    path = tmp_path / "landed.csv"
    path.write_text(
        "reading_id,city,reading_time,pm2_5\n"
        "1,  pune ,2024-02-03 04:00:00,\n"
        "2,PUNE,03/02/2024 04:00,15.0\n"
        "1,Pune,2024-02-03 05:00:00,42.0\n"
    )
    raw = csv_files.read_raw_csv(spark, str(path))
    rows = raw.orderBy("ingest_seq").collect()
    assert [r.city for r in rows] == ["  pune ", "PUNE", "Pune"]
    assert rows[0].pm2_5 is None
    cleaned = cleaning.clean_readings(raw)
    csv_files.write_csv(spark, cleaned, scratch)
    back = csv_files.read_written_csv(spark, scratch, schemas.CLEANED_READINGS)
    assert sorted(back.collect()) == sorted(cleaned.collect())
    kept = {r.reading_id: r for r in back.collect()}
    assert kept[1].is_missing and kept[1].city == "Pune"


def test_conflicting_lines_are_told_from_rewritten_ones(spark):
    # Made-up lines: kept ones first, then repeats that agree once cleaned, and repeats that don't.
    rows = [
        (1, 7, "pune", "2024-02-03 04:00:00", "N/A"), (2, 8, "Agra", "03/02/2024 04:00", "15.0"), (3, 9, "Agra", None, "1"),
        (4, 7, " PUNE ", "03/02/2024 04:00", "--"), (5, 8, "agra", "2024-2-3 4:0:0", "1.5e1"), (6, 9, "agra", "unknown", "1.0"),
        (7, 7, "Pune", "2024-02-03 04:00:00", "12.0"), (8, 7, "Pune", "2024-02-03 04:00:00", "12.0"), (9, 8, "Agra", "03/02/2024 05:00", "-1"), (10, 9, None, None, "1"),
    ]
    found = cleaning.conflicting_lines(spark.createDataFrame(rows, schemas.RAW_READINGS)).collect()
    four, five = datetime.datetime(2024, 2, 3, 4), datetime.datetime(2024, 2, 3, 5)
    assert sorted(map(tuple, found)) == [
        (7, 7, 1, "Pune", four, 12.0, True), (8, 7, 1, "Pune", four, 12.0, True), (9, 8, 2, "Agra", five, None, False), (10, 9, 3, None, None, 1.0, False),
    ]


def test_placeholder_words_in_csv_files_are_no_values(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("reading_id,city,reading_time,pm2_5\n1,Pune,n/a,NULL\n2,Nan,,nan\n3,NA,None, NA\n")
    rows = csv_files.read_raw_csv(spark, str(tmp_path)).drop("ingest_seq").collect()
    assert [tuple(r) for r in rows] == [(1, "Pune", None, None), (2, "Nan", None, None), (3, None, None, " NA")]
