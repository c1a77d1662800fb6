"""Checks and corrections of the stored readings table, on small made-up tables."""

from __future__ import annotations

import datetime

import pytest

from airsift import schemas
from airsift.operators import cleaning, upkeep
from airsift.plans import load
from airsift.plans import upkeep as jobs
from airsift.sources import store
from airsift.sources.tables import read_raw_readings

T = datetime.datetime(2026, 7, 1, 4)


def stored(spark, root, rows):
    store.commit(spark, root, spark.createDataFrame(rows, schemas.READINGS))


def table(spark, root):
    return sorted(map(tuple, load.read_stored(spark, root).collect()))


def test_flags_are_corrected_once(spark, scratch):
    nan = float("nan")
    rows = [(1, 1, "a", T, 501.0, 0, 0, "dirty"), (2, 2, "a", None, -1.0, 0, 0, "live"), (3, 3, "b", T, 500.0, 0, 0, "dirty"), (4, 4, "b", T, nan, 0, 1, "dirty"), (5, 5, "b", T, None, 1, 0, "dirty")]
    stored(spark, scratch, rows)
    changed = sorted(map(tuple, jobs.reflag_job(spark, scratch).collect()))
    assert [r[:4] for r in changed] == [(1, 501.0, 0, 1), (2, None, 1, 0), (4, None, 1, 0)] and changed[1][4:] == (-1.0, 0, 0)
    assert table(spark, scratch) == [(1, 1, "a", T, 501.0, 0, 1, "dirty"), (2, 2, "a", None, None, 1, 0, "live"), rows[2], (4, 4, "b", T, None, 1, 0, "dirty"), rows[4]]
    assert jobs.reflag_job(spark, scratch).collect() == [] and store.latest_version(spark, scratch) == 1
    assert [r.id for r in jobs.reflag_job(spark, scratch, outlier_threshold=499.0).collect()] == [3]


def test_stored_rows_are_reconciled_with_the_file(spark):
    raw = spark.createDataFrame([(i, i, "pune", "2026-07-01 04:00:00", "1.0") for i in range(1, 6)], schemas.RAW_READINGS)
    row = lambda i, value=1.0, source="dirty": (i, i, "Pune", T, value, 0, 0, source)
    rows = [row(1), row(2, 2.0), row(3), row(3), row(4, source="live"), row(5), row(5, 3.0), row(6), row(6)]
    found = upkeep.reconcile(spark.createDataFrame(rows, schemas.READINGS), cleaning.clean_readings(raw))
    assert sorted(map(tuple, found.collect())) == [(2, "altered", 1), (3, "doubled", 2), (4, "not stored", 0), (5, "altered", 2), (6, "not in file", 2)]


def test_lines_without_a_site_are_set_aside(spark, scratch):
    lines = [(1, 7, " N/A\t", "x", "1"), (2, 7, "pune", None, "2"), (3, 7, "agra", None, "3"), (4, 8, None, None, None), (5, 9, "Nan", None, "4")]
    raw = spark.createDataFrame(lines, schemas.RAW_READINGS)
    live, sites = spark.createDataFrame([], schemas.LIVE_STAGED), spark.createDataFrame([], schemas.SITES)
    for _ in range(2):
        found = jobs.load_with_quarantine_job(spark, live, raw, sites, f"{scratch}/readings", f"{scratch}/quarantine")
        assert sorted(map(tuple, found.collect())) == [(*lines[0], 2), (*lines[3], None)]
        assert [r[:5] for r in table(spark, f"{scratch}/readings")] == [(1, 7, "Pune", None, 2.0), (2, 9, "Nan", None, 4.0)]


def test_files_without_a_required_column_are_refused(spark, scratch):
    spark.createDataFrame([(1, 7, "x", "1")], "ingest_seq long, reading_id long, reading_time string, pm2_5 string").write.parquet(f"{scratch}/raw_readings.parquet")
    with pytest.raises(ValueError, match="city"):
        read_raw_readings(spark, scratch)


def test_live_rows_are_synced_with_the_history(spark, scratch):
    hour = lambda h: T + datetime.timedelta(hours=h)
    rows = [(4, 1, "b", T, 9.0, 0, 0, "live"), (5, 1, "b", T, None, 1, 0, "live"), (6, 2, "b", T, 9.0, 0, 0, "dirty"), (7, 2, "b", None, 9.0, 0, 0, "live")]
    stored(spark, scratch, rows)
    hours = spark.createDataFrame([("b", T, 600.0, 1), ("b", hour(1), 2.0, 0), ("É", T, 3.0, 0), ("a", hour(2), 4.0, 0)], "city string, reading_time timestamp_ntz, pm2_5 double, is_outlier int")
    expected = [
        (4, 1, "b", T, 600.0, 0, 1, "live"), (5, 1, "b", T, 600.0, 0, 1, "live"), rows[2], rows[3],
        (8, 1, "a", hour(2), 4.0, 0, 0, "live"), (9, 2, "b", hour(1), 2.0, 0, 0, "live"), (10, 3, "É", T, 3.0, 0, 0, "live"),
    ]
    for _ in range(2):
        assert sorted(map(tuple, jobs.sync_live_job(spark, hours, scratch).collect())) == expected
    assert store.latest_version(spark, scratch) == 1
