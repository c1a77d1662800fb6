"""CSV sinks: the staged live snapshot and the dashboard exports."""

from __future__ import annotations

import datetime
import glob
import json

from airsift import schemas
from airsift.plans import export
from airsift.plans.cleaning import write_cleaned
from airsift.plans.feed import extract_live_job, monitor_log_lines_job, monitor_once_job, write_live_snapshot_job
from airsift.sources import csv_files, store

T0 = datetime.datetime(2026, 7, 1, 10, 0)


def responses(spark, polls):
    """Made-up poll responses: poll -> {site: value or None for a timeout}."""
    rows = []
    for poll, sites in polls.items():
        fetched = T0 + datetime.timedelta(hours=poll)
        for city, value in sites.items():
            if value is None:
                rows.append((poll, city, 1, fetched, "timeout", None, None, fetched))
            else:
                text = json.dumps({"hourly": {"time": ["2026-07-01T10:00"], "pm2_5": [value]}})
                rows.append((poll, city, 1, fetched, None, 200, text, fetched))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_live_snapshot_written_only_when_a_site_succeeded(spark, scratch):
    assert write_live_snapshot_job(spark, responses(spark, {1: {"a": 20.0, "b": None}}), scratch)
    first = csv_files.read_written_csv(spark, scratch, schemas.LIVE_STAGED).collect()
    assert [(r.city, r.pm2_5) for r in first] == [("a", "20.0")]
    # The latest poll is a full outage: nothing is written and the previous snapshot stays.
    assert not write_live_snapshot_job(spark, responses(spark, {1: {"a": 20.0}, 2: {"a": None, "b": None}}), scratch)
    assert csv_files.read_written_csv(spark, scratch, schemas.LIVE_STAGED).collect() == first


def test_dashboard_csvs_have_headers_plain_times_and_empty_nulls(spark, small_dir, scratch):
    from airsift.sources.tables import read_readings

    counts = {r.report: r.rows for r in export.export_job(spark, read_readings(spark, small_dir), scratch).collect()}
    assert set(counts) == {"breaches", "trend", "ranking", "data_quality"}
    _, folders = store.current_folders(spark, f"{scratch}/breaches")
    lines = []
    for path in sorted(glob.glob(folders[0].replace("file:", "") + "/part-*.csv")):
        with open(path, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    header = "city,reading_time,pm2_5,is_outlier,source"
    assert lines[0] == header and sum(1 for line in lines if line != header) == counts["breaches"]
    times = [line.split(",")[1] for line in lines[1:] if line != header and line.split(",")[1]]
    assert times and all(len(t) == 19 and t[10] == " " for t in times)
    _, trend_folders = store.current_folders(spark, f"{scratch}/trend")
    with open(glob.glob(trend_folders[0].replace("file:", "") + "/part-*.csv")[0], encoding="utf-8") as handle:
        trend_lines = handle.read().splitlines()
    assert trend_lines[0] == "city,avg_this_week,avg_last_week,trend"
    insufficient = [line for line in trend_lines if line.endswith("Insufficient data")]
    assert all(",," in line for line in insufficient)
    again = {r.report: r.rows for r in export.export_job(spark, read_readings(spark, small_dir), scratch).collect()}
    assert again == counts


def registry(spark, *cities):
    return spark.createDataFrame([(i + 1, c, 0.0, 0.0) for i, c in enumerate(cities)], "site_order int, city string, lat double, lon double")


def test_extraction_stages_the_latest_poll_and_reports_failures(spark, scratch, capsys):
    polls = responses(spark, {1: {"a": 20.0, "b": None}, 2: {"a": 7.0, "b": 8.0}})
    live = extract_live_job(spark, polls, registry(spark, "a", "b", "c"), scratch)
    assert sorted((r.poll_id, r.city, r.pm2_5) for r in live.collect()) == [(1, "a", "20.0"), (2, "a", "7.0"), (2, "b", "8.0")]
    staged = csv_files.read_written_csv(spark, f"{scratch}/snapshot", schemas.LIVE_STAGED)
    assert sorted((r.city, r.pm2_5) for r in staged.collect()) == [("a", "7.0"), ("b", "8.0")]
    report = store.read_table(spark, f"{scratch}/report", schemas.FETCH_SUMMARY)
    assert sorted(tuple(r) for r in report.collect()) == [(1, 1, 2, "b, c"), (2, 2, 1, "c")]
    assert "2 polls: 3 readings, 3 failures; snapshot written" in capsys.readouterr().out


def test_monitor_cycle_appends_its_events_and_echoes_them(spark, scratch, capsys):
    polls = responses(spark, {1: {"a": 20.0}, 2: {"a": 40.0}})
    for _ in range(2):
        events = monitor_once_job(spark, polls, registry(spark, "a", "b"), log_root=scratch)
        assert sorted((r.poll_id, r.level, r.city) for r in events.collect()) == [(2, "ALERT", "a"), (2, "WARNING", "b")]
    assert store.read_table(spark, scratch, schemas.MONITOR_EVENTS).count() == 4
    assert "could not fetch a reading for b this poll" in capsys.readouterr().out


def test_log_lines_are_kept_as_text_and_echoed(spark, scratch, capsys):
    lines = monitor_log_lines_job(spark, responses(spark, {1: {"a": 20.0}, 2: {"a": 4.0}}), registry(spark, "a", "b"), scratch)
    expected = [
        "WARNING — could not fetch a reading for b this poll",
        "ALERT — a PM2.5 = 20.0 exceeds 15.0 µg/m³ threshold",
        "WARNING — could not fetch a reading for b this poll",
        "OK — no city exceeded 15.0 µg/m³ this poll",
    ]
    assert [r.line for r in lines.collect()] == expected
    assert capsys.readouterr().out.splitlines()[-4:] == expected
    written = store.read_table(spark, scratch, spark.createDataFrame([], "value string").schema)
    assert sorted(r.value for r in written.collect()) == sorted(expected)


def test_cleaned_rows_are_written_as_csv(spark, scratch):
    # Made-up raw lines.
    raw = spark.createDataFrame([(1, 7, " pune", "2024-02-03 04:00:00", "10.0"), (2, 7, "pune", None, "1")], schemas.RAW_READINGS)
    cleaned = write_cleaned(spark, raw, scratch).collect()
    assert [(r.reading_id, r.city, r.pm2_5) for r in cleaned] == [(7, "Pune", 10.0)]
    assert csv_files.read_written_csv(spark, scratch, schemas.CLEANED_READINGS).collect() == cleaned
