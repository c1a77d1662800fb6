"""Streaming jobs over poll files landing one by one: stream equals batch, replays add nothing."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airsift import schemas
from airsift.operators import cleaning, feed, monitor
from airsift.sources import store
from airsift.streaming import jobs

T0 = datetime.datetime(2026, 7, 1, 10, 0)


def poll_rows(poll, values, hours_late=0):
    """One poll's responses (made up for the test): site -> value, or None for a timeout."""
    fetched = T0 + datetime.timedelta(hours=poll)
    landed = fetched + datetime.timedelta(minutes=5, hours=hours_late)
    rows = []
    for city, value in values.items():
        if value is None:
            rows += [(poll, city, a, fetched, "timeout", None, None, landed) for a in (1, 2, 3)]
        else:
            text = json.dumps({"hourly": {"time": ["2026-07-01T09:00", "2026-07-01T10:00"], "pm2_5": [1.0, value]}})
            rows.append((poll, city, 1, fetched, None, 200, text, landed))
    return rows


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.parquet(f"{folder}/{name}")


def sites_frame(spark):
    return spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0), (3, "c", 0.0, 0.0)], schemas.SITES)


POLLS = {
    1: {"a": 40.0, "b": 10.0, "c": None},
    2: {"a": 41.0, "b": 16.0},
    3: {"a": None, "b": None, "c": None},
    4: {"a": 10.0, "b": 14.0, "c": 15.0},
    5: {"a": 50.0, "b": 20.0, "c": 30.0},
}


def test_monitor_stream_equals_batch_and_replays_add_nothing(spark, scratch):
    landing, sites = f"{scratch}/landing", sites_frame(spark)
    log, checkpoint = f"{scratch}/events", f"{scratch}/checkpoint"
    for poll in (1, 2):
        land(spark, landing, f"poll-{poll}", poll_rows(poll, POLLS[poll]))
    lines_root = f"{scratch}/lines"
    jobs.monitor_stream(spark, f"{landing}/*", sites, log, checkpoint, trigger=None, lines_root=lines_root).awaitTermination()
    first_lines = [r.value for r in jobs.read_log_lines(spark, lines_root).collect()]
    assert first_lines[0] == "WARNING — could not fetch a reading for c this poll"
    assert "ALERT — a PM2.5 = 40.0 exceeds 15.0 µg/m³ threshold" in first_lines
    # Poll 1 lands a second time, poll 4 lands late (after poll 5), then a restart drains the rest.
    land(spark, landing, "poll-1-again", poll_rows(1, POLLS[1]))
    for poll in (3, 5, 4):
        land(spark, landing, f"poll-{poll}", poll_rows(poll, POLLS[poll], hours_late=3 if poll == 4 else 0))
    jobs.monitor_stream(spark, f"{landing}/*", sites, log, checkpoint, trigger=None).awaitTermination()
    streamed = store.read_table(spark, log, schemas.MONITOR_EVENTS)
    everything = spark.createDataFrame([r for p in POLLS for r in poll_rows(p, POLLS[p])], schemas.RESPONSES)
    batch = monitor.monitor_events(everything, sites).select(*monitor.EVENT_COLUMNS)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    alerts = sorted((r.poll_id, r.city) for r in streamed.filter("level = 'ALERT'").collect())
    assert alerts == [(1, "a"), (2, "a"), (2, "b"), (5, "a"), (5, "b"), (5, "c")]
    quiet = sorted((r.poll_id, r.sites_reporting) for r in streamed.filter("level = 'OK'").collect())
    assert quiet == [(3, 0), (4, 3)]


def test_new_breach_history_judges_late_polls_in_poll_order(spark, scratch):
    landing = f"{scratch}/landing"
    for poll in (1, 2, 3, 5, 4):
        land(spark, landing, f"poll-{poll}", poll_rows(poll, POLLS[poll]))
        jobs.site_values_stream(
            spark, f"{landing}/*", f"{scratch}/history", f"{scratch}/cp", trigger=None, alerts_root=f"{scratch}/alerts"
        ).awaitTermination()
    got = sorted((r.poll_id, r.city) for r in jobs.new_breaches_from_history(spark, f"{scratch}/history").collect())
    # a breaches in 1 and 2 (2 is not new), fails in 3, is below in 4, breaches anew in 5.
    assert got == [(1, "a"), (2, "b"), (5, "a"), (5, "b"), (5, "c")]
    # The log holds each alert once, whichever batch showed it.
    logged = store.read_table(spark, f"{scratch}/alerts", schemas.BREACH_ALERTS)
    assert sorted((r.poll_id, r.city) for r in logged.collect()) == got


def test_messages_name_new_breaches_and_recoveries_once(spark, scratch):
    landing = f"{scratch}/landing"
    # Poll 4 lands after poll 5, and poll 2 lands again; every run restarts from the checkpoint.
    for name, poll in (("1", 1), ("2", 2), ("3", 3), ("5", 5), ("4", 4), ("2-again", 2)):
        land(spark, landing, f"poll-{name}", poll_rows(poll, POLLS[poll]))
        jobs.site_values_stream(spark, f"{landing}/*", f"{scratch}/history", f"{scratch}/cp", trigger=None, outbox_root=f"{scratch}/outbox").awaitTermination()
    got = sorted(tuple(r) for r in jobs.notifications_from_history(spark, f"{scratch}/history").collect())
    assert got == [(1, 1, "a", 0, None), (2, 1, "b", 0, None), (4, 0, None, 2, "a, b"), (5, 3, "a, b, c", 0, None)]
    outbox = [tuple(r) for r in store.read_table(spark, f"{scratch}/outbox", schemas.BREACH_NOTIFICATIONS).collect()]
    # Before poll 4 was known, only c was new in poll 5.
    assert sorted(outbox, key=str) == sorted([*got, (5, 1, "c", 0, None)], key=str)


def test_live_stream_and_poll_history(spark, scratch):
    landing, sites = f"{scratch}/landing", sites_frame(spark)
    for poll in (1, 2):
        land(spark, landing, f"poll-{poll}", poll_rows(poll, POLLS[poll]))
    jobs.live_readings_stream(spark, f"{landing}/*", f"{scratch}/live", f"{scratch}/cp1", trigger=None).awaitTermination()
    land(spark, landing, "poll-2-again", poll_rows(2, POLLS[2]))
    jobs.live_readings_stream(spark, f"{landing}/*", f"{scratch}/live", f"{scratch}/cp1", trigger=None).awaitTermination()
    live = store.read_table(spark, f"{scratch}/live", schemas.LIVE_READINGS)
    everything = spark.createDataFrame(poll_rows(1, POLLS[1]) + poll_rows(2, POLLS[2]), schemas.RESPONSES)
    assert sorted(live.collect()) == sorted(feed.extract_live(everything).collect())

    table = f"{scratch}/readings"
    seed = spark.createDataFrame([(41, 1, "a", None, 1.0, 0, 0, "dirty")], schemas.READINGS)
    store.commit(spark, table, seed)
    jobs.poll_history_stream(spark, f"{landing}/*", sites, table, f"{scratch}/cp2", trigger=None).awaitTermination()
    rows = store.read_table(spark, table, schemas.READINGS).filter("source = 'live'").orderBy("id").collect()
    assert [(r.id, r.city, r.source_reading_id) for r in rows] == [(42, "a", 1), (43, "b", 2), (44, "a", 1), (45, "b", 2)]


def test_clean_stream_keeps_first_line_across_batches(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up raw lines: id 2 reappears with a better value in a later file, id 3 twice in one file.
    files = [
        [(1, 1, "pune", "2024-02-03 04:00:00", "10.0"), (2, 2, "pune", "2024-02-03 05:00:00", "N/A")],
        [(3, 2, "pune", "2024-02-03 05:00:00", "42.0"), (4, 3, "a", None, "1"), (5, 3, "b", None, "2")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.RAW_READINGS).coalesce(1).write.parquet(f"{landing}/part-{i}")
        jobs.clean_readings_stream(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/cp", trigger=None).awaitTermination()
    out = store.read_table(spark, f"{scratch}/out", schemas.CLEANED_READINGS)
    everything = spark.createDataFrame([r for f in files for r in f], schemas.RAW_READINGS)
    assert sorted(out.collect()) == sorted(cleaning.clean_readings(everything).collect())
    kept = {r.reading_id: r for r in out.collect()}
    assert kept[2].is_missing and kept[3].city == "A"


def test_quality_stream_matches_batch_counts(spark, scratch, small_dir):
    from airsift.operators import reports
    from airsift.sources.tables import read_readings

    table = read_readings(spark, small_dir)
    landing = f"{scratch}/landing"
    halves = table.randomSplit([0.5, 0.5], seed=7)
    for i, half in enumerate(halves):
        half.write.parquet(f"{landing}/part-{i}")
        jobs.data_quality_stream(spark, f"{landing}/*", f"{scratch}/q", f"{scratch}/cp", trigger=None).awaitTermination()
    streamed = store.read_table(spark, f"{scratch}/q", schemas.DATA_QUALITY)
    batch = reports.data_quality(table)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.agg(F.sum("total_readings")).first()[0] == table.count()


def test_restart_without_new_files_changes_nothing(spark, scratch, small_dir):
    from airsift.sources.tables import read_readings

    landing = f"{scratch}/landing"
    read_readings(spark, small_dir).write.parquet(f"{landing}/part-0")
    for _ in range(2):
        jobs.data_quality_stream(spark, f"{landing}/*", f"{scratch}/q", f"{scratch}/cp", trigger=None).awaitTermination()
    counts = store.read_table(spark, f"{scratch}/q", schemas.DATA_QUALITY)
    assert counts.agg(F.sum("total_readings")).first()[0] == read_readings(spark, small_dir).count()

    sites = sites_frame(spark)
    land(spark, f"{scratch}/polls", "poll-1", poll_rows(1, POLLS[1]))
    for _ in range(2):
        jobs.monitor_stream(spark, f"{scratch}/polls/*", sites, f"{scratch}/events", f"{scratch}/cp2", trigger=None).awaitTermination()
    events = store.read_table(spark, f"{scratch}/events", schemas.MONITOR_EVENTS)
    assert events.count() == monitor.monitor_events(spark.createDataFrame(poll_rows(1, POLLS[1]), schemas.RESPONSES), sites).count()


def test_first_landing_after_a_month_counts_and_relanding_does_not(spark, scratch):
    landing, sites = f"{scratch}/landing", sites_frame(spark)
    run = lambda: jobs.monitor_stream(spark, f"{landing}/*", sites, f"{scratch}/events", f"{scratch}/cp", trigger=None).awaitTermination()
    land(spark, landing, "poll-1000", poll_rows(1000, POLLS[1]))
    run()
    land(spark, landing, "poll-1", poll_rows(1, POLLS[2]))
    run()
    land(spark, landing, "poll-1-again", poll_rows(1, POLLS[2], hours_late=2000))
    run()
    events = store.read_table(spark, f"{scratch}/events", schemas.MONITOR_EVENTS)
    assert sorted(r.city for r in events.filter("poll_id = 1 AND level = 'ALERT'").collect()) == ["a", "b"]


def test_poll_history_survives_outage_crash_and_other_writers(spark, scratch, monkeypatch):
    landing, sites, table = f"{scratch}/landing", sites_frame(spark), f"{scratch}/readings"
    run = lambda: jobs.poll_history_stream(spark, f"{landing}/*", sites, table, f"{scratch}/cp", trigger=None).awaitTermination()
    commit = store.commit

    def commit_and_die(*args, **kwargs):
        commit(*args, **kwargs)
        raise RuntimeError("the driver is lost between the table commit and the checkpoint")

    commit(spark, table, spark.createDataFrame([(41, 1, "a", None, 1.0, 0, 0, "dirty")], schemas.READINGS))
    land(spark, landing, "poll-3", poll_rows(3, POLLS[3]))
    run()
    land(spark, landing, "poll-4", poll_rows(4, POLLS[4]))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(store, "commit", commit_and_die)
        run()
    commit(spark, table, spark.createDataFrame([(99, 2, "b", None, 1.0, 0, 0, "dirty")], schemas.READINGS), mode=store.APPEND)
    run()
    land(spark, landing, "poll-2", poll_rows(2, POLLS[2]))
    run()
    rows = store.read_table(spark, table, schemas.READINGS).orderBy("id").collect()
    assert [(r.id, r.city) for r in rows] == [(41, "a"), (42, "a"), (43, "b"), (44, "c"), (99, "b"), (100, "a"), (101, "b")]


def test_clean_stream_reads_only_the_ids_of_its_ranges(spark, scratch):
    line = lambda seq, i: (seq, i, "pune", "2024-02-03 04:00:00", "1.0")
    far = 5 * jobs.ID_RANGE
    for name, ids in enumerate([[1, 2, far], [3, 4], [far + 1, 2, 2]]):
        spark.createDataFrame([line(10 * name + i, x) for i, x in enumerate(ids)], schemas.RAW_READINGS).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        jobs.clean_readings_stream(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    kept = store.read_table(spark, f"{scratch}/out", schemas.CLEANED_READINGS).collect()
    assert sorted(r.reading_id for r in kept) == [1, 2, 3, 4, far, far + 1]
    infos = store.commit_infos(spark, f"{scratch}/out")
    assert [sorted(i["id_ranges"]) for i in infos] == [[0, 5], [0], [5]]
    near = spark.createDataFrame([(far + 9,)], "reading_id long")
    assert sorted(r.reading_id for r in jobs.seen_ids(near, infos).collect()) == [far, far + 1]


def test_clean_stream_takes_more_tasks_for_a_larger_batch(spark, scratch, monkeypatch):
    lines = [(i, i % 50, "pune", "2024-02-03 04:00:00", str(i)) for i in range(60)]
    spark.createDataFrame(lines, schemas.RAW_READINGS).coalesce(1).write.parquet(f"{scratch}/landing/0")
    keep_first, tasks = jobs.cleaning.keep_first_per_id, []
    monkeypatch.setattr(jobs, "TASK_LINES", 5)
    monkeypatch.setattr(jobs.cleaning, "keep_first_per_id", lambda rows: tasks.append(rows.rdd.getNumPartitions()) or keep_first(rows))
    jobs.clean_readings_stream(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    assert tasks == [12]
    kept = store.read_table(spark, f"{scratch}/out", schemas.CLEANED_READINGS).collect()
    assert sorted((r.reading_id, r.pm2_5) for r in kept) == [(i, float(i)) for i in range(50)]
