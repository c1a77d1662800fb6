"""Feed extraction: payload outcomes, retries, failed sites and poll summaries."""

from __future__ import annotations

import datetime
import json

from airsift import schemas
from airsift.operators import feed, polls

T0 = datetime.datetime(2026, 7, 1, 10, 0)
LANDED = datetime.datetime(2026, 7, 1, 10, 5)


def body(times, values) -> str:
    return json.dumps({"latitude": 1.0, "hourly": {"time": times, "pm2_5": values}})


def response(poll, city, attempt, text=None, error=None, status=200, minute=0):
    return (poll, city, attempt, T0 + datetime.timedelta(minutes=minute), error, None if error else status, text, LANDED)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def outcomes(spark, rows):
    return {(r.city, r.attempt): (r.outcome, r.retryable) for r in feed.attempt_outcomes(frame(spark, rows)).collect()}


def test_payload_cases(spark):
    # Feed bodies made up for the test, one per case of the payload rules.
    rows = [
        response(1, "a", 1, body(["t1", "t2", "t3"], [1, 2.5, None])),
        response(1, "b", 1, body(["t1"], [0])),
        response(1, "c", 1, body(["t1", "t2", "t3"], [1, 2])),
        response(1, "d", 1, body(["t1"], [1, None])),
        response(1, "e", 1, body(["t1", "t2"], [9, "x"])),
        response(1, "f", 1, body([], [1])),
        response(1, "g", 1, json.dumps({"hourly": None})),
        response(1, "h", 1, json.dumps([{"hourly": {"time": ["t1"], "pm2_5": [3.0]}}])),
        response(1, "i", 1, '{"hourly": {"time": ["t1"'),
        response(1, "j", 1, "<html>busy</html>", status=503),
        response(1, "k", 1, None, error="timeout"),
        response(1, "l", 1, ""),
        response(1, "m", 1, json.dumps({"hourly": {"time": ["t1"]}})),
        response(1, "n", 1, "null"),
        response(1, "o", 1, body(["t1"], [1]) + " done"),
    ]
    live = {r.city: (r.reading_time, r.pm2_5) for r in feed.extract_live(frame(spark, rows)).collect()}
    assert live == {"a": ("t2", "2.5"), "b": ("t1", "0"), "c": ("t3", "2"), "e": ("t2", "x")}
    got = outcomes(spark, rows)
    assert got[("d", 1)] == ("all_null", False)
    assert got[("f", 1)] == ("no_data", False)
    assert got[("g", 1)] == ("no_data", False)
    assert got[("h", 1)] == ("malformed", False)
    assert got[("i", 1)] == ("malformed", False)
    assert got[("j", 1)] == ("http_error", True)
    assert got[("k", 1)] == ("timeout", True)
    assert got[("l", 1)] == ("malformed", False)
    assert got[("m", 1)] == ("no_data", False)
    assert got[("n", 1)] == ("malformed", False)
    assert got[("o", 1)] == ("malformed", False)


def test_quoted_value_is_text_not_number(spark):
    rows = [response(1, "a", 1, body(["t1", "t2"], [9, "41.5"])), response(1, "b", 1, body(["t1"], [41.5]))]
    resolved = {r.city: r for r in feed.resolve_attempts(frame(spark, rows)).collect()}
    assert resolved["a"].pm2_5 == "41.5" and resolved["a"].value_is_number is False
    assert resolved["b"].pm2_5 == "41.5" and resolved["b"].value_is_number is True


def test_retries_decide_by_first_final_attempt(spark):
    good = body(["t1"], [20.0])
    rows = [
        response(1, "a", 1, None, error="timeout"),
        response(1, "a", 2, good, minute=1),
        response(1, "b", 1, None, error="timeout"),
        response(1, "b", 2, None, error="connection_error"),
        response(1, "b", 3, "<html/>", status=503),
        response(1, "b", 4, good, minute=3),
        response(1, "c", 1, "not json"),
        response(1, "c", 2, good),
        response(1, "c", 2, good),
    ]
    resolved = {r.city: r for r in feed.resolve_attempts(frame(spark, rows)).collect()}
    assert (resolved["a"].outcome, resolved["a"].attempt, resolved["a"].attempts) == ("ok", 2, 2)
    assert resolved["a"].fetched_at == T0 + datetime.timedelta(minutes=1)
    assert (resolved["b"].outcome, resolved["b"].attempt, resolved["b"].attempts) == ("exhausted", None, 3)
    assert (resolved["c"].outcome, resolved["c"].attempt, resolved["c"].attempts) == ("malformed", 1, 1)


def test_failed_sites_include_absent_ones_and_summaries_reconcile(spark):
    sites = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0), (3, "c", 0.0, 0.0)], schemas.SITES)
    good = body(["t1"], [20.0])
    rows = [
        response(1, "a", 1, good),
        response(1, "b", 1, None, error="timeout"),
        response(2, "c", 1, good, minute=60),
        response(3, "a", 1, good, minute=120),
        response(3, "b", 1, good, minute=120),
        response(3, "c", 1, good, minute=120),
    ]
    responses = frame(spark, rows)
    failed = {(r.poll_id, r.city): r.reason for r in polls.failed_sites(responses, sites).collect()}
    assert failed == {(1, "b"): "exhausted", (1, "c"): "absent", (2, "a"): "absent", (2, "b"): "absent"}
    summary = {r.poll_id: r for r in polls.fetch_summary(responses, sites).collect()}
    assert (summary[1].succeeded, summary[1].failed, summary[1].failed_sites) == (1, 2, "b, c")
    assert (summary[2].succeeded, summary[2].failed, summary[2].failed_sites) == (1, 2, "a, b")
    assert (summary[3].succeeded, summary[3].failed, summary[3].failed_sites) == (3, 0, None)
    runs = {(r.city, r.first_poll_id): (r.last_poll_id, r.failed_polls) for r in polls.site_outage_runs(responses, sites).collect()}
    assert runs == {("a", 2): (2, 1), ("b", 1): (2, 2), ("c", 1): (1, 1)}


def test_site_with_no_rows_in_any_poll_fails_every_poll(spark):
    sites = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "z", 0.0, 0.0)], schemas.SITES)
    rows = [response(p, "a", 1, body(["t1"], [1.0]), minute=p) for p in (1, 2, 3)]
    failed = sorted((r.poll_id, r.city, r.reason) for r in polls.failed_sites(frame(spark, rows), sites).collect())
    assert failed == [(1, "z", "absent"), (2, "z", "absent"), (3, "z", "absent")]


def test_successes_plus_failures_equal_the_registry(spark, medium_dir):
    from airsift.sources.tables import read_responses, read_sites

    sites = read_sites(spark, medium_dir)
    summary = polls.fetch_summary(read_responses(spark, medium_dir), sites).collect()
    n = sites.count()
    assert summary and all(r.succeeded + r.failed == n for r in summary)


def test_monitor_cycle_for_a_poll_with_no_rows(spark):
    from airsift.plans.feed import monitor_once_job

    sites = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.0)], schemas.SITES)
    rows = [response(1, "a", 1, body(["t1"], [40.0]))]
    events = monitor_once_job(spark, frame(spark, rows), sites, poll_id=99, echo=False).collect()
    got = sorted((e.level, e.city, e.sites_reporting) for e in events)
    assert got == [("OK", None, 0), ("WARNING", "a", 0), ("WARNING", "b", 0)]
    latest = monitor_once_job(spark, frame(spark, rows), sites, echo=False).collect()
    assert sorted((e.level, e.city, e.pm2_5) for e in latest) == [("ALERT", "a", 40.0), ("WARNING", "b", None)]


def test_site_with_only_late_attempts_is_exhausted(spark):
    rows = [response(1, "a", 4, body(["t1"], [20.0])), response(1, "b", 1, body(["t1"], [20.0]))]
    resolved = {r.city: (r.outcome, r.attempt, r.attempts) for r in feed.resolve_attempts(frame(spark, rows)).collect()}
    assert resolved == {"a": ("exhausted", None, 0), "b": ("ok", 1, 1)}
    assert {r.city for r in feed.extract_live(frame(spark, rows)).collect()} == {"b"}
