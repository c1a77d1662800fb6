"""The hourly history of landed polls and the accuracy of their forecasts, on made-up responses."""

from __future__ import annotations

import datetime
import json

from airsift import schemas
from airsift.operators import feed, history
from airsift.streaming import jobs

DAY = datetime.datetime(2026, 7, 1)


def at(hour, minute=0):
    return DAY + datetime.timedelta(hours=hour, minutes=minute)


def response(poll, city, fetched, values, attempt=1, error=None):
    """A response with one value per hour from midnight on, written as given."""
    times = json.dumps([f"{at(h):%Y-%m-%dT%H:%M}" for h in range(len(values))])
    text = None if error else f'{{"note": "12.50, \\"1e2\\", [3]", "hourly": {{"time": {times}, "pm2_5": [{", ".join(values)}]}}}}'
    return (poll, city, attempt, fetched, error, None if error else 200, text, fetched)


def test_numbers_keep_their_spelling(spark):
    rows = [response(1, str(i), at(9), ["0", v]) for i, v in enumerate(["12.50", "1e2", "-0.0", "100", '"7.10"', '"x, 1.0"', "12.5E+01"])]
    live = feed.extract_live(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    assert [r.pm2_5 for r in sorted(live, key=lambda r: r.city)] == ["12.50", "1e2", "-0.0", "100", "7.10", "x, 1.0", "12.5E+01"]
    assert feed.attempt_outcomes(spark.createDataFrame(rows, schemas.RESPONSES)).filter("outcome = 'ok'").count() == 7


# Poll 2 is fetched before poll 1 and lands last; poll 3 holds gaps, a doubled hour and unusable values.
POLLS = {
    1: [response(1, "a", at(3), ["1.0", "2.0", "3.0", "4.0", "5.0"]), response(1, "b", at(3), ["600", "-1"])],
    3: [response(3, "a", at(5, 30), ["null", '"9.5"', '"x"', "8.04", "7.0", "6.0", "40.0", "41.0"]), response(3, "b", at(5), [], error="timeout")],
    2: [response(2, "a", at(2), ["11.0", "12.0", "13.0", "14.0"]), response(2, "b", at(2), ["20.0"], attempt=2), response(2, "b", at(1), [], error="timeout")],
}
HISTORY = {
    ("a", at(0), 1.0, 0, 1, 2), ("a", at(1), 9.5, 0, 3, 3), ("a", at(2), 3.0, 0, 1, 2), ("a", at(3), 8.04, 0, 3, 2),
    ("a", at(4), 7.0, 0, 3, 1), ("a", at(5), 6.0, 0, 3, 1), ("b", at(0), 600.0, 1, 1, 2),
}


def test_last_poll_in_poll_order_decides_each_hour(spark, scratch):
    for name, polls in {"1": [1], "2": [3, 1], "3": [2], "4": [2]}.items():
        rows = [r for p in polls for r in POLLS[p]]
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        jobs.hourly_history_stream(spark, f"{scratch}/landing/*", f"{scratch}/history", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    stored = lambda: set(map(tuple, jobs.read_hourly_history(spark, f"{scratch}/history").collect()))
    assert stored() == HISTORY
    jobs.compact_hourly_history(spark, f"{scratch}/history")
    assert stored() == HISTORY


def test_an_hour_given_twice_counts_at_its_last_place(spark):
    body = '{"hourly": {"time": ["2026-07-01T01:00", "2026-07-01T00:00", "2026-07-01T01:00", "2026-07-01T01:00"], "pm2_5": [9, 1, 2, null]}}'
    rows = spark.createDataFrame([(1, "a", 1, at(5), None, 200, body, at(5))], schemas.RESPONSES)
    assert {(r.reading_time, r.pm2_5) for r in history.hourly_values(rows).collect()} == {(at(0), 1.0), (at(1), 2.0)}


def test_forecasts_are_compared_with_later_values(spark):
    responses = spark.createDataFrame([r for p in POLLS.values() for r in p], schemas.RESPONSES)
    values = history.hourly_values(responses)
    found = history.forecast_accuracy(values, history.reported_hours(values, responses)).collect()
    # 5.0 against 7.0 and 14.0 against 8.04; the hours of 40.0 and 41.0 were never reported later.
    assert {tuple(r) for r in found} == {(1, 2, 4.0, 2.0)}


def test_begun_hours_count_and_halves_round_away_from_zero(spark):
    values = spark.createDataFrame(
        [(1, "a", at(0, 59), at(2), 1.0), (1, "b", at(1), at(2), 1.0), (2, "b", at(1), at(2), 501.0), (1, "c", at(1, 59), at(2), 1.1)],
        "poll_id long, city string, fetched_at timestamp_ntz, reading_time timestamp_ntz, pm2_5 double",
    )
    later = spark.createDataFrame([("a", at(2), 1.25), ("b", at(2), 1.0), ("c", at(2), 1.2)], "city string, reading_time timestamp_ntz, pm2_5 double")
    assert {tuple(r) for r in history.forecast_accuracy(values, later).collect()} == {(2, 1, 0.3, -0.3), (1, 2, 0.1, -0.1)}
