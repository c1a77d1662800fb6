"""Suspect readings and forecasts on small made-up histories."""

from __future__ import annotations

import datetime

from airsift import schemas
from airsift.operators import forecast, suspects
from airsift.sources.tables import read_readings, read_sites

ANCHOR = datetime.datetime(2026, 7, 8)


def readings(spark, rows):
    """rows: (city, time, value); made up for the test, with ids in order."""
    full = [(i, i, city, t, v, int(v is None), int(v is not None and v > 500), "dirty") for i, (city, t, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.READINGS)


def hours(n, start=ANCHOR - datetime.timedelta(days=21)):
    return [start + datetime.timedelta(hours=i) for i in range(n)]


def test_a_spike_is_suspect_only_where_it_is_unusual(spark):
    calm = [("calm", t, 10.0 + i % 3) for i, t in enumerate(hours(12))]
    busy = [("busy", t, 10.0 + 40 * (i % 3)) for i, t in enumerate(hours(12))]
    few = [("few", t, v) for t, v in zip(hours(9), [1.0] * 8 + [90.0])]
    spikes = [(city, ANCHOR - datetime.timedelta(days=20), 60.0) for city in ("calm", "busy")]
    found = suspects.suspect_readings(readings(spark, calm + busy + few + spikes)).collect()
    assert [(r.city, r.pm2_5, r.local_median, r.spread, r.readings) for r in found] == [("calm", 60.0, 11.0, 1.0, 13)]


def test_surroundings_end_after_the_given_days_and_cross_blocks(spark):
    week = datetime.timedelta(days=7)
    t = ANCHOR - datetime.timedelta(days=20)
    rows = [("a", t, 50.0), ("a", t, 50.0)] + [("a", t + week, 5.0)] * 5 + [("a", t - week, 5.0)] * 4
    near = suspects.suspect_readings(readings(spark, rows)).collect()
    # Both equal rows are returned; with no spread at all, any difference counts.
    assert [(r.id, r.local_median, r.spread, r.readings) for r in sorted(near)] == [(0, 5.0, 0.0, 11), (1, 5.0, 0.0, 11)]
    late = [("a", t + week + datetime.timedelta(microseconds=1), 5.0) if r[1] == t + week else r for r in rows]
    assert not suspects.suspect_readings(readings(spark, late)).collect()


def test_suspects_of_odd_rows(spark):
    times = hours(11)
    odd = [("a", None, 400.0), ("a", times[0], None), ("a", times[0], float("nan")), ("a", times[0], float("inf"))]
    assert not suspects.suspect_readings(readings(spark, [("a", t, 5.0) for t in times] + odd)).collect()
    assert not suspects.suspect_readings(readings(spark, [])).collect()
    unnamed = suspects.suspect_readings(readings(spark, [(None, t, 5.0) for t in times] + [(None, times[3], 6.0)])).collect()
    assert [(r.city, r.pm2_5) for r in unnamed] == [(None, 6.0)]


def sites(spark, *names):
    return spark.createDataFrame([(i, name, 0.0, 0.0) for i, name in enumerate(names, 1)], "site_order int, city string, lat double, lon double")


def test_forecasts_follow_the_daily_cycle_and_ignore_later_rows(spark):
    past = [(city, t, level * (1.0 + (t.hour >= 12))) for city, level in (("low", 10.0), ("high", 30.0)) for t in hours(21 * 24)]
    later = [("low", ANCHOR + datetime.timedelta(hours=i), 499.0) for i in range(24)]
    known = sites(spark, "low", "high", "new")
    found = forecast.forecast_readings(readings(spark, past + later), known, ANCHOR)
    rows = {(r.city, r.reading_time): r.forecast for r in found.collect()}
    assert len(rows) == 3 * 168 and min(t for _, t in rows) == ANCHOR and max(t for _, t in rows) == ANCHOR + datetime.timedelta(hours=167)
    for city, night in (("low", 10.0), ("high", 30.0), ("new", 20.0)):
        assert abs(rows[city, ANCHOR] - night) < 0.5
        assert abs(rows[city, ANCHOR + datetime.timedelta(hours=13)] - 2 * night) < 1
    assert sorted(found.collect()) == sorted(forecast.forecast_readings(readings(spark, past), known, ANCHOR).collect())


def test_forecasts_without_any_history(spark):
    found = forecast.forecast_readings(readings(spark, []), sites(spark, "a"), ANCHOR)
    assert {r.forecast for r in found.collect()} == {0.0}
    error = forecast.forecast_error(found, readings(spark, []), sites(spark, "a")).first()
    assert (error.readings, error.mean_abs_error) == (0, None)


def test_forecasts_beat_the_mean_of_each_site(spark, medium_dir):
    stored, known = read_readings(spark, medium_dir), read_sites(spark, medium_dir)
    error = forecast.forecast_error(forecast.forecast_readings(stored, known), stored, known).first()
    usable = forecast.usable_readings(stored, known).toPandas()
    past, later = (usable[part] for part in (usable.reading_time < ANCHOR, (usable.reading_time >= ANCHOR) & (usable.reading_time < ANCHOR + datetime.timedelta(days=7))))
    means = later.city.map(past.groupby("city").pm2_5.mean()).fillna(past.pm2_5.mean())
    assert error.readings == len(later)
    assert error.mean_abs_error <= 0.95 * (later.pm2_5 - means).abs().mean()
