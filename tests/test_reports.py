"""Reports on small hand-built readings tables: boundaries, ties, rounding and empty weeks."""

from __future__ import annotations

import datetime

from airsift import schemas
from airsift.operators import reports

ANCHOR = datetime.datetime(2024, 1, 31)


def readings(spark, rows):
    """rows: (city, time, value, is_missing, is_outlier[, source]); ids are numbered here."""
    full = []
    for i, r in enumerate(rows, start=1):
        city, t, v, missing, outlier = r[:5]
        source = r[5] if len(r) > 5 else "dirty"
        full.append((i, i, city, t, v, missing, outlier, source))
    return spark.createDataFrame(full, schemas.READINGS)


def day(d, h=0, m=0):
    return datetime.datetime(2024, 1, d, h, m)


def test_breaches_strictly_above_and_highest_first(spark):
    df = readings(spark, [("a", day(1), 15.0, 0, 0), ("a", day(2), 15.1, 0, 0), ("a", day(3), 5000.0, 0, 1), ("a", day(4), None, 1, 0)])
    assert [r.pm2_5 for r in reports.breaches(df).collect()] == [5000.0, 15.1]


def test_week_boundaries(spark):
    df = readings(spark, [
        ("a", day(16, 23, 59), 100.0, 0, 0), ("a", day(17), 10.0, 0, 0), ("a", day(24), 20.0, 0, 0),
        ("a", datetime.datetime(2024, 2, 9), 40.0, 0, 0), ("a", None, 99.0, 0, 0),
    ])
    row = reports.weekly_averages(df, ANCHOR).first()
    assert (row.avg_this_week, row.avg_last_week) == (30.0, 10.0)


def test_rounded_means_decide_the_trend(spark):
    df = readings(spark, [
        ("same", day(20), 20.01, 0, 0), ("same", day(25), 20.04, 0, 0),
        ("worse", day(20), 20.0, 0, 0), ("worse", day(25), 20.1, 0, 0),
        ("old", day(2), 30.0, 0, 0),
        ("flagged", day(25), None, 1, 0),
    ])
    labels = {r.city: r.trend for r in reports.trend_labels(df, ANCHOR).collect()}
    assert labels == {"same": "Better or same", "worse": "Worse", "old": "Insufficient data"}
    assert [r.city for r in reports.worsening_sites(df, ANCHOR).collect()] == ["worse"]


def test_ranks_use_unrounded_means(spark):
    df = readings(spark, [("a", day(1), 30.0, 0, 0), ("b", day(1), 30.0, 0, 0), ("c", day(1), 20.04, 0, 0), ("d", day(1), 20.01, 0, 0), ("e", day(1), 7.0, 1, 0)])
    got = [(r.city, r.avg_pm2_5, r.rank_byavg, r.denserank_byavg) for r in reports.site_ranking(df).collect()]
    assert got == [("a", 30.0, 1, 1), ("b", 30.0, 1, 1), ("c", 20.0, 3, 2), ("d", 20.0, 4, 3)]


def test_quality_counts_every_row(spark):
    rows = [("a", day(1), 10.0, 0, 0)] * 15 + [("a", day(1), None, 1, 0)] + [("a", day(1), 600.0, 0, 1, "live")]
    quality = {(r.city, r.source): r for r in reports.data_quality(readings(spark, rows)).collect()}
    assert quality[("a", "dirty")].pct_missing == 6.3 and quality[("a", "dirty")].total_readings == 16
    assert quality[("a", "live")].pct_outlier == 100.0


def test_daily_means_and_weekly_series(spark):
    df = readings(spark, [
        ("a", day(1, 1), 10.0, 0, 0), ("a", day(1, 2), 20.1, 0, 0), ("a", day(2), 14.9, 0, 0),
        ("a", day(10), 30.0, 0, 0), ("a", day(24), 12.0, 0, 0),
    ])
    daily = {(r.day.day, r.daily_mean, r.readings) for r in reports.daily_mean_breaches(df).collect()}
    assert daily == {(1, 15.1, 2), (10, 30.0, 1)}
    series = {r.week_start: (r.avg_pm2_5, r.readings, r.change) for r in reports.weekly_means_series(df, ANCHOR).collect()}
    assert series == {
        datetime.datetime(2023, 12, 27): (15.0, 3, None),
        datetime.datetime(2024, 1, 10): (30.0, 1, None),
        datetime.datetime(2024, 1, 24): (12.0, 1, None),
    }


def test_load_summary_counts_exact_sources(spark):
    df = readings(spark, [("a", day(1), 1.0, 0, 0, "live"), ("a", day(1), 1.0, 0, 0, "dirty"), ("a", day(1), 1.0, 0, 0, "Live")])
    assert reports.load_summary(df).first().asDict() == {"live_rows": 1, "dirty_rows": 1, "total_rows": 3}


def test_percentiles_are_within_their_rank_bound(spark, medium_dir):
    from pyspark.sql import functions as F

    from airsift.sources.tables import read_readings

    table = read_readings(spark, medium_dir)
    approx = {r.city: r for r in reports.approx_site_percentiles(table).collect()}
    valid = table.filter("is_missing = 0 AND is_outlier = 0 AND pm2_5 IS NOT NULL")
    values = {}
    for r in valid.groupBy("city").agg(F.sort_array(F.collect_list("pm2_5")).alias("v")).collect():
        values[r.city] = r.v
    assert set(values) == set(approx)
    import math

    for city, vs in values.items():
        n = len(vs)
        assert approx[city].n == n
        for q, got in ((0.5, approx[city].p50), (0.95, approx[city].p95)):
            rank, err = math.ceil(q * n), math.ceil(0.01 * n)
            assert got in vs
            assert sum(1 for v in vs if v <= got) >= rank - err
            assert sum(1 for v in vs if v < got) <= rank + err - 1


def test_scorecard_lines(spark):
    """Ranks count cities outside the registry; a city without valid readings has no rank or trend."""
    df = readings(spark, [
        ("a", day(20), 10.0, 0, 0), ("a", day(25), 20.0, 0, 0), ("a", day(25), 5000.0, 0, 1),
        ("b", day(25), 12.0, 0, 0), ("b", day(26), None, 1, 0),
        ("c", day(25), None, 1, 0), ("elsewhere", day(25), 99.0, 0, 0), ("e", day(25), None, 0, 0),
    ])
    sites = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")], "site_order int, city string")
    assert [tuple(r) for r in reports.site_scorecard(df, sites, ANCHOR).collect()] == [
        (1, "a", 15.0, 2, 20.0, 10.0, "Worse", 3, 0, 1, 0.0),
        (2, "b", 12.0, 3, 12.0, None, "Insufficient data", 2, 1, 0, 50.0),
        (3, "c", None, None, None, None, None, 1, 1, 0, 100.0),
        (4, "d", None, None, None, None, None, 0, 0, 0, None),
        (5, "e", None, 4, None, None, "Insufficient data", 1, 0, 0, 0.0),
    ]


def test_breach_summary_lines(spark):
    df = readings(spark, [
        ("a", day(1), 15.0, 0, 0), ("a", day(2), 15.1, 0, 0), ("a", day(3), 600.0, 0, 1),
        ("a", day(4), 20.0, 0, 0, "live"), ("b", day(5), None, 1, 0),
    ])
    assert sorted(tuple(r) for r in reports.breach_summary_by_site(df).collect()) == [
        ("a", "dirty", 2, 1, 600.0, day(3)),
        ("a", "live", 1, 0, 20.0, day(4)),
    ]


def test_hourly_profile_and_gaps(spark):
    df = readings(spark, [
        ("a", day(1, 5), 10.0, 0, 0), ("a", day(2, 5, 30), 11.0, 0, 0), ("a", day(2, 6), 7.0, 0, 0),
        ("a", day(2, 7), 900.0, 0, 1), ("a", None, 3.0, 0, 0),
    ])
    assert sorted(tuple(r) for r in reports.site_hourly_profile(df).collect()) == [("a", 5, 10.5, 2), ("a", 6, 7.0, 1)]
    assert [tuple(r) for r in reports.site_data_gaps(df, 23).collect()] == [("a", day(1, 6), day(2, 4), 23)]
    assert reports.site_data_gaps(df).isEmpty()


def test_sources_are_compared_by_shared_hour(spark):
    df = readings(spark, [
        # Live 10.05 rounds to 10.1 and cleaned 10.25 to 10.3; two cleaned values make one hourly mean.
        ("a", day(1, 1, 10), 10.05, 0, 0, "live"), ("a", day(1, 1), 10.2, 0, 0), ("a", day(1, 1, 59), 10.3, 0, 0),
        ("a", day(1, 2), 20.0, 0, 0, "live"), ("a", day(1, 2), 19.9, 0, 0),
        # Hours of one source, unusable values and other cities' hours don't count.
        ("a", day(1, 3), 50.0, 0, 0, "live"), ("a", day(1, 3), 50.0, 0, 1), ("a", day(1, 4), 50.0, 0, 0), ("a", day(1, 3), float("inf"), 0, 0),
        ("b", day(1, 3), 50.0, 0, 0), ("b", None, 50.0, 0, 0, "live"), ("b", day(1, 5), None, 1, 0, "live"), ("b", day(1, 5), 1.0, 0, 0),
    ])
    # Means of the rounded means: 15.05 and 15.1; the difference is 0.15.
    assert [tuple(r) for r in reports.compare_sources(df).collect()] == [("a", 2, 15.1, 15.1, 0.2)]


def test_neighbours_and_their_correlation(spark):
    sites = spark.createDataFrame(
        [(1, "a", 0.0, 179.9), (2, "b", 0.0, -179.9), (3, "c", 8.9, 179.9), (4, "d", 10.0, 0.0), (5, "e", 89.9, 0.0), (6, "f", 89.9, 180.0)], schemas.SITES
    )
    values = {"a": [1.0, 2.0, 3.0, 9.0], "b": [2.0, 4.0, 6.0], "c": [5.0, 5.0, 5.0], "e": [1.0]}
    df = readings(spark, [(city, day(1, h), v, 0, 0, "live" if h % 2 else "dirty") for city, series in values.items() for h, v in enumerate(series)])
    found = {(r.city_a, r.city_b): (r.distance_km, r.shared_hours, r.correlation) for r in reports.site_correlation(df, sites).collect()}
    # Pairs across the date line and the pole are near; a site whose means never change has no correlation.
    assert found == {("a", "b"): (22.2, 3, 1.0), ("a", "c"): (989.6, 3, None), ("b", "c"): (989.9, 3, None), ("e", "f"): (22.2, 0, None)}
    assert {(r.city_a, r.city_b) for r in reports.neighbours(sites, radius_km=30).collect()} == {("a", "b"), ("e", "f")}
