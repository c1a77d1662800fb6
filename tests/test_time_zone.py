"""Results do not depend on the session time zone, daylight-saving zones included."""

from __future__ import annotations

import pytest

import sql_check
from airsift.plans import cleaning, cleaning_sql, feed, feed_sql, reports, reports_sql

CASES = {
    "clean_dirty_readings": (cleaning.clean_dirty_readings, cleaning_sql.CLEAN_DIRTY_READINGS),
    "weekly_averages": (reports.weekly_averages, reports_sql.WEEKLY_AVERAGES),
    "daily_mean_breaches": (reports.daily_mean_breaches, reports_sql.DAILY_MEAN_BREACHES),
    "weekly_means_series": (reports.weekly_means_series, reports_sql.WEEKLY_MEANS_SERIES),
    "breach_episodes": (reports.breach_episodes, reports_sql.BREACH_EPISODES),
    "future_live_readings": (feed.future_live_readings, feed_sql.FUTURE_LIVE_READINGS),
}


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_under_a_daylight_saving_zone(new_york, small_dir, name):
    job, sql = CASES[name]
    _, rows = sql_check.rows_of_spark(job(new_york, small_dir))
    _, expected = sql_check.rows_of_sql(sql_check.duck_connection(small_dir), sql)
    assert not sql_check.differences(rows, expected)


def test_wall_clock_inside_a_spring_forward_gap_is_kept(new_york):
    import datetime

    from pyspark.sql import functions as F

    from airsift.functions.times import parse_feed_hour, parse_mixed_timestamp

    # 02:30 on 8 March 2026 does not exist in New York; as a zone-less reading it must stay 02:30.
    df = new_york.createDataFrame([("2026-03-08 02:30:00", "2026-03-08T02:00")], "t string, h string")
    row = df.select(parse_mixed_timestamp(F.col("t")).alias("t"), parse_feed_hour(F.col("h")).alias("h")).first()
    assert row.t == datetime.datetime(2026, 3, 8, 2, 30)
    assert row.h == datetime.datetime(2026, 3, 8, 2, 0)


def test_hours_across_a_clock_change(spark):
    """New York has no 02:00 on 8 March 2026; zone-less readings go on from hour to hour."""
    import datetime

    from airsift import schemas
    from airsift.operators import reports

    hours = [datetime.datetime(2026, 3, 8, h) for h in (1, 2, 3)]
    rows = [(i, i, "a", t, 20.0, 0, 0, "dirty") for i, t in enumerate(hours)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = reports.breach_episodes(spark.createDataFrame(rows, schemas.READINGS)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 1 and 3 in tuple(found[0])
