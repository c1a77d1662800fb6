"""Whole jobs on a small tables folder, with every expected row worked out by hand.

All sites, feed answers and raw lines are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest

from airsift import schemas
from airsift.plans import feed, load


def at(hour, minute=0):
    return datetime.datetime(2026, 7, 1, hour, minute)


def body(**values) -> str:
    """A feed answer with one value per hour, such as ``h09=20``."""
    return json.dumps({"hourly": {"time": [f"2026-07-01T{h[1:]}:00" for h in values], "pm2_5": list(values.values())}})


@pytest.fixture
def tables(spark, scratch):
    sites = [(1, "Aba", 1.0, 1.0), (2, "Bem", 2.0, 2.0)]
    # Poll 1 reports a forecast hour for Aba and an old hour for Bem. In poll 2, Bem times out; its file lands twice.
    first = [
        (1, "Aba", 1, at(10), None, 200, body(h09=20, h10=21, h12=40), at(10, 5)),
        (1, "Bem", 1, at(10, 1), None, 200, body(h05=8, h06=None), at(10, 5)),
    ]
    second = [(2, "Aba", 1, at(11), None, 200, body(h11=10), at(13))]
    second += [(2, "Bem", i, at(11, i), "timeout", None, None, at(13)) for i in (1, 2, 3)]
    raw = [
        (1, 7, " aba ", "2026-07-01 03:00:00", "N/A"),
        (2, 8, "BEM", "1/7/2026 4:00", "600"),
        (3, 7, "aba", "2026-07-01 03:00:00", "5"),
    ]
    for name, rows, schema in (("sites", sites, schemas.SITES), ("responses", first + second + second, schemas.RESPONSES), ("raw_readings", raw, schemas.RAW_READINGS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hours_ahead_and_behind(spark, tables):
    assert rows(feed.future_live_readings(spark, tables)) == [(1, "Aba", at(12), at(10), 2.0, "40")]
    assert rows(feed.stale_live_readings(spark, tables)) == [(1, "Bem", at(5), at(10, 1), 5 + 1 / 60, "8")]


def test_landing_delays_and_copies(spark, tables):
    assert rows(feed.poll_landing_delays(spark, tables)) == [
        (1, at(10), at(10, 1), at(10, 5), 4.0, 1),
        (2, at(11), at(11, 3), at(13), 117.0, 2),
    ]


def test_alerts_and_warnings_per_site(spark, tables):
    assert rows(feed.alert_counts_by_site(spark, tables)) == [(1, "Aba", 1, 0, 2, 40.0, 1), (2, "Bem", 0, 1, 2, None, None)]


def test_readings_from_responses_and_raw_lines(spark, tables):
    assert rows(load.ingest_end_to_end(spark, tables)) == [
        (1, 1, "Aba", at(12), 40.0, 0, 0, "live"),
        (2, 2, "Bem", at(5), 8.0, 0, 0, "live"),
        (3, 1, "Aba", at(11), 10.0, 0, 0, "live"),
        (4, 7, "Aba", at(3), None, 1, 0, "dirty"),
        (5, 8, "Bem", at(4), 600.0, 0, 1, "dirty"),
    ]
