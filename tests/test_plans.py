"""Physical plans: no Python UDFs, filters and columns pushed into the scan, no one-task windows over readings."""

from __future__ import annotations

import contextlib
import io

import pytest

from airsift.plans import cleaning, feed, reports


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


REPORTS = [
    reports.breaches, reports.weekly_averages, reports.site_ranking, reports.data_quality,
    reports.daily_mean_breaches, reports.weekly_means_series, reports.site_scorecard,
    reports.breach_summary_by_site, reports.approx_site_percentiles,
]


@pytest.mark.parametrize("job", REPORTS + [cleaning.clean_dirty_readings, feed.extract_live, feed.classify_responses])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_breach_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(reports.breaches(spark, small_dir))
    assert "PushedFilters: [IsNotNull(pm2_5), GreaterThan(pm2_5,15.0)]" in text
    assert "ReadSchema: struct<city:string,reading_time:timestamp_ntz,pm2_5:double,is_outlier:int,source:string>" in text


def test_valid_row_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(reports.site_averages(spark, small_dir))
    assert "EqualTo(is_missing,0)" in text and "EqualTo(is_outlier,0)" in text
    assert "ReadSchema: struct<city:string,pm2_5:double,is_missing:int,is_outlier:int>" in text


@pytest.mark.parametrize("job", [reports.site_ranking, reports.weekly_means_series, reports.site_scorecard])
def test_windows_run_over_aggregates(spark, small_dir, job):
    """Every Window sits above an aggregate, so it sees one row per city (or city and week)."""
    text = plan_text(job(spark, small_dir))
    for line_no, line in enumerate(text.splitlines()):
        if "Window [" in line or line.strip().startswith("Window "):
            below = "\n".join(text.splitlines()[line_no:])
            assert "HashAggregate" in below or "SortAggregate" in below or "ObjectHashAggregate" in below


def test_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    text = plan_text(reports.data_quality(spark, small_dir))
    assert "partial_count" in text and "partial_sum" in text


def test_scorecard_reads_the_readings_once(spark, small_dir):
    text = plan_text(reports.site_scorecard(spark, small_dir))
    assert text.count("/readings.parquet") == 1


def test_response_bodies_are_not_shuffled(spark, small_dir):
    lines = plan_text(feed.classify_responses(spark, small_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("body" in line for line in lines[: exchange + 2])
