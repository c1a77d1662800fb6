"""Every query with expected-result SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

import sql_check
from airsift.plans import (
    cleaning,
    cleaning_sql,
    export,
    feed,
    feed_sql,
    load,
    load_sql,
    reports,
    reports_sql,
    streams,
    upkeep,
    upkeep_sql,
)

CASES = {
    "clean_dirty_readings": (cleaning.clean_dirty_readings, cleaning_sql.CLEAN_DIRTY_READINGS),
    "cleaning_summary": (cleaning.cleaning_summary, cleaning_sql.CLEANING_SUMMARY),
    "breaches": (reports.breaches, reports_sql.BREACHES),
    "valid_readings": (reports.valid_readings, reports_sql.VALID_READINGS),
    "weekly_averages": (reports.weekly_averages, reports_sql.WEEKLY_AVERAGES),
    "worsening_sites": (reports.worsening_sites, reports_sql.WORSENING_SITES),
    "trend_labels": (reports.trend_labels, reports_sql.TREND_LABELS),
    "site_averages": (reports.site_averages, reports_sql.SITE_AVERAGES),
    "site_ranking": (reports.site_ranking, reports_sql.SITE_RANKING),
    "site_ranking_export": (reports.site_ranking_export, reports_sql.SITE_RANKING_EXPORT),
    "data_quality": (reports.data_quality, reports_sql.DATA_QUALITY),
    "load_summary": (reports.load_summary, reports_sql.LOAD_SUMMARY),
    "daily_mean_breaches": (reports.daily_mean_breaches, reports_sql.DAILY_MEAN_BREACHES),
    "breach_summary_by_site": (reports.breach_summary_by_site, reports_sql.BREACH_SUMMARY_BY_SITE),
    "weekly_means_series": (reports.weekly_means_series, reports_sql.WEEKLY_MEANS_SERIES),
    "site_scorecard": (reports.site_scorecard, reports_sql.SITE_SCORECARD),
    "site_hourly_profile": (reports.site_hourly_profile, reports_sql.SITE_HOURLY_PROFILE),
    "breach_episodes": (reports.breach_episodes, reports_sql.BREACH_EPISODES),
    "site_data_gaps": (reports.site_data_gaps, reports_sql.SITE_DATA_GAPS),
    "stale_live_readings": (feed.stale_live_readings, feed_sql.STALE_LIVE_READINGS),
    "feed_hourly_history": (streams.feed_hourly_history, feed_sql.FEED_HOURLY_HISTORY),
    "forecast_accuracy": (feed.forecast_accuracy, feed_sql.FORECAST_ACCURACY),
    "quarantine_conflicts": (cleaning.quarantine_conflicts, cleaning_sql.QUARANTINE_CONFLICTS),
    "compare_sources": (reports.compare_sources, reports_sql.COMPARE_SOURCES),
    "site_correlation": (reports.site_correlation, reports_sql.SITE_CORRELATION),
    "reflag_readings": (upkeep.reflag_readings, upkeep_sql.REFLAG_READINGS),
    "reconcile_readings": (upkeep.reconcile_readings, upkeep_sql.RECONCILE_READINGS),
    "load_with_quarantine": (upkeep.load_with_quarantine, upkeep_sql.LOAD_WITH_QUARANTINE),
    "sync_live_readings": (upkeep.sync_live_readings, upkeep_sql.SYNC_LIVE_READINGS),
    "suspect_readings": (reports.suspect_readings, reports_sql.SUSPECT_READINGS),
    "risk_briefing": (reports.risk_briefing, upkeep_sql.RISK_BRIEFING),
    "poll_landing_delays": (feed.poll_landing_delays, feed_sql.POLL_LANDING_DELAYS),
    "classify_responses": (feed.classify_responses, feed_sql.CLASSIFY_RESPONSES),
    "resolve_attempts": (feed.resolve_attempts, feed_sql.RESOLVE_ATTEMPTS),
    "extract_live": (feed.extract_live, feed_sql.EXTRACT_LIVE),
    "failed_sites": (feed.failed_sites, feed_sql.FAILED_SITES),
    "fetch_summary": (feed.fetch_summary, feed_sql.FETCH_SUMMARY),
    "future_live_readings": (feed.future_live_readings, feed_sql.FUTURE_LIVE_READINGS),
    "site_outage_runs": (feed.site_outage_runs, feed_sql.SITE_OUTAGE_RUNS),
    "monitor_once": (feed.monitor_once, feed_sql.MONITOR_ONCE),
    "monitor_log_lines": (feed.monitor_log_lines, feed_sql.MONITOR_LOG_LINES),
    "alert_counts_by_site": (feed.alert_counts_by_site, feed_sql.ALERT_COUNTS_BY_SITE),
    "load_readings": (load.load_readings, load_sql.LOAD_READINGS),
    "ingest_end_to_end": (load.ingest_end_to_end, load_sql.INGEST_END_TO_END),
    "append_cleaned_readings": (load.append_cleaned_readings, load_sql.APPEND_CLEANED_READINGS),
    "upsert_dirty_readings": (load.upsert_dirty_readings, load_sql.UPSERT_DIRTY_READINGS),
    "export_dashboard": (export.export_dashboard, load_sql.EXPORT_DASHBOARD),
    "monitor_polls": (streams.monitor_polls, feed_sql.MONITOR_POLLS),
    "stream_live_readings": (streams.stream_live_readings, feed_sql.STREAM_LIVE_READINGS),
    "new_breach_alerts": (streams.new_breach_alerts, feed_sql.NEW_BREACH_ALERTS),
    "breach_notifications": (streams.breach_notifications, feed_sql.BREACH_NOTIFICATIONS),
    "append_poll_history": (streams.append_poll_history, load_sql.APPEND_POLL_HISTORY),
    "stream_clean_readings": (streams.stream_clean_readings, cleaning_sql.CLEAN_DIRTY_READINGS),
    "stream_data_quality": (streams.stream_data_quality, reports_sql.STREAM_DATA_QUALITY),
}

ORDERED = {"breaches", "site_ranking", "site_ranking_export", "data_quality", "site_scorecard", "monitor_log_lines", "risk_briefing"}


@pytest.fixture(scope="module")
def duck(small_dir):
    return sql_check.duck_connection(small_dir)


# DuckDB type names and the Spark types they must come out as.
DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "DATE": "date",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, small_dir, duck, name):
    job, sql = CASES[name]
    result = job(spark, small_dir)
    columns, rows = sql_check.rows_of_spark(result)
    sql_columns, sql_rows = sql_check.rows_of_sql(duck, sql)
    assert columns == sql_columns
    spark_types = [f.dataType.simpleString() for f in result.schema.fields]
    assert spark_types == [DUCK_TO_SPARK.get(str(t), str(t)) for t in duck.sql(sql).types]
    assert not sql_check.differences(rows, sql_rows)
    if name in ORDERED and name != "breaches":
        assert rows == sql_rows
    if name == "breaches":
        values = [r[2] for r in rows]
        assert values == sorted(values, reverse=True)
