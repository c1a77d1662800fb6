"""Streaming jobs run over a tables folder: drain what has landed, stop, return the result.

Each run takes a new folder under the session's shared folder for its checkpoint and output.
The continuous forms are in :mod:`airsift.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift import schemas
from airsift.plans.load import adopt_readings
from airsift.session import scratch_path
from airsift.sources import store
from airsift.sources.tables import landed_glob, read_sites
from airsift.streaming import jobs


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def monitor_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor events of every landed poll, as appended to the event log.

    The run also appends the events' log lines to a text log beside the event log and echoes
    them to the console.
    """
    run = scratch_path(spark, "monitor")
    query = jobs.monitor_stream(
        spark,
        landed_glob(tables_dir, "responses"),
        read_sites(spark, tables_dir),
        f"{run}/events",
        f"{run}/checkpoint",
        trigger=None,
        echo=True,
        lines_root=f"{run}/lines"
    )
    _drain(query)
    return store.read_table(spark, f"{run}/events", schemas.MONITOR_EVENTS)


def stream_live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading per site for each landed poll, as the stream appended them."""
    run = scratch_path(spark, "live")
    query = jobs.live_readings_stream(spark, landed_glob(tables_dir, "responses"), f"{run}/live", f"{run}/checkpoint", trigger=None)
    _drain(query)
    return store.read_table(spark, f"{run}/live", schemas.LIVE_READINGS)


def append_poll_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live rows the poll-history stream appended to (a store adopting) the readings table."""
    run = scratch_path(spark, "history")
    root = f"{run}/readings"
    adopt_readings(spark, tables_dir, root)
    query = jobs.poll_history_stream(
        spark, landed_glob(tables_dir, "responses"), read_sites(spark, tables_dir), root, f"{run}/checkpoint", trigger=None
    )
    _drain(query)
    return store.read_since(spark, root, schemas.READINGS, first_version=1)


def new_breach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-breach alerts over every landed poll, from the per-site history the stream keeps.

    The stream also appends each alert to an event log beside that history.
    """
    run = scratch_path(spark, "breaches")
    query = jobs.site_values_stream(spark, landed_glob(tables_dir, "responses"), f"{run}/history", f"{run}/checkpoint", trigger=None, alerts_root=f"{run}/alerts")
    _drain(query)
    return jobs.new_breaches_from_history(spark, f"{run}/history")


def breach_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per poll that names the sites newly in breach and those that recovered; the stream also sends each to an outbox."""
    run = scratch_path(spark, "notifications")
    query = jobs.site_values_stream(spark, landed_glob(tables_dir, "responses"), f"{run}/history", f"{run}/checkpoint", trigger=None, outbox_root=f"{run}/outbox")
    _drain(query)
    return jobs.notifications_from_history(spark, f"{run}/history")


def feed_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly history per site that all landed polls report, as the history stream stored it."""
    run = scratch_path(spark, "hourly")
    query = jobs.hourly_history_stream(spark, landed_glob(tables_dir, "responses"), f"{run}/history", f"{run}/checkpoint", trigger=None)
    _drain(query)
    return jobs.read_hourly_history(spark, f"{run}/history")


def stream_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows as the cleaning stream appended them."""
    run = scratch_path(spark, "cleaned")
    query = jobs.clean_readings_stream(spark, landed_glob(tables_dir, "raw_readings"), f"{run}/cleaned", f"{run}/checkpoint", trigger=None)
    _drain(query)
    return store.read_table(spark, f"{run}/cleaned", schemas.CLEANED_READINGS)


def stream_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts as last published by the streaming aggregation."""
    run = scratch_path(spark, "quality")
    query = jobs.data_quality_stream(spark, landed_glob(tables_dir, "readings"), f"{run}/quality", f"{run}/checkpoint", trigger=None)
    _drain(query)
    return store.read_table(spark, f"{run}/quality", schemas.DATA_QUALITY)


__all__ = [
    "append_poll_history",
    "breach_notifications",
    "feed_hourly_history",
    "monitor_polls",
    "new_breach_alerts",
    "stream_clean_readings",
    "stream_data_quality",
    "stream_live_readings",
]
