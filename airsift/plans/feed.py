"""Feed and monitor jobs over the landed responses of a tables folder.

The ``*_job`` functions take explicit paths for what they write; the two-argument functions run the same job
with a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import schemas, settings
from airsift.functions.times import micros_between, parse_feed_hour
from airsift.operators import feed, history, monitor, polls
from airsift.session import scratch_path, stage
from airsift.sources import csv_files, store
from airsift.sources.tables import read_responses, read_sites


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every distinct landed attempt."""
    return feed.attempt_outcomes(read_responses(spark, tables_dir))


def resolve_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's decided outcome per poll."""
    resolved = feed.resolve_attempts(read_responses(spark, tables_dir))
    return resolved.select("poll_id", "city", "outcome", "attempt", "attempts")


def extract_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading per site and poll, for sites that succeeded.

    The run also stages the live snapshot and a report of failed sites, and prints what it counted.
    """
    return extract_live_job(spark, read_responses(spark, tables_dir), read_sites(spark, tables_dir), scratch_path(spark, "live"))


def extract_live_job(spark: SparkSession, responses: DataFrame, sites: DataFrame, root: str) -> DataFrame:
    """Live readings of all polls; the latest poll's are staged as CSV at ``root``/snapshot.

    If no site succeeded in the latest poll, the staged snapshot stays as it was. ``root``/report is replaced with
    the registry sites that succeeded and failed per poll, the failed ones by name.
    """
    resolved = feed.resolved_table(responses)
    live = feed.live_snapshot(resolved)
    wrote = _stage_snapshot(spark, live, feed.latest_poll(responses), f"{root}/snapshot")
    store.commit(spark, f"{root}/report", polls.fetch_summary(responses, sites, resolved))
    report = store.read_table(spark, f"{root}/report", schemas.FETCH_SUMMARY)
    n = report.agg(F.count("*").alias("polls"), F.sum("succeeded").alias("ok"), F.sum("failed").alias("failed")).first()
    print(f"{n['polls']} polls: {n['ok'] or 0} readings, {n['failed'] or 0} failures; snapshot {'written' if wrote else 'kept'}")
    return live


def _stage_snapshot(spark: SparkSession, live: DataFrame, poll_id: int | None, root: str) -> bool:
    return csv_files.write_live_snapshot(spark, live.filter(F.col("poll_id") == F.lit(poll_id)).drop("poll_id"), root)


def failed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry site without a reading, per poll, and why."""
    failed = polls.failed_sites(read_responses(spark, tables_dir), read_sites(spark, tables_dir))
    return failed.select("poll_id", "city", "site_order", "reason")


def fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: sites that succeeded and failed, failed names in registry order."""
    return polls.fetch_summary(read_responses(spark, tables_dir), read_sites(spark, tables_dir))


def future_live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings stamped after their fetch: a forecast hour taken as the current value."""
    live = feed.extract_live(read_responses(spark, tables_dir))
    hour = parse_feed_hour(F.col("reading_time"))
    ahead = micros_between(F.col("fetched_at"), F.col("_hour")).cast("double") / F.lit(3.6e9)
    return (
        live.withColumn("_hour", hour)
        .filter(F.col("_hour") > F.col("fetched_at"))
        .select("poll_id", "city", F.col("_hour").alias("reading_time"), "fetched_at", ahead.alias("hours_ahead"), "pm2_5")
    )


def stale_live_readings(spark: SparkSession, tables_dir: str, max_hours_behind: float = 3.0) -> DataFrame:
    """Live readings whose latest hour is more than ``max_hours_behind`` hours before the fetch.

    The feed's newest value can lag the clock when a sensor stops reporting; such a value is
    old news presented as the current reading. Unparsable hours are left out.
    """
    live = feed.extract_live(read_responses(spark, tables_dir))
    hour = parse_feed_hour(F.col("reading_time"))
    behind = micros_between(F.col("_hour"), F.col("fetched_at")).cast("double") / F.lit(3.6e9)
    return (
        live.withColumn("_hour", hour)
        .withColumn("hours_behind", behind)
        .filter(F.col("hours_behind") > F.lit(float(max_hours_behind)))
        .select("poll_id", "city", F.col("_hour").alias("reading_time"), "fetched_at", "hours_behind", "pm2_5")
    )


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the feed's forecasts lie from the values it later reported, by hours ahead."""
    responses = read_responses(spark, tables_dir)
    values = stage(history.hourly_values(responses), "hourly-values")
    return history.forecast_accuracy(values, history.reported_hours(values, responses))


def poll_landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each poll's file landed after its last fetch, and how many copies landed."""
    return feed.poll_landing_delays(read_responses(spark, tables_dir))


def site_outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive polls in which a registry site gave no reading."""
    return polls.site_outage_runs(read_responses(spark, tables_dir), read_sites(spark, tables_dir))


def monitor_once_job(
    spark: SparkSession,
    responses: DataFrame,
    sites: DataFrame,
    poll_id: int | None = None,
    threshold: float = settings.BREACH_THRESHOLD,
    log_root: str | None = None,
    echo: bool = True,
) -> DataFrame:
    """One monitor cycle: the events of a single poll (by default the latest in poll order).

    With ``log_root`` the events are appended to that event log; with ``echo`` their log lines
    are printed on the driver.
    """
    if poll_id is None:
        poll_id = feed.latest_poll(responses)
    if poll_id is None:
        return spark.createDataFrame([], schemas.MONITOR_EVENTS)
    rows = responses.filter(F.col("poll_id") == F.lit(poll_id))
    if rows.isEmpty():
        events = monitor.events_of_absent_poll(poll_id, sites, threshold)
    else:
        events = monitor.monitor_events(rows, sites, threshold).select(*monitor.EVENT_COLUMNS)
    if log_root is not None:
        version = store.commit(spark, log_root, events, mode=store.APPEND)
        events = store.read_since(spark, log_root, schemas.MONITOR_EVENTS, version)
    if echo:
        for line in events.select("message").toLocalIterator():
            print(line["message"])
    return events


def monitor_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor events of the latest poll, as appended to an event log and echoed."""
    log_root = scratch_path(spark, "monitor-events")
    return monitor_once_job(spark, read_responses(spark, tables_dir), read_sites(spark, tables_dir), log_root=log_root)


def monitor_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitor event as its log line, in log order, as appended to a text log and echoed."""
    lines_root = scratch_path(spark, "monitor-lines")
    return monitor_log_lines_job(spark, read_responses(spark, tables_dir), read_sites(spark, tables_dir), lines_root)


def monitor_log_lines_job(
    spark: SparkSession, responses: DataFrame, sites: DataFrame, lines_root: str, echo: bool = True
) -> DataFrame:
    """Append the log lines of all polls in ``responses`` to the text log at ``lines_root``.

    The log's files follow the order of the lines. With ``echo`` the lines are printed on the driver, one partition
    of them at a time.
    """
    lines = monitor.monitor_log_lines(monitor.monitor_events(responses, sites), feed.poll_places(responses))
    store.commit(spark, lines_root, lines.select("line"), mode=store.APPEND, fmt="text")
    if echo:
        for row in lines.select("line").toLocalIterator():
            print(row["line"])
    return lines


def alert_counts_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each registry site alerted or went silent across all polls."""
    responses = read_responses(spark, tables_dir)
    sites = read_sites(spark, tables_dir)
    events = monitor.monitor_events(responses, sites)
    return monitor.alert_counts_by_site(events, sites, feed.poll_places(responses))


def write_live_snapshot_job(spark: SparkSession, responses: DataFrame, root: str) -> bool:
    """Stage the live snapshot of the latest poll as CSV, only if a site succeeded."""
    poll_id = feed.latest_poll(responses)
    return _stage_snapshot(spark, feed.extract_live(responses.filter(F.col("poll_id") == F.lit(poll_id))), poll_id, root)
