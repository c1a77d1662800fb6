"""Structured Streaming jobs.

Every job reads landed files as a stream, does its work per micro-batch with the same batch
operators as the batch jobs, and commits each batch exactly once to a store table (see
:mod:`airsift.streaming.sinks`). ``trigger`` is either a processing-time interval such as
``"60 seconds"`` (run continuously) or ``None`` to drain what has landed and stop.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airsift import schemas, settings
from airsift.operators import cleaning, conform, feed, history, monitor, reports
from airsift.sources import store
from airsift.streaming.sinks import commit_each_batch, is_committed
from airsift.streaming.sources import landed_files, landed_responses


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries with ``n`` partitions for their state.

    A query fixes its state partitions when it first starts (they are kept in its checkpoint)
    and plans with a copy of the session taken at start, so the setting is applied only around
    ``start()``. It holds for all shuffles of the query, so it is meant for queries whose only large
    shuffle is that of a small state, such as counts per city.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(
    stream: DataFrame, run, checkpoint: str, trigger: str | None, name: str
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _echo_lines():
    """Print each committed event's log line on the driver's console, as the monitor's echo."""

    def echo(events: DataFrame) -> None:
        for row in events.select("message").toLocalIterator():
            print(row["message"])

    return echo


def monitor_stream(
    spark: SparkSession,
    landed: str,
    sites: DataFrame,
    log_root: str,
    checkpoint: str,
    threshold: float = settings.BREACH_THRESHOLD,
    trigger: str | None = settings.POLL_INTERVAL,
    echo: bool = False,
    lines_root: str | None = None,
) -> StreamingQuery:
    """Turn landed polls into monitor events, appended to the event log at ``log_root``.

    Each micro-batch holds whole polls (a poll lands as one file), possibly several, and a poll
    landing late is handled like any other; a repeated landing adds nothing. With
    ``lines_root`` the events' log lines are also appended there as text, one file per batch,
    warnings before alerts or OK within each poll; with ``echo`` they are shown on the console.
    """

    cached: dict[int, DataFrame] = {}

    def events(batch: DataFrame, batch_id: int) -> DataFrame:
        # Events are computed once per batch and cached for both logs.
        full = monitor.monitor_events(batch, sites, threshold).persist()
        cached[batch_id] = full
        if lines_root is not None and not is_committed(store.commit_infos(spark, lines_root), checkpoint, batch_id):
            order = feed.poll_places(batch)
            lines = monitor.monitor_log_lines(full, order).select("line").coalesce(1)
            store.commit(spark, lines_root, lines, mode=store.APPEND, fmt="text", info={"stream": checkpoint, "batch": batch_id})
        return full.select(*monitor.EVENT_COLUMNS)

    def release(batch_id: int) -> None:
        done = cached.pop(batch_id, None)
        if done is not None:
            done.unpersist()

    run = commit_each_batch(log_root, checkpoint, events, polls=True, echo=_echo_lines() if echo else None, after=release)
    return _start(landed_responses(spark, landed), run, checkpoint, trigger, "monitor")


def read_log_lines(spark: SparkSession, lines_root: str) -> DataFrame:
    """The monitor's text log, as lines."""
    return store.read_table(spark, lines_root, T.StructType([T.StructField("value", T.StringType())]))


def live_readings_stream(
    spark: SparkSession, landed: str, out_root: str, checkpoint: str, trigger: str | None = settings.POLL_INTERVAL,
) -> StreamingQuery:
    """The latest reading per site for each landed poll, appended to ``out_root``."""

    def latest(batch: DataFrame, batch_id: int) -> DataFrame:
        return feed.extract_live(batch)

    run = commit_each_batch(out_root, checkpoint, latest, polls=True)
    return _start(landed_responses(spark, landed), run, checkpoint, trigger, "live_readings")


def poll_history_stream(
    spark: SparkSession,
    landed: str,
    sites: DataFrame,
    readings_root: str,
    checkpoint: str,
    trigger: str | None = settings.POLL_INTERVAL,
) -> StreamingQuery:
    """Append every landed poll's successful sites to the stored readings table as live rows.

    Rows are numbered 1..n per poll in registry order; ids continue after the table's largest
    id, in poll order (earliest fetch, then poll id) and then registry order. The running largest
    id travels in each commit's info, so the table is scanned for it only once.
    """

    def next_id(batch_id: int) -> int:
        info = store.commit_info(spark, readings_root)
        if info and info.get("max_id") is not None:
            return info["max_id"] + 1
        current = store.read_table(spark, readings_root, schemas.READINGS)
        return (current.agg(F.max("id")).first()[0] or 0) + 1

    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        snapshot = feed.extract_live(batch).drop("fetched_at")
        order = feed.poll_order(batch).select("poll_id", "poll_rank")
        numbered = conform.number_live_rows(snapshot, sites, group=["poll_id"]).join(order, "poll_id")
        live = conform.conform_live(numbered)
        return conform.assign_ids(live, None, ["poll_rank", "source_reading_id"], start=next_id(batch_id))

    def info(result: DataFrame, batch_id: int) -> dict:
        top = result.agg(F.max("id")).first()[0]
        # A batch in which every site failed adds no row; the table's largest id goes on.
        return {"max_id": top if top is not None else next_id(batch_id) - 1}

    run = commit_each_batch(readings_root, checkpoint, rows, info=info, polls=True)
    return _start(landed_responses(spark, landed), run, checkpoint, trigger, "poll_history")


# Reading ids are kept in ranges of this many; ranges beyond the number of folders share them in turn.
ID_RANGE, ID_FOLDERS = 1 << 20, 1 << 12
# Raw lines that one task sorts; a batch takes as many tasks as it needs, so their memory does not grow with it.
TASK_LINES = 500_000


def id_range() -> Column:
    """The folder that keeps a reading id; ids near each other share one."""
    return F.coalesce(F.pmod(F.floor(F.col("reading_id") / ID_RANGE), F.lit(ID_FOLDERS)), F.lit(0)).cast("int")


def seen_ids(rows: DataFrame, infos: list[dict]) -> DataFrame:
    """The reading ids that earlier commits kept in the ranges of ``rows``, and no others."""
    wanted = {r["id_range"] for r in rows.select(id_range().alias("id_range")).distinct().collect()}
    folders = [f"{i['ids']}/id_range={r}" for i in infos if i.get("ids") for r in wanted.intersection(i["id_ranges"])]
    spark = rows.sparkSession
    return spark.read.schema("reading_id long").parquet(*folders) if folders else spark.createDataFrame([], "reading_id long")


def clean_readings_stream(
    spark: SparkSession,
    landed: str,
    out_root: str,
    checkpoint: str,
    trigger: str | None = settings.POLL_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Clean raw reading lines as their files land, keeping the first line per reading id.

    Lines land in line order. Within a batch the first line per id wins; an id already kept
    by an earlier batch is dropped, even with a better value. The ids of each commit are kept apart by
    ranges, and a batch reads those of its own ranges only, so it takes no longer as the output grows.
    """

    def cleaned(batch: DataFrame, batch_id: int) -> DataFrame:
        # Dealt out by id before anything is sorted: neither large files nor large batches make large tasks.
        tasks = max(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-batch.count() // TASK_LINES))
        first = cleaning.keep_first_per_id(batch.repartition(tasks, "reading_id"))
        seen = seen_ids(first, store.commit_infos(spark, out_root)).withColumnRenamed("reading_id", "_seen")
        fresh = first.join(seen, F.col("reading_id").eqNullSafe(F.col("_seen")), "left_anti")
        return cleaning.standardize_readings(fresh)

    def keep_ids(result: DataFrame, batch_id: int) -> dict:
        folder = f"{out_root}/ids/{uuid.uuid4().hex}"
        ids = result.select("reading_id", id_range().alias("id_range"))
        ranges = [r["id_range"] for r in ids.select("id_range").distinct().collect()]
        tasks = max(1, len(ranges))
        ids.repartitionById(tasks, F.col("id_range") % tasks).write.partitionBy("id_range").parquet(folder)
        return {"ids": folder, "id_ranges": ranges}

    run = commit_each_batch(out_root, checkpoint, cleaned, info=keep_ids)
    stream = landed_files(spark, landed, schemas.RAW_READINGS, max_files=max_files)
    return _start(stream, run, checkpoint, trigger, "clean_readings")


def data_quality_stream(
    spark: SparkSession,
    landed: str,
    out_root: str,
    checkpoint: str,
    trigger: str | None = settings.POLL_INTERVAL,
    max_files: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-city, per-source quality counts current as readings files are appended.

    The running counts live in the streaming aggregation's state (one row per city and source);
    each batch publishes the complete count table with percentages as a new version.
    """
    stream = landed_files(spark, landed, schemas.READINGS, max_files=max_files)
    counts = reports.quality_counts(stream)

    def publish(batch: DataFrame, batch_id: int) -> DataFrame:
        return reports.with_quality_percentages(batch)

    run = commit_each_batch(out_root, checkpoint, publish, mode=store.REPLACE)
    writer = (
        counts.writeStream.queryName("data_quality")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run)
    )
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return writer.start()


def site_values_stream(
    spark: SparkSession,
    landed: str,
    history_root: str,
    checkpoint: str,
    threshold: float = settings.BREACH_THRESHOLD,
    trigger: str | None = settings.POLL_INTERVAL,
    alerts_root: str | None = None,
    outbox_root: str | None = None,
) -> StreamingQuery:
    """Keep the per-site history of numeric readings across polls (the state of new-breach alerts).

    Each landed poll adds, per site decided ok with a numeric value, its value, whether it
    breached, and the poll's earliest fetch time (its place in poll order). With ``alerts_root`` the
    new breaches that it shows are appended to that event log; with ``outbox_root`` the messages to on-call staff are
    appended to that outbox.
    """

    def values(batch: DataFrame, batch_id: int) -> DataFrame:
        first_fetch = batch.groupBy("poll_id").agg(F.min("fetched_at").alias("first_fetch"))
        ok = feed.resolve_attempts(batch).filter((F.col("outcome") == "ok") & F.col("value_is_number"))
        value = F.col("pm2_5").try_cast("double")
        return ok.join(first_fetch, "poll_id").select(
            "poll_id", "city", "first_fetch", value.alias("pm2_5"), (value > F.lit(threshold)).alias("breached")
        )

    def log(_: DataFrame | None = None) -> None:
        if alerts_root is not None:
            log_new_breaches(spark, history_root, alerts_root, threshold)
        if outbox_root is not None:
            send_notifications(spark, history_root, outbox_root)

    # A run that ended between its last history commit and the log left alerts or messages to add.
    log()
    run = commit_each_batch(history_root, checkpoint, values, polls=True, echo=log if alerts_root or outbox_root else None)
    return _start(landed_responses(spark, landed), run, checkpoint, trigger, "site_values")


def log_new_breaches(
    spark: SparkSession, history_root: str, alerts_root: str, threshold: float = settings.BREACH_THRESHOLD
) -> None:
    """Append the new-breach alerts that the log at ``alerts_root`` doesn't hold yet.

    Nothing is taken back: an alert stays in the log if a late poll shows that the breach was not new.
    """
    logged = store.read_table(spark, alerts_root, schemas.BREACH_ALERTS).select("poll_id", "city")
    alerts = new_breaches_from_history(spark, history_root, threshold).join(logged, ["poll_id", "city"], "left_anti").persist()
    if not alerts.isEmpty():
        store.commit(spark, alerts_root, alerts, mode=store.APPEND)
    alerts.unpersist()


def new_breaches_from_history(spark: SparkSession, history_root: str, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """New-breach alerts over the kept history, judged in poll order (late polls included)."""
    return monitor.new_breach_alerts(_ranked_history(spark, history_root), threshold)


def send_notifications(spark: SparkSession, history_root: str, outbox_root: str) -> None:
    """Append the messages that the outbox at ``outbox_root`` doesn't hold yet, each once, restarts included.

    Nothing is taken back: if a late poll changes what a poll's message says, the outbox holds both.
    """
    sent = store.read_table(spark, outbox_root, schemas.BREACH_NOTIFICATIONS)
    messages = notifications_from_history(spark, history_root).subtract(sent).persist()
    if not messages.isEmpty():
        store.commit(spark, outbox_root, messages, mode=store.APPEND)
    messages.unpersist()


def notifications_from_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Messages on new breaches and recoveries over the kept history, judged in poll order (late polls included)."""
    return monitor.breach_notifications(_ranked_history(spark, history_root))


def _ranked_history(spark: SparkSession, history_root: str) -> DataFrame:
    history = store.read_table(spark, history_root, schemas.SITE_POLL_VALUES)
    return history.withColumn("poll_rank", F.struct("first_fetch", "poll_id"))


def hourly_history_stream(
    spark: SparkSession, landed: str, history_root: str, checkpoint: str, trigger: str | None = settings.POLL_INTERVAL
) -> StreamingQuery:
    """Keep every hour that landed polls report; :func:`read_hourly_history` gives the history.

    Each batch appends what its polls add, so nothing that is stored is read or written again. The last poll in poll
    order decides an hour, however late it lands, and a repeated landing adds nothing.
    """

    def reported(batch: DataFrame, batch_id: int) -> DataFrame:
        return history.reported_hours(history.hourly_values(batch), batch)

    run = commit_each_batch(history_root, checkpoint, reported, polls=True)
    return _start(landed_responses(spark, landed), run, checkpoint, trigger, "hourly_history")


def read_hourly_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The hourly history per site, for reports: city, reading_time, pm2_5, is_outlier, poll_id and polls."""
    return history.hourly_history(store.read_table(spark, history_root, schemas.HOURLY_VALUES))


def compact_hourly_history(spark: SparkSession, history_root: str) -> None:
    """Replace the parts that polls added by one row per city and hour; the history stays the same."""
    store.commit(spark, history_root, history.add_up(store.read_table(spark, history_root, schemas.HOURLY_VALUES)))
