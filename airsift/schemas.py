"""Explicit schemas of every table the jobs read or write.

Schemas are fixed rather than inferred, so a reordered or retyped input fails at the scan
instead of producing silently wrong numbers.
"""

from pyspark.sql import types as T

SITES = T.StructType(
    [
        T.StructField("site_order", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# The messy readings file as landed: every field is text, plus its line position.
RAW_READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("pm2_5", T.StringType()),
    ]
)

# A landed CSV of raw readings carries no line position; it is added at the scan.
RAW_READINGS_CSV = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("pm2_5", T.StringType()),
    ]
)

CLEANED_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("is_missing", T.BooleanType()),
        T.StructField("is_outlier", T.BooleanType()),
    ]
)

# One row per (poll, site, attempt) of the landed feed responses.
RESPONSES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("transport_error", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LIVE_SNAPSHOT = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("pm2_5", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# The staged live file: the latest value per site from one pull.
LIVE_STAGED = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("pm2_5", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_reading_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("is_missing", T.IntegerType()),
        T.StructField("is_outlier", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

READINGS_COLUMNS = [f.name for f in READINGS.fields]

MONITOR_EVENTS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("sites_reporting", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

# Per (poll, site) decided ok with a numeric value: the history behind new-breach alerts.
SITE_POLL_VALUES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("first_fetch", T.TimestampNTZType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("breached", T.BooleanType()),
    ]
)

LIVE_READINGS = LIVE_SNAPSHOT

# What one set of polls adds to the hourly history: the last value in poll order and how many polls had one.
HOURLY_VALUES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("first_fetch", T.TimestampNTZType()),
        T.StructField("polls", T.LongType()),
    ]
)

CONFLICTING_LINES = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("kept_ingest_seq", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("value_lost", T.BooleanType()),
    ]
)

DATA_QUALITY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("total_readings", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("pct_missing", T.DoubleType()),
        T.StructField("outlier_count", T.LongType()),
        T.StructField("pct_outlier", T.DoubleType()),
    ]
)

FETCH_SUMMARY = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("succeeded", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("failed_sites", T.StringType()),
    ]
)

BREACH_ALERTS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

BREACH_NOTIFICATIONS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("new_breaches", T.LongType()),
        T.StructField("breached_sites", T.StringType()),
        T.StructField("recoveries", T.LongType()),
        T.StructField("recovered_sites", T.StringType()),
    ]
)
