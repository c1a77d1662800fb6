"""The hourly history that the feed's responses tell, and how good their forecasts were.

Each response reports many hours, most of which earlier and later polls report too. Its hours are exploded where the
site's attempts were decided, so nothing is shuffled again before the rows of one hour come together, already reduced to
one per task. What a set of polls adds to the history can be added up with any other, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions import means
from airsift.functions.times import micros_between, parse_feed_hour
from airsift.functions.values import coerce_pm25, is_outlier
from airsift.operators import feed

HOUR_MICROS = 3_600_000_000


def hourly_values(responses: DataFrame) -> DataFrame:
    """Every usable value of every deciding response: poll_id, city, fetched_at, reading_time, pm2_5.

    The two hourly arrays are aligned at their ends. Hours without a readable time or value are left out; if a response
    gives an hour twice, its last position counts.
    """
    decided = feed.resolve_attempts(responses, hours=True).filter(F.col("outcome") == "ok")
    rows = decided.select("poll_id", "city", "fetched_at", F.posexplode("hours").alias("_back", "_hour"))
    time, value = parse_feed_hour(F.col("_hour.t")), coerce_pm25(F.col("_hour.v"))
    rows = rows.select("poll_id", "city", "fetched_at", "_back", time.alias("reading_time"), value.alias("pm2_5"))
    usable = rows.filter(F.col("reading_time").isNotNull() & F.col("pm2_5").isNotNull())
    return usable.groupBy("poll_id", "city", "fetched_at", "reading_time").agg(F.min_by("pm2_5", "_back").alias("pm2_5"))


def reported_hours(values: DataFrame, responses: DataFrame) -> DataFrame:
    """What the polls of ``responses`` add to the history: their ``values`` for hours that had begun when fetched."""
    polls = feed.poll_places(responses).select("poll_id", "first_fetch")
    past = values.filter(F.col("reading_time") <= F.col("fetched_at")).join(polls, "poll_id")
    return add_up(past.withColumn("polls", F.lit(1).cast("long")))


def add_up(parts: DataFrame) -> DataFrame:
    """One row per city and hour: the value of the last poll in poll order, and the number of polls that had one.

    Parts of the history may come in any order, as long as no poll is in two of them.
    """
    last = F.max_by(F.struct("pm2_5", "poll_id", "first_fetch"), F.struct("first_fetch", "poll_id")).alias("_last")
    hours = parts.groupBy("city", "reading_time").agg(last, F.sum("polls").alias("polls"))
    return hours.select("city", "reading_time", "_last.pm2_5", "_last.poll_id", "_last.first_fetch", "polls")


def hourly_history(parts: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD) -> DataFrame:
    """The history as reports read it, with its outliers flagged."""
    flag = is_outlier(F.col("pm2_5"), outlier_threshold).cast("int").alias("is_outlier")
    return add_up(parts).select("city", "reading_time", "pm2_5", flag, "poll_id", "polls")


def forecast_accuracy(values: DataFrame, history: DataFrame, outlier_threshold: float = settings.OUTLIER_THRESHOLD) -> DataFrame:
    """Per hours ahead (begun hours count): how far forecasts lie from what the history holds for their hour.

    Forecasts for hours without a later value, and pairs with an outlier on either side, are left out.
    """
    later = history.select("city", "reading_time", F.col("pm2_5").alias("_later"))
    pairs = values.filter(F.col("reading_time") > F.col("fetched_at")).join(later, ["city", "reading_time"])
    pairs = pairs.filter((F.col("pm2_5") <= outlier_threshold) & (F.col("_later") <= outlier_threshold))
    ahead = F.ceil(micros_between(F.col("fetched_at"), F.col("reading_time")) / F.lit(HOUR_MICROS)).cast("int")
    error = means.exact_value(F.col("pm2_5")) - means.exact_value(F.col("_later"))
    sums = pairs.groupBy(ahead.alias("hours_ahead")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.sum(F.abs(error)).alias("_distance"), F.sum(error).alias("_error")
    )
    n = F.col("forecasts")
    return sums.select(
        "hours_ahead", "forecasts", means.rounded_mean(F.col("_distance"), n).alias("mean_abs_error"), means.rounded_mean(F.col("_error"), n).alias("bias")
    )
