"""Forecasting each site's hourly values for the coming days from its stored history.

The model is a product of three parts: how high the whole network stands now, how the hour of the day raises or lowers
it, and how the site compares with the network at the same hours and weeks. The first two are learned from all sites
together, so that a site with a short history still gets a daily cycle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions import means
from airsift.functions.times import clock_hour, micros_between

_WEEK = 7 * 86_400_000_000
# A site's own share counts as much as the network's once it has this many readings.
PRIOR_READINGS = 5


def usable_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings of registry sites with a time and a value from 0 to 500, outliers and missing values left out."""
    known = sites.select("city").distinct()
    in_range = F.col("pm2_5").between(0, settings.OUTLIER_THRESHOLD) & F.col("reading_time").isNotNull()
    return readings.where(in_range).join(F.broadcast(known), "city", "left_semi").select("city", "reading_time", "pm2_5")


def forecast_readings(readings: DataFrame, sites: DataFrame, anchor: datetime.datetime = settings.TREND_ANCHOR, days: int = 7) -> DataFrame:
    """One row per site and clock hour from ``anchor`` on, for ``days`` days: site_order, city, reading_time and forecast.

    Only readings before ``anchor`` are used. A site without any gets the network's values, and without any readings at all
    the forecast is 0. The history is read once and added up exactly per site, week and hour of day; all else works on
    these sums, whose number doesn't grow with the readings, and gives the same forecasts on every run.
    """
    start = F.lit(anchor.isoformat(sep=" ")).cast("timestamp_ntz")
    past = usable_readings(readings, sites).where(F.col("reading_time") < start)
    week = F.floor((micros_between(F.col("reading_time"), start) - 1) / F.lit(_WEEK))
    sums = past.groupBy("city", week.alias("week"), F.hour("reading_time").alias("hour")).agg(means.exact_sum(F.col("pm2_5")).alias("total"), F.count("*").alias("n"))

    def mean_by(*keys: str) -> DataFrame:
        return sums.groupBy(*keys).agg((F.sum("total").cast("double") / F.sum("n")).alias("mean"))

    overall = mean_by().select(F.nullif(F.col("mean"), F.lit(0.0))).scalar()
    hours = mean_by("hour").select("hour", (F.col("mean") / overall).alias("of_hour"))
    weeks = mean_by("week").withColumnRenamed("mean", "level")
    expected = sums.join(hours, "hour").join(weeks, "week").withColumn("expected", (F.col("n") * F.col("of_hour") * F.col("level")).cast("decimal(28,6)"))
    prior = F.lit(PRIOR_READINGS) * F.sum("expected").cast("double") / F.sum("n")
    shares = expected.groupBy("city").agg(((F.sum("total").cast("double") + prior) / F.nullif(F.sum("expected").cast("double") + prior, F.lit(0.0))).alias("share"))
    now = weeks.agg(F.min_by("level", "week")).scalar()

    steps = F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1)))
    grid = sites.select("site_order", "city", steps.alias("step"))
    grid = grid.withColumn("reading_time", clock_hour(start) + F.make_dt_interval(hours=F.col("step")))
    grid = grid.withColumn("hour", F.hour("reading_time"))
    found = grid.join(F.broadcast(hours), "hour", "left").join(F.broadcast(shares), "city", "left")
    value = F.coalesce(now, F.lit(0.0)) * F.coalesce(F.col("of_hour"), F.lit(1.0)) * F.coalesce(F.col("share"), F.lit(1.0))
    return found.select("site_order", "city", "reading_time", F.round(value, 3).alias("forecast"))


def forecast_error(forecasts: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """One row: how many usable readings fall into forecast hours, and their mean absolute error (null if none)."""
    actual = usable_readings(readings, sites).select("city", clock_hour(F.col("reading_time")).alias("reading_time"), "pm2_5")
    off = F.abs(F.col("pm2_5") - F.col("forecast"))
    return actual.join(F.broadcast(forecasts), ["city", "reading_time"]).agg(F.count("*").alias("readings"), F.avg(off).alias("mean_abs_error"))
