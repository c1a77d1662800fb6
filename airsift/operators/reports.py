"""Reports over the stored readings table.

Every report is one scan of ``readings`` with its filter and column list pushed into the Parquet
reader, followed by a hash aggregate with map-side partial aggregation. Partial aggregation is
what keeps the hot site (a tenth of all rows) from landing on one reducer: each task ships one
partial row per city. Windows only ever run over aggregated rows (one per city, or per city and
week), never over reading-level data.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions import means
from airsift.functions.times import micros_between, parse_feed_hour
from airsift.functions.values import coerce_pm25


def is_valid() -> Column:
    """Neither flag set: the rows that enter means and rankings."""
    return (F.col("is_missing") == 0) & (F.col("is_outlier") == 0)


def _ts(value: datetime.datetime) -> Column:
    """A zone-less timestamp literal; going through text keeps the session zone out of it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def breaches(readings: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """Every reading strictly above ``threshold``, highest first; outliers are included.

    Equal values go by site and time, so that a frequent value is sorted by more than one task.
    """
    return (
        readings.filter(F.col("pm2_5") > F.lit(threshold))
        .select("city", "reading_time", "pm2_5", "is_outlier", "source")
        .orderBy(F.col("pm2_5").desc(), "city", "reading_time")
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Rows with neither flag set, whatever the value; the input of trend and ranking."""
    return readings.filter(is_valid())


def weekly_averages(
    readings: DataFrame,
    anchor: datetime.datetime = settings.TREND_ANCHOR,
    period_days: int = settings.TREND_PERIOD_DAYS,
) -> DataFrame:
    """Per city, mean valid PM2.5 from ``anchor - 7 days`` on (no upper bound) and in the week before.

    Both means come from one aggregate pass with conditional inputs; a week with no values is null.
    """
    sums = valid_readings(readings).groupBy("city").agg(*_week_sums(F.col("pm2_5"), anchor, period_days))
    return sums.select("city", *_week_means())


def _week_sums(value: Column, anchor: datetime.datetime, period_days: int = settings.TREND_PERIOD_DAYS) -> list[Column]:
    this_start = _ts(anchor - datetime.timedelta(days=period_days))
    last_start = _ts(anchor - datetime.timedelta(days=2 * period_days))
    t = F.col("reading_time")
    this_week = F.when(t >= this_start, value)
    last_week = F.when((t >= last_start) & (t < this_start), value)
    return [
        means.exact_sum(this_week).alias("s_this"),
        means.exact_count(this_week).alias("n_this"),
        means.exact_sum(last_week).alias("s_last"),
        means.exact_count(last_week).alias("n_last"),
    ]


def _week_means() -> list[Column]:
    return [
        means.rounded_mean(F.col("s_this"), F.col("n_this")).alias("avg_this_week"),
        means.rounded_mean(F.col("s_last"), F.col("n_last")).alias("avg_last_week"),
    ]


def worsening_sites(readings: DataFrame, anchor: datetime.datetime | None = None) -> DataFrame:
    """Cities whose rounded mean rose from last week to this week; a null week drops the city.

    Without an anchor the trend is taken at the current UTC time.
    """
    if anchor is None:
        anchor = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    weeks = weekly_averages(readings, anchor)
    return weeks.filter(F.col("avg_this_week") > F.col("avg_last_week"))


def trend_labels(readings: DataFrame, anchor: datetime.datetime = settings.TREND_ANCHOR) -> DataFrame:
    """Every city's week-over-week trend: Worse, Better or same, or Insufficient data."""
    return weekly_averages(readings, anchor).withColumn("trend", _trend())


def _trend() -> Column:
    this_week, last_week = F.col("avg_this_week"), F.col("avg_last_week")
    return (
        F.when(this_week.isNull() | last_week.isNull(), F.lit("Insufficient data"))
        .when(this_week > last_week, F.lit("Worse"))
        .otherwise(F.lit("Better or same"))
    )


def _site_sums(readings: DataFrame) -> DataFrame:
    return valid_readings(readings).groupBy("city").agg(
        means.exact_sum(F.col("pm2_5")).alias("total"),
        means.exact_count(F.col("pm2_5")).alias("n"),
    )


def site_averages(readings: DataFrame) -> DataFrame:
    """All-time mean of valid readings per city, both sources pooled, to one decimal."""
    sums = _site_sums(readings)
    return sums.select("city", means.rounded_mean(F.col("total"), F.col("n")).alias("avg_pm2_5"))


def site_ranking(readings: DataFrame) -> DataFrame:
    """Cities from worst to best by exact all-time mean, with rank and dense rank.

    Ranks compare the unrounded mean, so equal displayed means can rank apart; a city whose mean
    is null ranks last. The window runs over one row per city.
    """
    sums = _site_sums(readings)
    key = means.mean_rank_key(F.col("total"), F.col("n"))
    order = Window.orderBy(F.col("_key").desc_nulls_last())
    ranked = (
        sums.select("city", key.alias("_key"), means.rounded_mean(F.col("total"), F.col("n")).alias("avg_pm2_5"))
        .withColumn("rank_byavg", F.rank().over(order))
        .withColumn("denserank_byavg", F.dense_rank().over(order))
    )
    ranked = ranked.select("city", "avg_pm2_5", "rank_byavg", "denserank_byavg")
    return ranked.orderBy(F.col("avg_pm2_5").desc_nulls_last(), F.col("rank_byavg"), F.col("city"))


def site_ranking_export(readings: DataFrame) -> DataFrame:
    """Dashboard ranking: rounded mean and rank only, in the ranking's row order."""
    return site_ranking(readings).select("city", "avg_pm2_5", F.col("rank_byavg").alias("rank_by_avg"))


def quality_counts(readings: DataFrame, keys: tuple[str, ...] = ("city", "source")) -> DataFrame:
    """Row, missing and outlier counts per key, over every row."""
    return readings.groupBy(*keys).agg(*_quality_sums())


def _quality_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_readings"),
        F.sum("is_missing").cast("long").alias("missing_count"),
        F.sum("is_outlier").cast("long").alias("outlier_count"),
    ]


def with_quality_percentages(counts: DataFrame) -> DataFrame:
    total = F.col("total_readings")
    return counts.select(
        "city",
        "source",
        total,
        "missing_count",
        means.percentage(F.col("missing_count"), total).alias("pct_missing"),
        "outlier_count",
        means.percentage(F.col("outlier_count"), total).alias("pct_outlier"),
    )


def data_quality(readings: DataFrame) -> DataFrame:
    """Share of missing and outlier rows per city and source, ordered by city then source."""
    return with_quality_percentages(quality_counts(readings)).orderBy("city", "source")


def load_summary(readings: DataFrame) -> DataFrame:
    """Rows per source and in total, in one aggregate."""
    source = F.col("source")
    return readings.agg(
        F.count_if(source == F.lit(settings.SOURCE_LIVE)).alias("live_rows"),
        F.count_if(source == F.lit(settings.SOURCE_DIRTY)).alias("dirty_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def daily_mean_breaches(readings: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """City-days whose mean of valid readings, rounded to one decimal, is above ``threshold``."""
    rows = valid_readings(readings).filter(F.col("reading_time").isNotNull() & F.col("pm2_5").isNotNull())
    days = rows.groupBy("city", F.to_date("reading_time").alias("day")).agg(
        means.exact_sum(F.col("pm2_5")).alias("total"),
        means.exact_count(F.col("pm2_5")).alias("readings"),
    )
    daily = days.select(
        "city", "day", means.rounded_mean(F.col("total"), F.col("readings")).alias("daily_mean"), "readings"
    )
    return daily.filter(F.col("daily_mean") > F.lit(threshold))


def approx_site_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of valid values per city.

    ``percentile_approx`` keeps a bounded sketch per city and merges partial sketches after the
    shuffle, so a hot city never gathers its values in one place. With the default accuracy the
    rank error is at most 1/10000 of the city's count.
    """
    values = valid_readings(readings).filter(F.col("pm2_5").isNotNull())
    return values.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm2_5", 0.5, accuracy).alias("p50"),
        F.percentile_approx("pm2_5", 0.95, accuracy).alias("p95"),
    )


def breach_summary_by_site(readings: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """Per city and source: how many breaches, how many of them outliers, the highest, the latest."""
    rows = readings.filter(F.col("pm2_5") > F.lit(threshold))
    return rows.groupBy("city", "source").agg(
        F.count(F.lit(1)).alias("breaches"),
        F.count_if(F.col("is_outlier") == 1).alias("outlier_breaches"),
        F.max("pm2_5").alias("max_pm2_5"),
        F.max("reading_time").alias("latest_breach"),
    )


def weekly_means_series(readings: DataFrame, anchor: datetime.datetime = settings.TREND_ANCHOR) -> DataFrame:
    """Mean valid PM2.5 per city and anchor-aligned week, with the change from the week before.

    Weeks are ``[anchor + 7k days, anchor + 7(k+1) days)`` for every integer k. The lag window
    runs over the weekly aggregate, one row per city and week.
    """
    rows = valid_readings(readings).filter(F.col("reading_time").isNotNull() & F.col("pm2_5").isNotNull())
    anchor_ts = _ts(anchor)
    week_micros = F.lit(7 * 24 * 3600 * 1_000_000)
    offset = micros_between(anchor_ts, F.col("reading_time"))
    # Floor division on integers: subtract the (non-negative) remainder, then divide exactly.
    week_index = ((offset - F.pmod(offset, week_micros)) / week_micros).cast("long")
    weekly = rows.groupBy("city", week_index.alias("week")).agg(
        means.exact_sum(F.col("pm2_5")).alias("total"),
        means.exact_count(F.col("pm2_5")).alias("readings"),
    )
    weekly = weekly.withColumn("_tenths", means.mean_tenths(F.col("total"), F.col("readings")))
    previous = Window.partitionBy("city").orderBy("week")
    prior_week = F.lag("week").over(previous)
    prior_tenths = F.lag("_tenths").over(previous)
    change = F.when(prior_week == F.col("week") - 1, F.col("_tenths") - prior_tenths)
    return weekly.select(
        "city",
        (anchor_ts + F.make_dt_interval(F.col("week") * 7)).alias("week_start"),
        means.tenths_to_double(F.col("_tenths")).alias("avg_pm2_5"),
        "readings",
        means.tenths_to_double(change).alias("change"),
    )


def site_scorecard(readings: DataFrame, sites: DataFrame, anchor: datetime.datetime = settings.TREND_ANCHOR) -> DataFrame:
    """One dashboard line per registry site: ranking, trend label and data quality.

    All parts come from one pass over the readings, aggregated to one row per city before ranks
    are given. Cities outside the registry count in the ranking, then drop out; a city without
    valid readings has neither rank nor trend.
    """
    value = F.when(is_valid(), F.col("pm2_5"))
    sums = readings.groupBy("city").agg(
        means.exact_sum(value).alias("total"),
        means.exact_count(value).alias("n"),
        F.count_if(is_valid()).alias("valid_rows"),
        *_week_sums(value, anchor),
        *_quality_sums(),
    )
    # Cities without valid readings have no mean, so they come last and move no other rank.
    rank = F.rank().over(Window.orderBy(means.mean_rank_key(F.col("total"), F.col("n")).desc_nulls_last()))
    cities = sums.select("*", means.rounded_mean(F.col("total"), F.col("n")).alias("avg_pm2_5"), rank.alias("_rank"), *_week_means())
    has_valid = F.col("valid_rows") > 0
    cities = cities.withColumns({"rank_by_avg": F.when(has_valid, F.col("_rank")), "trend": F.when(has_valid, _trend())})
    card = sites.select("site_order", "city").join(cities, "city", "left")
    total = F.coalesce(F.col("total_readings"), F.lit(0).cast("long"))
    missing = F.coalesce(F.col("missing_count"), F.lit(0).cast("long"))
    return card.select(
        "site_order",
        "city",
        "avg_pm2_5",
        "rank_by_avg",
        "avg_this_week",
        "avg_last_week",
        "trend",
        total.alias("total_readings"),
        missing.alias("missing_count"),
        F.coalesce(F.col("outlier_count"), F.lit(0).cast("long")).alias("outlier_count"),
        means.percentage(missing, total).alias("pct_missing"),
    ).orderBy("site_order")


def site_hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean valid PM2.5 per city and hour of day (0-23): the daily pollution cycle of each site.

    Rows without a time or value are left out; means are exact and rounded half up to one decimal.
    """
    rows = valid_readings(readings).filter(F.col("reading_time").isNotNull() & F.col("pm2_5").isNotNull())
    hourly = rows.groupBy("city", F.hour("reading_time").alias("hour")).agg(
        means.exact_sum(F.col("pm2_5")).alias("total"),
        means.exact_count(F.col("pm2_5")).alias("readings"),
    )
    return hourly.select(
        "city", "hour", means.rounded_mean(F.col("total"), F.col("readings")).alias("avg_pm2_5"), "readings"
    )


_EPOCH = datetime.datetime(1970, 1, 1)
_HOUR_MICROS = 3600 * 1_000_000


def _hour_index() -> Column:
    """Number of the reading's clock hour since 1970."""
    micros = micros_between(_ts(_EPOCH), F.col("reading_time"))
    return ((micros - F.pmod(micros, F.lit(_HOUR_MICROS))) / F.lit(_HOUR_MICROS)).cast("long")


def _hourly_means(readings: DataFrame) -> DataFrame:
    """One row per city and clock hour with a valid value: hour index, hour start, mean in tenths."""
    rows = valid_readings(readings).filter(F.col("reading_time").isNotNull() & F.col("pm2_5").isNotNull())
    hourly = rows.groupBy("city", _hour_index().alias("hour_index")).agg(
        means.exact_sum(F.col("pm2_5")).alias("total"),
        means.exact_count(F.col("pm2_5")).alias("n"),
    )
    hour_start = _ts(_EPOCH) + F.make_dt_interval(F.lit(0), F.col("hour_index").cast("int"))
    return hourly.select(
        "city", "hour_index", hour_start.alias("hour"), means.mean_tenths(F.col("total"), F.col("n")).alias("tenths")
    )


def breach_episodes(readings: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """Per city, runs of consecutive clock hours whose mean valid PM2.5 is above ``threshold``.

    Hourly means are exact and rounded half up to one decimal before the comparison. The
    islands window holds one row per breached hour of one city, so it grows with the time span,
    not with the number of readings.
    """
    hourly = _hourly_means(readings).filter(means.tenths_to_double(F.col("tenths")) > F.lit(threshold))
    by_city = Window.partitionBy("city").orderBy("hour_index")
    island = F.col("hour_index") - F.row_number().over(by_city)
    runs = hourly.withColumn("_island", island).groupBy("city", "_island").agg(
        F.min("hour").alias("start_hour"),
        F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("tenths").alias("_peak"),
    )
    return runs.select("city", "start_hour", "end_hour", "hours", means.tenths_to_double(F.col("_peak")).alias("peak_pm2_5"))


def site_data_gaps(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Per city, stretches of at least ``min_hours`` consecutive clock hours with no valid reading.

    Only gaps between two hours that do have a reading count; the window holds one row per
    covered hour of one city.
    """
    hourly = _hourly_means(readings)
    by_city = Window.partitionBy("city").orderBy("hour_index")
    previous = F.lag("hour_index").over(by_city)
    gaps = hourly.withColumn("_previous", previous).withColumn("missing_hours", F.col("hour_index") - F.col("_previous") - 1)
    gaps = gaps.filter(F.col("missing_hours") >= F.lit(min_hours))
    return gaps.select(
        "city",
        (_ts(_EPOCH) + F.make_dt_interval(F.lit(0), (F.col("_previous") + 1).cast("int"))).alias("gap_start"),
        (_ts(_EPOCH) + F.make_dt_interval(F.lit(0), (F.col("hour_index") - 1).cast("int"))).alias("gap_end"),
        F.col("missing_hours").cast("long").alias("missing_hours"),
    )


def compare_sources(readings: DataFrame) -> DataFrame:
    """Per city, live against cleaned readings over the clock hours that have both.

    Hourly means are rounded before they are averaged or compared, so that each hour weighs the same. One aggregate per
    city and hour holds the sums of both sources.
    """
    rows = valid_readings(readings).filter(F.col("reading_time").isNotNull())
    sources = {"live": settings.SOURCE_LIVE, "dirty": settings.SOURCE_DIRTY}
    sums = []
    for name, source in sources.items():
        value = F.when(F.col("source") == source, F.col("pm2_5"))
        sums += [means.exact_sum(value).alias(f"_{name}"), means.exact_count(value).alias(f"_n_{name}")]
    hourly = rows.groupBy("city", _hour_index().alias("_hour")).agg(*sums)
    hourly = hourly.filter((F.col("_n_live") > 0) & (F.col("_n_dirty") > 0))
    live, dirty = (means.mean_tenths(F.col(f"_{name}"), F.col(f"_n_{name}")) for name in sources)
    shared = hourly.select("city", live.alias("_live"), dirty.alias("_dirty")).groupBy("city").agg(
        F.count(F.lit(1)).alias("shared_hours"), F.sum("_live").alias("_live"), F.sum("_dirty").alias("_dirty"), F.sum(F.abs(F.col("_live") - F.col("_dirty"))).alias("_apart")
    )
    mean = lambda total: means.tenths_to_double(means.half_up_quotient(F.col(total), F.col("shared_hours")))
    return shared.select(
        "city", "shared_hours", mean("_live").alias("live_mean"), mean("_dirty").alias("dirty_mean"), mean("_apart").alias("mean_abs_diff")
    )


EARTH_RADIUS_KM = 6371.0
# Neighbours are sought at most this far apart.
RADIUS_KM = 1000.0


def neighbours(sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Pairs of sites at most ``radius_km`` apart on a sphere: order and city of both, and the distance in km.

    Sites meet those of their own and the next two belts of latitude, which are as high as the radius.
    """
    belt = F.floor((F.col("lat") + 90) * (math.pi / 180 * EARTH_RADIUS_KM / radius_km))
    here = sites.select("site_order", "city", F.radians("lat").alias("lat"), F.radians("lon").alias("lon"), belt.alias("belt"))
    a = here.withColumn("belt", F.explode(F.array(*[F.col("belt") + i for i in (-1, 0, 1)]))).alias("a")
    b = here.alias("b")
    pairs = a.join(b, (F.col("a.belt") == F.col("b.belt")) & (F.col("a.site_order") < F.col("b.site_order")))
    north, east = (F.sin((F.col(f"b.{c}") - F.col(f"a.{c}")) / 2) for c in ("lat", "lon"))
    chord = north * north + F.cos("a.lat") * F.cos("b.lat") * east * east
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    names = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("site_order", "city") for side in "ab"]
    return pairs.select(*names, distance.alias("distance_km")).filter(F.col("distance_km") <= radius_km)


def site_correlation(readings: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Pearson correlation of the hourly means of neighbouring sites, over the hours that both have.

    All sums are whole numbers of tenths, so equal means are told from nearly equal ones. The correlation is null with
    fewer than two shared hours or if a site's means don't vary.
    """
    hourly = _hourly_means(readings).filter(F.col("tenths").isNotNull()).select("city", "hour_index", "tenths")
    pairs = neighbours(sites, radius_km)
    ends = pairs.select("city_a", "city_b")
    x = hourly.toDF("city_a", "hour", "x")
    y = hourly.toDF("city_b", "hour", "y")
    number = lambda c: F.col(c).cast("decimal(19,0)")
    products = {"xx": number("x") * number("x"), "yy": number("y") * number("y"), "xy": number("x") * number("y")}
    sums = ends.join(x, "city_a").join(y, ["city_b", "hour"]).groupBy("city_a", "city_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), *[F.sum(v).cast("decimal(25,0)").alias(k) for k, v in products.items()]
    )
    n, wide = F.col("n").cast("decimal(12,0)"), lambda c: F.col(c).cast("decimal(18,0)")
    spread = lambda both, one, other: (n * F.col(both) - wide(one) * wide(other)).cast("double")
    over_x, over_y = spread("xx", "x", "x"), spread("yy", "y", "y")
    correlation = F.when((F.col("n") > 1) & (over_x > 0) & (over_y > 0), F.round(spread("xy", "x", "y") / (F.sqrt(over_x) * F.sqrt(over_y)), 6))
    found = sums.select("city_a", "city_b", "n", correlation.alias("correlation"))
    return pairs.join(found, ["city_a", "city_b"], "left").select(
        "site_order_a", "site_order_b", "city_a", "city_b", F.round("distance_km", 1).alias("distance_km"), F.coalesce("n", F.lit(0)).alias("shared_hours"), "correlation"
    )


def risk_briefing(live: DataFrame, readings: DataFrame, sites: DataFrame, threshold: float = settings.BREACH_THRESHOLD, anchor: datetime.datetime = settings.TREND_ANCHOR) -> DataFrame:
    """One line per registry site on the latest pull, the worst first: breach or not, how far, how reliable, which trend."""
    value = coerce_pm25(F.col("pm2_5"))
    pulled = live.select("city", parse_feed_hour(F.col("reading_time")).alias("reading_time"), value.alias("pm2_5"))
    lines = sites.select("site_order", "city").join(pulled, "city", "left").join(trend_labels(readings, anchor).select("city", "trend"), "city", "left")
    v = F.col("pm2_5")
    status = F.when(v.isNull(), "no reading").when(v > threshold, "breach").otherwise("ok")
    micro = lambda c: (means.exact_value(c) * 1_000_000).cast("decimal(30,0)")
    times = means.tenths_to_double(means.half_up_quotient(micro(v) * 10, micro(F.lit(threshold))))
    return lines.select(
        "site_order", "city", status.alias("status"), "reading_time", "pm2_5", times.alias("times_guideline"), (v > settings.OUTLIER_THRESHOLD).alias("unreliable"), "trend"
    ).orderBy(v.desc_nulls_last(), "site_order")
