"""Report jobs: each reads the stored readings table from a tables folder and returns a report."""

from pyspark.sql import DataFrame, SparkSession

from airsift.operators import forecast, reports, suspects
from airsift.session import stage
from airsift.sources.tables import read_live_staged, read_readings, read_sites


def breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.breaches(read_readings(spark, tables_dir))


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.valid_readings(read_readings(spark, tables_dir))


def weekly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_averages(read_readings(spark, tables_dir))


def worsening_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worsening cities at the dashboard's fixed anchor, so that reruns agree."""
    from airsift import settings

    return reports.worsening_sites(read_readings(spark, tables_dir), anchor=settings.TREND_ANCHOR)


def trend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_labels(read_readings(spark, tables_dir))


def site_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_averages(read_readings(spark, tables_dir))


def site_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_ranking(read_readings(spark, tables_dir))


def site_ranking_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_ranking_export(read_readings(spark, tables_dir))


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.data_quality(read_readings(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_summary(read_readings(spark, tables_dir))


def daily_mean_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_mean_breaches(read_readings(spark, tables_dir))


def approx_site_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_site_percentiles(read_readings(spark, tables_dir))


def breach_summary_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.breach_summary_by_site(read_readings(spark, tables_dir))


def weekly_means_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_means_series(read_readings(spark, tables_dir))


def site_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_scorecard(read_readings(spark, tables_dir), read_sites(spark, tables_dir))


def site_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_hourly_profile(read_readings(spark, tables_dir))


def breach_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.breach_episodes(read_readings(spark, tables_dir))


def site_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_data_gaps(read_readings(spark, tables_dir))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live against cleaned readings of the same city and hour."""
    return reports.compare_sources(read_readings(spark, tables_dir))


def site_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the hourly means of nearby sites agree."""
    return reports.site_correlation(read_readings(spark, tables_dir), read_sites(spark, tables_dir))


def risk_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest pull for stakeholders, one line per site; prints how many sites are in breach, ok and silent."""
    briefing = reports.risk_briefing(read_live_staged(spark, tables_dir), read_readings(spark, tables_dir), read_sites(spark, tables_dir))
    counts = {r["status"]: r["count"] for r in briefing.groupBy("status").count().collect()}
    print(f"{counts.get('breach', 0)} sites in breach, {counts.get('ok', 0)} ok, {counts.get('no reading', 0)} without a reading")
    return briefing


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings far out of line with the same site's readings around them."""
    return suspects.suspect_readings(read_readings(spark, tables_dir))


def forecast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly forecasts per site for the week after the anchor; prints how far off they are where readings exist already."""
    readings, sites = read_readings(spark, tables_dir), read_sites(spark, tables_dir)
    forecasts = stage(forecast.forecast_readings(readings, sites), "forecasts")
    error = forecast.forecast_error(forecasts, readings, sites).first()
    if error.readings:
        print(f"mean absolute error {error.mean_abs_error:.2f} µg/m³ over {error.readings} readings")
    return forecasts
