"""Monitor events: what the poll monitor reports for each poll.

Per poll: an ALERT for every site decided ok whose value is a JSON number above the threshold,
a WARNING for every registry site without a reading, and one OK when nothing breached (even if
every site failed; ``sites_reporting`` shows that). The same functions run over a whole table of
responses in batch and over each micro-batch of landed polls in the streaming monitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import settings
from airsift.operators import feed, polls

ALERT, WARNING, OK = "ALERT", "WARNING", "OK"

# Log lines as the monitor writes them; the dash is an em dash and the unit is micrograms per m³.
ALERT_LINE = "ALERT — %s PM2.5 = %s exceeds %s µg/m³ threshold"
WARNING_LINE = "WARNING — could not fetch a reading for %s this poll"
OK_LINE = "OK — no city exceeded %s µg/m³ this poll"


def _threshold_text(threshold: float) -> str:
    return repr(float(threshold))


def log_line(level: Column, city: Column, value_text: Column, threshold: float) -> Column:
    """The human-readable line of one event."""
    limit = F.lit(_threshold_text(threshold))
    return (
        F.when(level == ALERT, F.format_string(ALERT_LINE, city, value_text, limit))
        .when(level == WARNING, F.format_string(WARNING_LINE, city))
        .otherwise(F.format_string(OK_LINE, limit))
    )


def _line_order(group: int, site_order: Column, city: Column) -> Column:
    """Sort key of a log line within its poll: warnings (0) before alerts and OK (1)."""
    return F.struct(
        F.lit(group).alias("group"), site_order.cast("int").alias("site_order"), city.alias("city")
    ).alias("line_order")


def _value(resolved: DataFrame) -> Column:
    return F.when(F.col("value_is_number"), F.col("pm2_5").try_cast("double"))


def breach_alerts(resolved: DataFrame, sites: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """One ALERT per site decided ok whose value is a JSON number above ``threshold``, every poll.

    Repeats across polls are deliberate and outliers are not excluded; a non-numeric value
    raises nothing.
    """
    ok = resolved.filter(F.col("outcome") == "ok")
    value = _value(ok)
    return (
        ok.filter(value > F.lit(threshold))
        .join(sites.select("city", "site_order"), "city", "left")
        .select(
            "poll_id",
            F.lit(ALERT).alias("level"),
            "city",
            value.alias("pm2_5"),
            F.col("pm2_5").alias("value_text"),
            _line_order(1, F.col("site_order"), F.col("city")),
        )
    )


def missing_site_warnings(responses: DataFrame, sites: DataFrame, resolved: DataFrame) -> DataFrame:
    """One WARNING per registry site without a reading in a poll, absent sites included."""
    return polls.failed_sites(responses, sites, resolved).select(
        "poll_id",
        F.lit(WARNING).alias("level"),
        "city",
        F.lit(None).cast("double").alias("pm2_5"),
        F.lit(None).cast("string").alias("value_text"),
        _line_order(0, F.col("site_order"), F.col("city")),
    )


def all_clear(poll_ids: DataFrame, alerts: DataFrame) -> DataFrame:
    """One OK per poll without an alert, even when every site failed."""
    return poll_ids.join(alerts.select("poll_id"), "poll_id", "left_anti").select(
        "poll_id",
        F.lit(OK).alias("level"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("double").alias("pm2_5"),
        F.lit(None).cast("string").alias("value_text"),
        _line_order(1, F.lit(None).cast("int"), F.lit(None).cast("string")),
    )


def monitor_events(
    responses: DataFrame,
    sites: DataFrame,
    threshold: float = settings.BREACH_THRESHOLD,
    poll_ids: DataFrame | None = None,
) -> DataFrame:
    """All monitor events of the polls in ``responses`` (or of ``poll_ids``, one column poll_id).

    Columns: poll_id, level, city, pm2_5, threshold, sites_reporting, message, plus
    ``value_text`` (the value as written in the body) and ``line_order`` (warnings first, then
    alerts or OK, each in registry order) for rendering log lines.
    """
    resolved = feed.resolved_table(responses)
    if poll_ids is None:
        poll_ids = responses.select("poll_id").distinct()
    reporting = (
        resolved.filter(F.col("outcome") == "ok").groupBy("poll_id").agg(F.count(F.lit(1)).alias("sites_reporting"))
    )
    alerts = breach_alerts(resolved, sites, threshold)
    warnings = missing_site_warnings(responses, sites, resolved)
    events = alerts.unionByName(warnings).unionByName(all_clear(poll_ids, alerts)).join(reporting, "poll_id", "left")
    return events.select(
        F.col("poll_id").cast("long"),
        "level",
        "city",
        "pm2_5",
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("sites_reporting"), F.lit(0).cast("long")).alias("sites_reporting"),
        log_line(F.col("level"), F.col("city"), F.col("value_text"), threshold).alias("message"),
        "value_text",
        "line_order",
    )


EVENT_COLUMNS = ["poll_id", "level", "city", "pm2_5", "threshold", "sites_reporting", "message"]


def events_of_absent_poll(poll_id: int, sites: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """Events of a poll with no landed rows: every registry site warns, and the poll is quiet."""
    warnings = sites.select(
        F.lit(poll_id).cast("long").alias("poll_id"),
        F.lit(WARNING).alias("level"),
        "city",
        F.lit(None).cast("double").alias("pm2_5"),
    )
    ok = sites.sparkSession.range(1).select(
        F.lit(poll_id).cast("long").alias("poll_id"),
        F.lit(OK).alias("level"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("double").alias("pm2_5"),
    )
    both = warnings.unionByName(ok)
    return both.select(
        "poll_id",
        "level",
        "city",
        "pm2_5",
        F.lit(float(threshold)).alias("threshold"),
        F.lit(0).cast("long").alias("sites_reporting"),
        log_line(F.col("level"), F.col("city"), F.lit(None).cast("string"), threshold).alias("message"),
    )


def monitor_log_lines(events: DataFrame, poll_rank: DataFrame) -> DataFrame:
    """Each event as its log line, in log order: by poll, warnings before alerts or OK."""
    lines = events.join(poll_rank.select("poll_id", "poll_rank"), "poll_id", "left").select(
        "poll_id", "level", "city", F.col("message").alias("line"), "poll_rank", "line_order"
    )
    return lines.orderBy("poll_rank", "poll_id", "line_order").select("poll_id", "level", "city", "line")


def alert_counts_by_site(events: DataFrame, sites: DataFrame, poll_rank: DataFrame) -> DataFrame:
    """Per registry site: alerts, warnings, polls seen, highest alert value, latest alerting poll."""
    ranked = events.filter(F.col("city").isNotNull()).join(poll_rank.select("poll_id", "poll_rank"), "poll_id")
    is_alert = F.col("level") == ALERT
    per_site = ranked.groupBy("city").agg(
        F.count_if(is_alert).alias("alerts"),
        F.count_if(F.col("level") == WARNING).alias("warnings"),
        F.max(F.when(is_alert, F.col("pm2_5"))).alias("max_alert_pm2_5"),
        F.max_by(F.col("poll_id"), F.when(is_alert, F.col("poll_rank"))).alias("last_alert_poll_id"),
    )
    n_polls = poll_rank.agg(F.count(F.lit(1)).alias("polls"))
    n = n_polls.first()["polls"]
    return (
        sites.select("site_order", "city")
        .join(per_site, "city", "left")
        .select(
            "site_order",
            "city",
            F.coalesce(F.col("alerts"), F.lit(0).cast("long")).alias("alerts"),
            F.coalesce(F.col("warnings"), F.lit(0).cast("long")).alias("warnings"),
            F.lit(n).cast("long").alias("polls"),
            "max_alert_pm2_5",
            F.col("last_alert_poll_id").cast("long"),
        )
        .orderBy("site_order")
    )


def new_breach_alerts(values: DataFrame, threshold: float = settings.BREACH_THRESHOLD) -> DataFrame:
    """Alerts only where a site newly crosses the threshold, judged in poll order.

    ``values`` holds every site decided ok with a numeric value, the same sites the monitor
    alerts on, with the poll's place in poll order as ``poll_rank``. A breach is new unless the site's latest earlier poll
    with a numeric reading also breached; polls where it failed neither reset nor continue a
    breach. The lag window holds one row per poll of one site. Alerts are not limited to
    the registry.
    """
    by_site = Window.partitionBy("city").orderBy("poll_rank")
    before = F.lag("breached").over(by_site)
    flagged = values.withColumn("_before", before)
    new = flagged.filter(F.col("breached") & ~F.coalesce(F.col("_before"), F.lit(False)))
    return new.select("poll_id", "city", "pm2_5", F.lit(float(threshold)).alias("threshold"))


def breach_notifications(values: DataFrame) -> DataFrame:
    """One message per poll in which sites newly breach the threshold or recover from a breach.

    ``values`` is as for :func:`new_breach_alerts`. A site recovers when it no longer breaches but did in its latest
    earlier poll with a numeric reading. Names are listed in code-point order, or null if there are none; polls without
    any change get no message.
    """
    before = F.coalesce(F.lag("breached").over(Window.partitionBy("city").orderBy("poll_rank")), F.lit(False))
    changed = values.withColumn("_before", before).filter(F.col("breached") != F.col("_before"))

    def listed(which: Column) -> list[Column]:
        names = F.array_join(F.array_sort(F.collect_list(F.when(which, F.col("city")))), ", ")
        return [F.count_if(which), F.when(F.count_if(which) > 0, names)]

    breaches, breached, recoveries, recovered = [*listed(F.col("breached")), *listed(~F.col("breached"))]
    return changed.groupBy("poll_id").agg(
        breaches.alias("new_breaches"), breached.alias("breached_sites"), recoveries.alias("recoveries"), recovered.alias("recovered_sites")
    )
