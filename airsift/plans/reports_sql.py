"""Expected-result SQL (DuckDB dialect) stating what the report jobs return.

Means are exact over values taken to six decimals and rounded half up in integer arithmetic,
which is what the reports promise; plain ``round(avg(x), 1)`` on doubles can land on the wrong
side of a half.
"""

ANCHOR = "TIMESTAMP '2026-07-08 00:00:00'"


def half_up_mean(total: str, n: str) -> str:
    """SQL for round_half_up(total / n, 1) where total is a six-decimal sum; null when n = 0."""
    micro = f"(({total}) * 1000000)::HUGEINT"
    return (
        f"CASE WHEN ({n}) > 0 THEN sign({total}) * ((2 * abs({micro}) + ({n}) * 100000) "
        f"// (2 * ({n}) * 100000)) / 10.0 END"
    )


def half_up_pct(count: str, total: str) -> str:
    """SQL for round_half_up(100 * count / total, 1); null when total = 0."""
    return f"CASE WHEN ({total}) > 0 THEN ((2000 * ({count})::HUGEINT + ({total})) // (2 * ({total}))) / 10.0 END"


def exact(column: str) -> str:
    return f"({column})::DECIMAL(18,6)"


VALID = "is_missing = 0 AND is_outlier = 0"

BREACHES = """SELECT city, reading_time, pm2_5, is_outlier, source
FROM readings WHERE pm2_5 > 15.0 ORDER BY pm2_5 DESC"""

VALID_READINGS = f"SELECT * FROM readings WHERE {VALID}"

_THIS = f"reading_time >= {ANCHOR} - INTERVAL 7 DAY"
_LAST = f"reading_time >= {ANCHOR} - INTERVAL 14 DAY AND reading_time < {ANCHOR} - INTERVAL 7 DAY"

WEEKLY_CTE = f"""weeks AS (
  SELECT city,
         {half_up_mean(f"sum(CASE WHEN {_THIS} THEN {exact('pm2_5')} END)", f"count(CASE WHEN {_THIS} THEN pm2_5 END)")} AS avg_this_week,
         {half_up_mean(f"sum(CASE WHEN {_LAST} THEN {exact('pm2_5')} END)", f"count(CASE WHEN {_LAST} THEN pm2_5 END)")} AS avg_last_week
  FROM readings WHERE {VALID} GROUP BY city
)"""

WEEKLY_AVERAGES = f"WITH {WEEKLY_CTE} SELECT city, avg_this_week, avg_last_week FROM weeks"

WORSENING_SITES = f"""WITH {WEEKLY_CTE}
SELECT city, avg_this_week, avg_last_week FROM weeks WHERE avg_this_week > avg_last_week"""

TREND_CTE = f"""{WEEKLY_CTE}, trend AS (
  SELECT city, avg_this_week, avg_last_week,
         CASE WHEN avg_this_week IS NULL OR avg_last_week IS NULL THEN 'Insufficient data'
              WHEN avg_this_week > avg_last_week THEN 'Worse' ELSE 'Better or same' END AS trend
  FROM weeks
)"""

TREND_LABELS = f"WITH {TREND_CTE} SELECT * FROM trend"

SITE_SUMS_CTE = f"""sums AS (
  SELECT city, sum({exact('pm2_5')}) AS total, count(pm2_5) AS n
  FROM readings WHERE {VALID} GROUP BY city
)"""

SITE_AVERAGES = f"WITH {SITE_SUMS_CTE} SELECT city, {half_up_mean('total', 'n')} AS avg_pm2_5 FROM sums"

RANKING_CTE = f"""{SITE_SUMS_CTE}, ranked AS (
  SELECT city, {half_up_mean('total', 'n')} AS avg_pm2_5,
         CAST(rank() OVER (ORDER BY CASE WHEN n > 0 THEN total / n END DESC NULLS LAST) AS INTEGER) AS rank_byavg,
         CAST(dense_rank() OVER (ORDER BY CASE WHEN n > 0 THEN total / n END DESC NULLS LAST) AS INTEGER) AS denserank_byavg
  FROM sums
)"""

SITE_RANKING = f"""WITH {RANKING_CTE}
SELECT city, avg_pm2_5, rank_byavg, denserank_byavg FROM ranked
ORDER BY avg_pm2_5 DESC NULLS LAST, rank_byavg, city"""

SITE_RANKING_EXPORT = f"""WITH {RANKING_CTE}
SELECT city, avg_pm2_5, rank_byavg AS rank_by_avg FROM ranked
ORDER BY avg_pm2_5 DESC NULLS LAST, rank_byavg, city"""

QUALITY_CTE = f"""quality AS (
  SELECT city, source, count(*) AS total_readings,
         CAST(sum(is_missing) AS BIGINT) AS missing_count,
         {half_up_pct('sum(is_missing)', 'count(*)')} AS pct_missing,
         CAST(sum(is_outlier) AS BIGINT) AS outlier_count,
         {half_up_pct('sum(is_outlier)', 'count(*)')} AS pct_outlier
  FROM readings GROUP BY city, source
)"""

DATA_QUALITY = f"WITH {QUALITY_CTE} SELECT * FROM quality ORDER BY city, source"

STREAM_DATA_QUALITY = f"WITH {QUALITY_CTE} SELECT * FROM quality"

LOAD_SUMMARY = """SELECT count(*) FILTER (WHERE source = 'live') AS live_rows,
       count(*) FILTER (WHERE source = 'dirty') AS dirty_rows,
       count(*) AS total_rows
FROM readings"""

DAILY_MEAN_BREACHES = f"""WITH days AS (
  SELECT city, CAST(reading_time AS DATE) AS day, sum({exact('pm2_5')}) AS total, count(*) AS readings
  FROM readings WHERE {VALID} AND reading_time IS NOT NULL AND pm2_5 IS NOT NULL
  GROUP BY city, CAST(reading_time AS DATE)
)
SELECT city, day, {half_up_mean('total', 'readings')} AS daily_mean, readings FROM days
WHERE {half_up_mean('total', 'readings')} > 15.0"""

BREACH_SUMMARY_BY_SITE = """SELECT city, source, count(*) AS breaches,
       count(*) FILTER (WHERE is_outlier = 1) AS outlier_breaches,
       max(pm2_5) AS max_pm2_5, max(reading_time) AS latest_breach
FROM readings WHERE pm2_5 > 15.0 GROUP BY city, source"""

WEEKLY_MEANS_SERIES = f"""WITH rows AS (
  SELECT city, pm2_5,
         CAST(floor(date_diff('microsecond', {ANCHOR}, reading_time) / 604800000000.0) AS BIGINT) AS week
  FROM readings WHERE {VALID} AND reading_time IS NOT NULL AND pm2_5 IS NOT NULL
), weekly AS (
  SELECT city, week, sum({exact('pm2_5')}) AS total, count(*) AS readings FROM rows GROUP BY city, week
), tenths AS (
  SELECT city, week, readings, {half_up_mean('total', 'readings')} * 10 AS t FROM weekly
)
SELECT city, {ANCHOR} + to_days(CAST(7 * week AS INTEGER)) AS week_start, t / 10.0 AS avg_pm2_5, readings,
       CASE WHEN lag(week) OVER w = week - 1 THEN round(t - lag(t) OVER w) / 10.0 END AS change
FROM tenths WINDOW w AS (PARTITION BY city ORDER BY week)"""

SITE_SCORECARD = f"""WITH {RANKING_CTE}, {TREND_CTE}, q AS (
  SELECT city, count(*) AS total_readings, CAST(sum(is_missing) AS BIGINT) AS missing_count,
         CAST(sum(is_outlier) AS BIGINT) AS outlier_count
  FROM readings GROUP BY city
)
SELECT s.site_order, s.city, r.avg_pm2_5, r.rank_byavg AS rank_by_avg,
       t.avg_this_week, t.avg_last_week, t.trend,
       coalesce(q.total_readings, 0) AS total_readings,
       coalesce(q.missing_count, 0) AS missing_count,
       coalesce(q.outlier_count, 0) AS outlier_count,
       {half_up_pct('coalesce(q.missing_count, 0)', 'coalesce(q.total_readings, 0)')} AS pct_missing
FROM sites s
LEFT JOIN ranked r ON r.city = s.city
LEFT JOIN trend t ON t.city = s.city
LEFT JOIN q ON q.city = s.city
ORDER BY s.site_order"""

SITE_HOURLY_PROFILE = f"""WITH hours AS (
  SELECT city, CAST(hour(reading_time) AS INTEGER) AS hour, sum({exact('pm2_5')}) AS total, count(*) AS readings
  FROM readings WHERE {VALID} AND reading_time IS NOT NULL AND pm2_5 IS NOT NULL
  GROUP BY city, hour(reading_time)
)
SELECT city, hour, {half_up_mean('total', 'readings')} AS avg_pm2_5, readings FROM hours"""

HOURLY_CTE = f"""hourly AS (
  SELECT city, date_trunc('hour', reading_time) AS hour,
         {half_up_mean(f"sum({exact('pm2_5')})", "count(*)")} AS mean
  FROM readings WHERE {VALID} AND reading_time IS NOT NULL AND pm2_5 IS NOT NULL
  GROUP BY city, date_trunc('hour', reading_time)
)"""

BREACH_EPISODES = f"""WITH {HOURLY_CTE}, hot AS (
  SELECT city, hour, mean,
         date_diff('hour', TIMESTAMP '1970-01-01', hour) - row_number() OVER (PARTITION BY city ORDER BY hour) AS island
  FROM hourly WHERE mean > 15.0
)
SELECT city, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, max(mean) AS peak_pm2_5
FROM hot GROUP BY city, island"""

SITE_DATA_GAPS = f"""WITH {HOURLY_CTE}, stepped AS (
  SELECT city, hour, lag(hour) OVER (PARTITION BY city ORDER BY hour) AS previous FROM hourly
)
SELECT city, previous + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, hour) - 1 AS missing_hours
FROM stepped WHERE date_diff('hour', previous, hour) - 1 >= 24"""

COMPARE_SOURCES = f"""WITH hourly AS (
  SELECT city, source, date_trunc('hour', reading_time) AS hour, {half_up_mean(f"sum({exact('pm2_5')})", "count(*)")} AS mean
  FROM readings WHERE {VALID} AND reading_time IS NOT NULL AND isfinite(pm2_5)
  GROUP BY city, source, date_trunc('hour', reading_time)
), shared AS (
  SELECT l.city, {exact('l.mean')} AS live, {exact('d.mean')} AS dirty
  FROM hourly l JOIN hourly d ON d.city = l.city AND d.hour = l.hour AND l.source = 'live' AND d.source = 'dirty'
)
SELECT city, count(*) AS shared_hours, {half_up_mean("sum(live)", "count(*)")} AS live_mean,
       {half_up_mean("sum(dirty)", "count(*)")} AS dirty_mean, {half_up_mean("sum(abs(live - dirty))", "count(*)")} AS mean_abs_diff
FROM shared GROUP BY city"""

SITE_CORRELATION = f"""WITH {HOURLY_CTE}, pairs AS (
  SELECT a.site_order AS site_order_a, b.site_order AS site_order_b, a.city AS city_a, b.city AS city_b,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
  FROM sites a JOIN sites b ON a.site_order < b.site_order
)
SELECT site_order_a, site_order_b, city_a, city_b, round(km, 1) AS distance_km, count(x.mean) AS shared_hours,
       CASE WHEN count(x.mean) > 1 AND min(x.mean) < max(x.mean) AND min(y.mean) < max(y.mean) THEN round(corr(x.mean, y.mean), 6) END AS correlation
FROM pairs LEFT JOIN (hourly x JOIN hourly y ON y.hour = x.hour) ON x.city = city_a AND y.city = city_b
WHERE km <= 1000 GROUP BY ALL"""

SUSPECT_READINGS = """WITH valid AS (
  SELECT id, city, reading_time, pm2_5, CAST(round(pm2_5 * 1000000) AS BIGINT) AS v
  FROM readings WHERE is_missing = 0 AND is_outlier = 0 AND reading_time IS NOT NULL AND isfinite(pm2_5)
), surroundings AS (
  SELECT *, list(v) OVER (PARTITION BY city ORDER BY reading_time RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING) AS vs
  FROM valid
), sorted AS (
  SELECT * EXCLUDE vs, list_sort(vs) AS vs, len(vs) AS n FROM surroundings WHERE len(vs) >= 10
), centred AS (
  SELECT *, vs[(n + 1) // 2] + vs[n // 2 + 1] AS twice_median FROM sorted
), spread AS (
  SELECT *, list_sort(list_transform(vs, lambda x: abs(2 * x - twice_median))) AS ds FROM centred
), judged AS (
  SELECT *, ds[(n + 1) // 2] + ds[n // 2 + 1] AS four_spreads FROM spread
)
SELECT id, city, reading_time, pm2_5, twice_median / 2000000.0::DOUBLE AS local_median, four_spreads / 4000000.0::DOUBLE AS spread, n AS readings
FROM judged WHERE 2 * abs(2 * v - twice_median) > 5 * four_spreads"""
