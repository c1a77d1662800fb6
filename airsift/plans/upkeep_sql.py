"""Expected-result SQL (DuckDB dialect) stating what the upkeep jobs return."""

from airsift.plans.cleaning_sql import CLEANED_CTE, STRIP
from airsift.plans.feed_sql import HOURS_CTE
from airsift.plans.load_sql import FEED_HOUR, LIVE_VALUE
from airsift.plans.reports_sql import TREND_CTE
from airsift.sources.csv_files import NA_WORDS

REFLAG_READINGS = """WITH new AS (
  SELECT *, CASE WHEN pm2_5 >= 0 AND NOT isnan(pm2_5) THEN pm2_5 END AS v FROM readings
), ruled AS (
  SELECT *, CAST(v IS NULL AS INTEGER) AS m, CAST(coalesce(v > 500, false) AS INTEGER) AS o FROM new
)
SELECT id, v AS pm2_5, m AS is_missing, o AS is_outlier, pm2_5 AS old_pm2_5, is_missing AS old_is_missing, is_outlier AS old_is_outlier
FROM ruled WHERE (pm2_5, is_missing, is_outlier) IS DISTINCT FROM (v, m, o)"""

RECONCILE_READINGS = f"""WITH {CLEANED_CTE}, stored AS (
  SELECT r.source_reading_id AS reading_id, count(*) AS stored_rows,
         bool_and((r.city, r.reading_time, r.pm2_5, r.is_missing, r.is_outlier) IS NOT DISTINCT FROM
                  (f.city, f.reading_time, f.pm2_5, CAST(f.is_missing AS INTEGER), CAST(f.is_outlier AS INTEGER))) AS agree
  FROM readings r LEFT JOIN flagged f ON f.reading_id = r.source_reading_id WHERE r.source = 'dirty' GROUP BY ALL
)
SELECT coalesce(s.reading_id, f.reading_id) AS reading_id,
       CASE WHEN s.reading_id IS NULL THEN 'not stored' WHEN f.reading_id IS NULL THEN 'not in file' WHEN NOT agree THEN 'altered' ELSE 'doubled' END AS status,
       coalesce(stored_rows, 0) AS stored_rows
FROM stored s FULL JOIN flagged f ON f.reading_id = s.reading_id
WHERE NOT coalesce(f.reading_id IS NOT NULL AND stored_rows = 1 AND agree, false)"""

LOAD_WITH_QUARANTINE = f"""WITH lines AS (
  SELECT *, regexp_replace(city, {STRIP}, '', 'g') AS name FROM raw_readings
), sorted AS (
  SELECT *, coalesce(name IN ('', {", ".join(f"'{w}'" for w in NA_WORDS)}), true) AS bad FROM lines
)
SELECT ingest_seq, reading_id, city, reading_time, pm2_5,
       (SELECT min(u.ingest_seq) FROM sorted u WHERE u.reading_id = s.reading_id AND NOT u.bad) AS loaded_ingest_seq
FROM sorted s WHERE bad"""

SYNC_LIVE_READINGS = f"""WITH {HOURS_CTE}, new AS (
  SELECT *, row_number() OVER (ORDER BY city, reading_time) AS n FROM history h
  WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.source = 'live' AND r.city = h.city AND r.reading_time = h.reading_time)
)
SELECT r.id, r.source_reading_id, r.city, r.reading_time, coalesce(h.pm2_5, r.pm2_5) AS pm2_5,
       CASE WHEN h.city IS NULL THEN r.is_missing ELSE 0 END AS is_missing,
       CASE WHEN h.city IS NULL THEN r.is_outlier ELSE CAST(h.pm2_5 > 500 AS INTEGER) END AS is_outlier, r.source
FROM readings r LEFT JOIN history h ON r.source = 'live' AND h.city = r.city AND h.reading_time = r.reading_time
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM readings) + n, n, city, reading_time, pm2_5, 0, CAST(pm2_5 > 500 AS INTEGER), 'live' FROM new"""

RISK_BRIEFING = f"""WITH {TREND_CTE}, pulled AS (
  SELECT city, {FEED_HOUR} AS reading_time, {LIVE_VALUE} AS pm2_5 FROM live_staged
)
SELECT s.site_order, s.city, CASE WHEN p.pm2_5 IS NULL THEN 'no reading' WHEN p.pm2_5 > 15 THEN 'breach' ELSE 'ok' END AS status,
       p.reading_time, p.pm2_5, CAST(round(CAST(p.pm2_5 AS DECIMAL(18, 6)) * 10 / 15) AS DOUBLE) / 10 AS times_guideline, p.pm2_5 > 500 AS unreliable, t.trend
FROM sites s LEFT JOIN pulled p ON p.city = s.city LEFT JOIN trend t ON t.city = s.city
ORDER BY p.pm2_5 DESC NULLS LAST, s.site_order"""
