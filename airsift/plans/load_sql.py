"""Expected-result SQL (DuckDB dialect) stating what the table-building jobs return."""

from airsift.plans.cleaning_sql import CLEANED_CTE, parse_value
from airsift.plans.feed_sql import POLLS_CTE, RESOLVED_CTE
from airsift.plans.reports_sql import BREACHES, DATA_QUALITY, SITE_RANKING_EXPORT, TREND_LABELS

FEED_HOUR = (
    "CASE WHEN regexp_matches(reading_time, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}$') "
    "THEN try_strptime(reading_time, '%Y-%m-%dT%H:%M') END"
)

LIVE_VALUE = parse_value("CAST(pm2_5 AS VARCHAR)")

_DIRTY_ROWS = """dirty AS (
  SELECT reading_id AS source_reading_id, city, reading_time, pm2_5,
         CAST(is_missing AS INTEGER) AS is_missing, CAST(is_outlier AS INTEGER) AS is_outlier,
         'dirty' AS source, ingest_seq
  FROM flagged
)"""


def _conformed_live(source: str, numbering: str) -> str:
    return f"""live_rows AS (
  SELECT *, {LIVE_VALUE} AS value, {FEED_HOUR} AS hour,
         row_number() OVER ({numbering}) AS source_reading_id
  FROM {source}
), live_conformed AS (
  SELECT source_reading_id, city, hour AS reading_time, value AS pm2_5,
         CAST(value IS NULL AS INTEGER) AS is_missing, CAST(coalesce(value > 500.0, false) AS INTEGER) AS is_outlier,
         'live' AS source, live_key
  FROM live_rows
)"""


LOAD_READINGS = f"""WITH {CLEANED_CTE}, {_DIRTY_ROWS}, staged AS (
  SELECT l.*, s.site_order FROM live_staged l LEFT JOIN sites s ON s.city = l.city
), {_conformed_live("(SELECT *, 0 AS live_key FROM staged)", "ORDER BY site_order NULLS LAST, city")}
SELECT row_number() OVER (ORDER BY src, k1, k2) AS id, source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source
FROM (
  SELECT *, 0 AS src, source_reading_id AS k1, 0 AS k2 FROM live_conformed
  UNION ALL
  SELECT source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source, 0, 1, ingest_seq, 0 FROM dirty
)"""

INGEST_END_TO_END = f"""WITH {CLEANED_CTE}, {_DIRTY_ROWS}, {RESOLVED_CTE}, polled AS (
  SELECT l.*, s.site_order, l.poll_id AS live_key FROM live l LEFT JOIN sites s ON s.city = l.city
), {_conformed_live("polled", "PARTITION BY poll_id ORDER BY site_order NULLS LAST, city")}
SELECT row_number() OVER (ORDER BY src, k1, k2) AS id, source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source
FROM (
  SELECT *, 0 AS src, live_key AS k1, source_reading_id AS k2 FROM live_conformed
  UNION ALL
  SELECT source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source, 0, 1, ingest_seq, 0 FROM dirty
)"""

APPEND_CLEANED_READINGS = f"""WITH {CLEANED_CTE}, {_DIRTY_ROWS}
SELECT * FROM readings
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM readings) + row_number() OVER (ORDER BY ingest_seq) AS id,
       source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source
FROM dirty"""

UPSERT_DIRTY_READINGS = f"""WITH {CLEANED_CTE}, {_DIRTY_ROWS}
SELECT r.id, r.source_reading_id,
       CASE WHEN d.source_reading_id IS NOT NULL THEN d.city ELSE r.city END AS city,
       CASE WHEN d.source_reading_id IS NOT NULL THEN d.reading_time ELSE r.reading_time END AS reading_time,
       CASE WHEN d.source_reading_id IS NOT NULL THEN d.pm2_5 ELSE r.pm2_5 END AS pm2_5,
       CASE WHEN d.source_reading_id IS NOT NULL THEN d.is_missing ELSE r.is_missing END AS is_missing,
       CASE WHEN d.source_reading_id IS NOT NULL THEN d.is_outlier ELSE r.is_outlier END AS is_outlier,
       r.source
FROM readings r LEFT JOIN dirty d ON r.source = 'dirty' AND r.source_reading_id = d.source_reading_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM readings) + row_number() OVER (ORDER BY ingest_seq) AS id,
       source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source
FROM dirty d
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.source = 'dirty' AND r.source_reading_id = d.source_reading_id)"""

APPEND_POLL_HISTORY = f"""WITH {RESOLVED_CTE}, {POLLS_CTE}, polled AS (
  SELECT l.*, s.site_order, p.poll_rank AS live_key FROM live l
  JOIN polls p ON p.poll_id = l.poll_id LEFT JOIN sites s ON s.city = l.city
), {_conformed_live("polled", "PARTITION BY poll_id ORDER BY site_order NULLS LAST, city")}
SELECT (SELECT coalesce(max(id), 0) FROM readings) + row_number() OVER (ORDER BY live_key, source_reading_id) AS id,
       source_reading_id, city, reading_time, pm2_5, is_missing, is_outlier, source
FROM live_conformed"""

EXPORT_DASHBOARD = f"""SELECT 'breaches' AS report, (SELECT count(*) FROM ({BREACHES})) AS rows
UNION ALL SELECT 'trend', (SELECT count(*) FROM ({TREND_LABELS}))
UNION ALL SELECT 'ranking', (SELECT count(*) FROM ({SITE_RANKING_EXPORT}))
UNION ALL SELECT 'data_quality', (SELECT count(*) FROM ({DATA_QUALITY}))"""
