"""Expected-result SQL (DuckDB dialect) stating what the feed and monitor jobs return.

Outcomes are decided by DuckDB's own JSON functions: a body is a JSON object when it is valid
JSON of type OBJECT; the hourly arrays are aligned at their ends and scanned from the end for
the first non-null value.
"""

from airsift.plans.cleaning_sql import parse_value
from airsift.plans.reports_sql import half_up_mean

_BODY_OK = "json_valid(body) AND json_type(body) = 'OBJECT'"

ATTEMPTS_CTE = f"""attempts AS (
  SELECT DISTINCT ON (poll_id, city, attempt) poll_id, city, attempt, fetched_at, transport_error, http_status, body
  FROM responses ORDER BY poll_id, city, attempt
), parsed AS (
  SELECT poll_id, city, attempt, fetched_at, transport_error, http_status,
         CASE WHEN body IS NOT NULL AND {_BODY_OK} THEN true ELSE false END AS is_object,
         CASE WHEN body IS NOT NULL AND {_BODY_OK} AND json_type(body, '$.hourly.time') = 'ARRAY'
              THEN CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t,
         CASE WHEN body IS NOT NULL AND {_BODY_OK} AND json_type(body, '$.hourly.pm2_5') = 'ARRAY'
              THEN CAST(json_extract(body, '$.hourly.pm2_5') AS JSON[]) END AS v
  FROM attempts
), aligned AS (
  SELECT *, list_reverse(t)[1:least(len(t), len(v))] AS rt, list_reverse(v)[1:least(len(t), len(v))] AS rv
  FROM parsed
), located AS (
  SELECT *, list_filter(range(1, len(rv) + 1), lambda i: rv[i] IS NOT NULL)[1] AS pos FROM aligned
), classified AS (
  SELECT poll_id, city, attempt, fetched_at,
         CASE WHEN transport_error IS NOT NULL THEN transport_error
              WHEN http_status >= 400 THEN 'http_error'
              WHEN NOT is_object THEN 'malformed'
              WHEN coalesce(len(t), 0) = 0 OR coalesce(len(v), 0) = 0 THEN 'no_data'
              WHEN pos IS NULL THEN 'all_null'
              ELSE 'ok' END AS outcome,
         rt[pos] AS reading_time,
         CASE WHEN json_type(rv[pos]) = 'VARCHAR' THEN json_extract_string(rv[pos], '$') ELSE CAST(rv[pos] AS VARCHAR) END AS pm2_5,
         json_type(rv[pos]) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS value_is_number,
         transport_error
  FROM located
), outcomes AS (
  SELECT *, outcome IN ('timeout', 'connection_error', 'http_error') OR transport_error IS NOT NULL AS retryable
  FROM classified
)"""

RESOLVED_CTE = f"""{ATTEMPTS_CTE}, decided AS (
  SELECT poll_id, city, min(attempt) FILTER (WHERE NOT retryable AND attempt BETWEEN 1 AND 3) AS decided_at
  FROM outcomes GROUP BY poll_id, city
), resolved AS (
  SELECT d.poll_id, d.city,
         coalesce(o.outcome, 'exhausted') AS outcome,
         d.decided_at AS attempt,
         (SELECT CAST(count(DISTINCT a.attempt) AS INTEGER) FROM outcomes a
           WHERE a.poll_id = d.poll_id AND a.city = d.city AND a.attempt BETWEEN 1 AND 3
             AND (d.decided_at IS NULL OR a.attempt <= d.decided_at)) AS attempts,
         o.fetched_at, o.reading_time, o.pm2_5, o.value_is_number
  FROM decided d
  LEFT JOIN outcomes o ON o.poll_id = d.poll_id AND o.city = d.city AND o.attempt = d.decided_at
), live AS (
  SELECT poll_id, city, reading_time, pm2_5, fetched_at FROM resolved WHERE outcome = 'ok'
)"""

POLLS_CTE = """polls AS (
  SELECT poll_id, min(fetched_at) AS first_fetch,
         row_number() OVER (ORDER BY min(fetched_at), poll_id) AS poll_rank
  FROM responses GROUP BY poll_id
)"""

FAILED_CTE = f"""{RESOLVED_CTE}, {POLLS_CTE}, failed AS (
  SELECT p.poll_id, s.city, s.site_order, coalesce(r.outcome, 'absent') AS reason, p.poll_rank
  FROM polls p CROSS JOIN sites s
  LEFT JOIN resolved r ON r.poll_id = p.poll_id AND r.city = s.city
  WHERE r.outcome IS NULL OR r.outcome <> 'ok'
)"""

CLASSIFY_RESPONSES = f"""WITH {ATTEMPTS_CTE}
SELECT poll_id, city, attempt, outcome, retryable FROM outcomes"""

RESOLVE_ATTEMPTS = f"""WITH {RESOLVED_CTE}
SELECT poll_id, city, outcome, attempt, attempts FROM resolved"""

EXTRACT_LIVE = f"WITH {RESOLVED_CTE} SELECT * FROM live"

FAILED_SITES = f"WITH {FAILED_CTE} SELECT poll_id, city, site_order, reason FROM failed"

FETCH_SUMMARY = f"""WITH {FAILED_CTE}, counts AS (
  SELECT p.poll_id,
         (SELECT count(*) FROM resolved r JOIN sites s ON s.city = r.city
           WHERE r.poll_id = p.poll_id AND r.outcome = 'ok') AS succeeded,
         (SELECT count(*) FROM failed f WHERE f.poll_id = p.poll_id) AS failed,
         (SELECT string_agg(f.city, ', ' ORDER BY f.site_order) FROM failed f WHERE f.poll_id = p.poll_id) AS failed_sites
  FROM polls p
)
SELECT poll_id, succeeded, failed, failed_sites FROM counts"""

FUTURE_LIVE_READINGS = f"""WITH {RESOLVED_CTE}, hours AS (
  SELECT poll_id, city,
         CASE WHEN regexp_matches(reading_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(reading_time, '%Y-%m-%dT%H:%M') END AS hour,
         fetched_at, pm2_5
  FROM live
)
SELECT poll_id, city, hour AS reading_time, fetched_at,
       date_diff('microsecond', fetched_at, hour) / 3600000000.0 AS hours_ahead, pm2_5
FROM hours WHERE hour > fetched_at"""

SITE_OUTAGE_RUNS = f"""WITH {FAILED_CTE}, islands AS (
  SELECT city, poll_id, poll_rank,
         poll_rank - row_number() OVER (PARTITION BY city ORDER BY poll_rank) AS island
  FROM failed
)
SELECT city, arg_min(poll_id, poll_rank) AS first_poll_id, arg_max(poll_id, poll_rank) AS last_poll_id,
       count(*) AS failed_polls
FROM islands GROUP BY city, island"""

EVENTS_CTE = f"""{FAILED_CTE}, reporting AS (
  SELECT poll_id, count(*) AS sites_reporting FROM resolved WHERE outcome = 'ok' GROUP BY poll_id
), alerts AS (
  SELECT r.poll_id, 'ALERT' AS level, r.city, CAST(r.pm2_5 AS DOUBLE) AS pm2_5, r.pm2_5 AS value_text,
         1 AS grp, s.site_order
  FROM resolved r LEFT JOIN sites s ON s.city = r.city
  WHERE r.outcome = 'ok' AND r.value_is_number AND CAST(r.pm2_5 AS DOUBLE) > 15.0
), events AS (
  SELECT * FROM alerts
  UNION ALL
  SELECT poll_id, 'WARNING', city, NULL, NULL, 0, site_order FROM failed
  UNION ALL
  SELECT p.poll_id, 'OK', NULL, NULL, NULL, 1, NULL FROM polls p
  WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.poll_id = p.poll_id)
), rendered AS (
  SELECT e.poll_id, e.level, e.city, e.pm2_5, 15.0::DOUBLE AS threshold,
         coalesce(r.sites_reporting, 0) AS sites_reporting,
         CASE e.level
           WHEN 'ALERT' THEN 'ALERT — ' || e.city || ' PM2.5 = ' || e.value_text || ' exceeds 15.0 µg/m³ threshold'
           WHEN 'WARNING' THEN 'WARNING — could not fetch a reading for ' || e.city || ' this poll'
           ELSE 'OK — no city exceeded 15.0 µg/m³ this poll' END AS message,
         e.grp, e.site_order
  FROM events e LEFT JOIN reporting r ON r.poll_id = e.poll_id
)"""

MONITOR_POLLS = f"""WITH {EVENTS_CTE}
SELECT poll_id, level, city, pm2_5, threshold, sites_reporting, message FROM rendered"""

MONITOR_ONCE = f"""WITH {EVENTS_CTE}
SELECT poll_id, level, city, pm2_5, threshold, sites_reporting, message FROM rendered
WHERE poll_id = (SELECT poll_id FROM polls ORDER BY poll_rank DESC LIMIT 1)"""

MONITOR_LOG_LINES = f"""WITH {EVENTS_CTE}
SELECT r.poll_id, r.level, r.city, r.message AS line FROM rendered r JOIN polls p ON p.poll_id = r.poll_id
ORDER BY p.poll_rank, r.grp, r.site_order, r.city"""

ALERT_COUNTS_BY_SITE = f"""WITH {EVENTS_CTE}, ranked AS (
  SELECT r.*, p.poll_rank FROM rendered r JOIN polls p ON p.poll_id = r.poll_id WHERE r.city IS NOT NULL
)
SELECT s.site_order, s.city,
       (SELECT count(*) FROM ranked e WHERE e.city = s.city AND e.level = 'ALERT') AS alerts,
       (SELECT count(*) FROM ranked e WHERE e.city = s.city AND e.level = 'WARNING') AS warnings,
       (SELECT count(*) FROM polls) AS polls,
       (SELECT max(e.pm2_5) FROM ranked e WHERE e.city = s.city AND e.level = 'ALERT') AS max_alert_pm2_5,
       (SELECT arg_max(e.poll_id, e.poll_rank) FROM ranked e WHERE e.city = s.city AND e.level = 'ALERT') AS last_alert_poll_id
FROM sites s ORDER BY s.site_order"""

CHANGES_CTE = f"""{RESOLVED_CTE}, {POLLS_CTE}, vals AS (
  SELECT r.poll_id, r.city, p.poll_rank, CAST(r.pm2_5 AS DOUBLE) AS pm2_5, CAST(r.pm2_5 AS DOUBLE) > 15.0 AS breached
  FROM resolved r JOIN polls p ON p.poll_id = r.poll_id
  WHERE r.outcome = 'ok' AND r.value_is_number
), judged AS (
  SELECT *, lag(breached) OVER (PARTITION BY city ORDER BY poll_rank) AS before FROM vals
)"""

NEW_BREACH_ALERTS = f"""WITH {CHANGES_CTE}
SELECT poll_id, city, pm2_5, 15.0::DOUBLE AS threshold FROM judged WHERE breached AND NOT coalesce(before, false)"""

BREACH_NOTIFICATIONS = f"""WITH {CHANGES_CTE}
SELECT poll_id, count(*) FILTER (breached) AS new_breaches, string_agg(city, ', ' ORDER BY city) FILTER (breached) AS breached_sites,
       count(*) FILTER (NOT breached) AS recoveries, string_agg(city, ', ' ORDER BY city) FILTER (NOT breached) AS recovered_sites
FROM judged WHERE breached <> coalesce(before, false) GROUP BY poll_id"""

STREAM_LIVE_READINGS = EXTRACT_LIVE

STALE_LIVE_READINGS = f"""WITH {RESOLVED_CTE}, hours AS (
  SELECT poll_id, city,
         CASE WHEN regexp_matches(reading_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(reading_time, '%Y-%m-%dT%H:%M') END AS hour,
         fetched_at, pm2_5
  FROM live
)
SELECT poll_id, city, hour AS reading_time, fetched_at,
       date_diff('microsecond', hour, fetched_at) / 3600000000.0 AS hours_behind, pm2_5
FROM hours WHERE date_diff('microsecond', hour, fetched_at) / 3600000000.0 > 3.0"""

HOURS_CTE = f"""{RESOLVED_CTE}, {POLLS_CTE}, texts AS (
  SELECT r.poll_id, r.city, r.fetched_at, u.i AS back, l.rt[u.i] AS reading_time,
         CASE WHEN json_type(l.rv[u.i]) = 'VARCHAR' THEN json_extract_string(l.rv[u.i], '$') ELSE CAST(l.rv[u.i] AS VARCHAR) END AS pm2_5
  FROM resolved r JOIN located l ON l.poll_id = r.poll_id AND l.city = r.city AND l.attempt = r.attempt,
       unnest(range(1, len(l.rv) + 1)) AS u(i)
  WHERE r.outcome = 'ok'
), hours AS (
  SELECT poll_id, city, fetched_at, back,
         CASE WHEN regexp_matches(reading_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(reading_time, '%Y-%m-%dT%H:%M') END AS reading_time,
         {parse_value("pm2_5")} AS pm2_5
  FROM texts
), usable AS (
  SELECT * FROM hours WHERE reading_time IS NOT NULL AND pm2_5 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, city, reading_time ORDER BY back) = 1
), history AS (
  SELECT u.city, u.reading_time, arg_max(u.pm2_5, p.poll_rank) AS pm2_5, arg_max(u.poll_id, p.poll_rank) AS poll_id, count(*) AS polls
  FROM usable u JOIN polls p ON p.poll_id = u.poll_id
  WHERE u.reading_time <= u.fetched_at GROUP BY u.city, u.reading_time
)"""

FEED_HOURLY_HISTORY = f"""WITH {HOURS_CTE}
SELECT city, reading_time, pm2_5, CAST(pm2_5 > 500 AS INTEGER) AS is_outlier, poll_id, polls FROM history"""

FORECAST_ACCURACY = f"""WITH {HOURS_CTE}, pairs AS (
  SELECT CAST(ceil(date_diff('microsecond', u.fetched_at, u.reading_time) / 3600000000.0) AS INTEGER) AS hours_ahead,
         CAST(u.pm2_5 AS DECIMAL(18, 6)) - CAST(h.pm2_5 AS DECIMAL(18, 6)) AS error
  FROM usable u JOIN history h ON h.city = u.city AND h.reading_time = u.reading_time
  WHERE u.reading_time > u.fetched_at AND u.pm2_5 <= 500 AND h.pm2_5 <= 500
)
SELECT hours_ahead, count(*) AS forecasts, {half_up_mean("sum(abs(error))", "count(*)")} AS mean_abs_error,
       {half_up_mean("sum(error)", "count(*)")} AS bias
FROM pairs GROUP BY hours_ahead"""

POLL_LANDING_DELAYS = """WITH per_key AS (
  SELECT poll_id, city, attempt, count(*) AS copies, min(fetched_at) AS fetched, max(landed_at) AS landed
  FROM responses GROUP BY poll_id, city, attempt
)
SELECT poll_id, min(fetched) AS first_fetch, max(fetched) AS last_fetch, max(landed) AS landed_at,
       date_diff('microsecond', max(fetched), max(landed)) / 60000000.0 AS delay_minutes, max(copies) AS copies
FROM per_key GROUP BY poll_id"""
