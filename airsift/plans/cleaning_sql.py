"""Expected-result SQL (DuckDB dialect) stating what the cleaning jobs return.

Tables are views named after the input tables. The SQL restates the cleaning rules directly,
with DuckDB's own functions, so it checks the Spark jobs rather than mirroring them.
"""

# Outer white space: ASCII blanks and vertical tab, next-line, and every Unicode space separator.
STRIP = r"'^[\s\x0B\p{Z}\x{85}]+|[\s\x0B\p{Z}\x{85}]+$'"

CLEAN_CITY = (
    r"array_to_string(list_transform(regexp_extract_all(regexp_replace(city, " + STRIP + r", '', 'g'), "
    r"'(\p{L}+|\P{L}+)', 1), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') "
    r"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
)

PARSE_TIME = r"""coalesce(
      CASE WHEN regexp_matches(reading_time, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
           THEN try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(reading_time, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$')
           THEN try_strptime(reading_time, '%d/%m/%Y %H:%M') END)"""


def parse_value(column: str) -> str:
    """The PM2.5 rule: a decimal literal or infinity after stripping, else null; negatives null."""
    text = f"regexp_replace({column}, {STRIP}, '', 'g')"
    number = (
        f"CASE WHEN regexp_matches({text}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"OR regexp_matches(lower({text}), '^[+-]?(inf|infinity)$') THEN try_cast({text} AS DOUBLE) END"
    )
    return f"CASE WHEN ({number}) >= 0 THEN ({number}) END"


# The cleaned rows with their kept line position.
CLEANED_CTE = f"""cleaned AS (
  SELECT reading_id, ingest_seq,
         {CLEAN_CITY} AS city,
         {PARSE_TIME} AS reading_time,
         {parse_value("pm2_5")} AS pm2_5
  FROM raw_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_seq) = 1
), flagged AS (
  SELECT reading_id, ingest_seq, city, reading_time, pm2_5,
         pm2_5 IS NULL AS is_missing,
         coalesce(pm2_5 > 500.0, false) AS is_outlier
  FROM cleaned
)"""

CLEAN_DIRTY_READINGS = f"""WITH {CLEANED_CTE}
SELECT reading_id, city, reading_time, pm2_5, is_missing, is_outlier FROM flagged"""

CLEANING_SUMMARY = f"""WITH {CLEANED_CTE}
SELECT (SELECT count(*) FROM raw_readings) - count(*) AS duplicates_removed,
       count(*) AS cleaned_rows,
       count(*) FILTER (WHERE is_missing) AS missing_count,
       count(*) FILTER (WHERE is_outlier) AS outlier_count
FROM flagged"""

QUARANTINE_CONFLICTS = f"""WITH lines AS (
  SELECT reading_id, ingest_seq, {CLEAN_CITY} AS city, {PARSE_TIME} AS reading_time, {parse_value("pm2_5")} AS pm2_5
  FROM raw_readings
), kept AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_seq) = 1
)
SELECT l.ingest_seq, l.reading_id, k.ingest_seq AS kept_ingest_seq, l.city, l.reading_time, l.pm2_5,
       k.pm2_5 IS NULL AND l.pm2_5 IS NOT NULL AS value_lost
FROM lines l JOIN kept k ON k.reading_id = l.reading_id AND k.ingest_seq <> l.ingest_seq
WHERE (l.city, l.reading_time, l.pm2_5) IS DISTINCT FROM (k.city, k.reading_time, k.pm2_5)"""
