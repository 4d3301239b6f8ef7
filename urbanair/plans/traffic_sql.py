"""DuckDB statements of the traffic queries over the raw tables, used to test them."""

from urbanair.plans.geo_sql import GEO_CTES

# Raw rows with their cleaned id, parsed time and first failing check.
_CLASSIFIED = r"""
parsed AS (
  SELECT *, trim(replace(identif, '"', ''), ' ') AS clean_id,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND CAST(substr(ts, 12, 2) AS INTEGER) < 24 AND CAST(substr(ts, 15, 2) AS INTEGER) < 60
               AND CAST(substr(ts, 18, 2) AS INTEGER) < 60
               AND TRY_CAST(substr(ts, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(ts AS TIMESTAMP) END AS ts_parsed
  FROM traffic_raw
),
classified AS (
  SELECT *,
    CASE WHEN coalesce(clean_id, '') = '' THEN 'no_id'
         WHEN ts IS NULL OR trim(ts, ' ') = '' THEN 'no_date'
         WHEN ts_parsed IS NULL THEN 'bad_date'
         WHEN intensity IS NULL OR occupation IS NULL OR load IS NULL OR velocity IS NULL
              OR integration IS NULL THEN 'bad_measure' END AS reason
  FROM parsed
)
"""

# One row per lookup key of the sensor catalog with the winning station.
_KEYS = r"""
key_forms AS (
  SELECT id AS key, 1 AS pass, id, station FROM catalog
  UNION ALL SELECT '0' || id, 1, id, station FROM catalog
  UNION ALL SELECT central_code, 2, id, station FROM catalog
  UNION ALL SELECT '0' || central_code, 2, id, station FROM catalog
),
keys AS (
  SELECT key, station, pass FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY pass, id, station NULLS LAST) AS r
    FROM key_forms WHERE key IS NOT NULL)
  WHERE r = 1
),
prepared AS (
  SELECT c.clean_id AS identif, c.ts_parsed AS ts, CAST(c.ts_parsed AS DATE) AS date,
         year(c.ts_parsed) AS year, month(c.ts_parsed) AS month, day(c.ts_parsed) AS day,
         c.intensity, c.occupation, c.load, c.type, c.velocity, c.error, c.integration,
         k.station, c.file
  FROM classified c LEFT JOIN keys k ON k.key = c.clean_id
  WHERE c.reason IS NULL
)
"""

TRAFFIC_CTES = GEO_CTES + "," + _CLASSIFIED + "," + _KEYS

READ_RAW_TRAFFIC_SQL = "WITH" + _CLASSIFIED + r"""
SELECT clean_id AS identif, ts_parsed AS ts, ts AS ts_text, intensity, occupation, load, type,
       velocity, error, integration, file
FROM classified
"""

TRAFFIC_REJECTS_SQL = "WITH" + _CLASSIFIED + r"""
SELECT identif, ts, file, reason FROM classified WHERE reason IS NOT NULL
"""

PREPARE_TRAFFIC_SQL = TRAFFIC_CTES + r"""
SELECT identif, ts, date, year, month, day, intensity, occupation, load, type, velocity, error,
       integration, station, file
FROM prepared
"""

ASSIGN_STATION_SQL = TRAFFIC_CTES + r"""
SELECT i.identif, k.station, k.pass
FROM (SELECT DISTINCT clean_id AS identif FROM classified WHERE clean_id <> '') i
LEFT JOIN keys k ON k.key = i.identif
"""

UNMATCHED_TRAFFIC_IDS_SQL = TRAFFIC_CTES + r"""
SELECT identif, count(*) AS readings, count(*) FILTER (WHERE error = 'N') AS valid
FROM prepared WHERE station IS NULL GROUP BY identif
"""

TRAFFIC_QUALITY_BY_FILE_SQL = TRAFFIC_CTES + r"""
SELECT c.file, count(*) AS lines,
       count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE c.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE c.reason IS NULL AND c.error IS DISTINCT FROM 'N') AS faulty,
       count(*) FILTER (WHERE c.reason IS NULL AND k.station IS NULL) AS unmatched,
       count(*) FILTER (WHERE c.reason IS NULL AND (
           month(c.ts_parsed) <> TRY_CAST(substr(c.file, 1, 2) AS INTEGER)
           OR year(c.ts_parsed) <> TRY_CAST(substr(c.file, 4, 4) AS INTEGER))) AS late
FROM classified c LEFT JOIN keys k ON k.key = c.clean_id
GROUP BY c.file
"""

DAILY_TRAFFIC_SQL = TRAFFIC_CTES + r"""
SELECT station, date, CAST(sum(intensity) AS BIGINT) AS intensity, count(*) AS readings
FROM prepared WHERE error = 'N' AND station IS NOT NULL
GROUP BY station, date
"""

DAILY_TRAFFIC_LEVEL_SQL = TRAFFIC_CTES + r""",
valid AS (SELECT *, hour(ts) AS hour FROM prepared WHERE error = 'N' AND station IS NOT NULL),
usual AS (SELECT identif, hour, avg(intensity) AS usual FROM valid GROUP BY identif, hour)
SELECT station, date, count(*) AS readings, sum(intensity) / nullif(sum(usual), 0) AS level
FROM valid JOIN usual USING (identif, hour) GROUP BY station, date
"""

_LINE = r"""
concat_ws('|', identif, {year}, lpad(CAST(month AS VARCHAR), 2, '0'), lpad(CAST(day AS VARCHAR), 2, '0'),
          CAST(intensity AS VARCHAR), CAST(occupation AS VARCHAR), CAST(load AS VARCHAR),
          coalesce(type, ''), CAST(velocity AS VARCHAR), coalesce(error, ''),
          CAST(integration AS VARCHAR), {station})
"""

WRITE_TRAFFIC_FILES_SQL = TRAFFIC_CTES + "SELECT file, " + _LINE.format(
    year="CAST(year AS VARCHAR)", station="coalesce(station, '')") + " AS line FROM prepared"

WRITE_TRAFFIC_FILES_LEGACY_SQL = TRAFFIC_CTES + "SELECT file, " + _LINE.format(
    year="lpad(CAST(year % 100 AS VARCHAR), 2, '0')",
    station="coalesce(station, 'None')") + " AS line FROM prepared"

PUBLISH_TRAFFIC_LINES_SQL = TRAFFIC_CTES + "SELECT CAST(NULL AS VARCHAR) AS key, " + _LINE.format(
    year="CAST(year AS VARCHAR)", station="coalesce(station, '')") + " || chr(10) AS value FROM prepared"

LATE_TRAFFIC_ROWS_SQL = TRAFFIC_CTES + r"""
SELECT file, TRY_CAST(substr(file, 4, 4) AS INTEGER) AS file_year, TRY_CAST(substr(file, 1, 2) AS INTEGER) AS file_month,
       identif, ts, date, station
FROM prepared
WHERE regexp_matches(file, '^[0-9]{2}-[0-9]{4}')
  AND (month(date) <> TRY_CAST(substr(file, 1, 2) AS INTEGER) OR year(date) <> TRY_CAST(substr(file, 4, 4) AS INTEGER))
"""

STATION_COVERAGE_BY_DAY_SQL = TRAFFIC_CTES + r""",
sensors AS (SELECT station, count(DISTINCT id) AS sensors FROM catalog WHERE station IS NOT NULL GROUP BY station),
reporting AS (
  SELECT station, date, count(DISTINCT identif) AS reporting FROM prepared
  WHERE error = 'N' AND station IS NOT NULL GROUP BY station, date
)
SELECT r.station, r.date, r.reporting, coalesce(s.sensors, 0) AS sensors, r.reporting / s.sensors AS share
FROM reporting r LEFT JOIN sensors s USING (station)
"""
