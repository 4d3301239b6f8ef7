"""DuckDB statements of the traffic topic readers, used to test them."""

from urbanair.plans.traffic_sql import TRAFFIC_CTES

FEED_CTES = r"""
m AS (
  SELECT "offset", value, string_split(regexp_replace(value, '\r?\n$', ''), '|') AS p
  FROM traffic_feed
),
t AS (
  SELECT "offset", value, p, len(p) AS nf,
         TRY_CAST(p[2] AS INTEGER) AS y, TRY_CAST(p[3] AS INTEGER) AS mo, TRY_CAST(p[4] AS INTEGER) AS d,
         TRY_CAST(p[5] AS INTEGER) AS intensity, TRY_CAST(p[6] AS INTEGER) AS occupation,
         TRY_CAST(p[7] AS INTEGER) AS load, TRY_CAST(p[9] AS INTEGER) AS velocity,
         TRY_CAST(p[11] AS INTEGER) AS integration
  FROM m
),
u AS (
  SELECT *, CASE WHEN y < 100 THEN y + 2000 ELSE y END AS year4,
         TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN y < 100 THEN y + 2000 ELSE y END, mo, d) AS DATE) AS date,
         CASE WHEN nf <> 12 THEN 'fields'
              WHEN y IS NULL OR mo IS NULL OR d IS NULL OR intensity IS NULL OR occupation IS NULL
                   OR load IS NULL OR velocity IS NULL OR integration IS NULL THEN 'number'
              WHEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN y < 100 THEN y + 2000 ELSE y END, mo, d) AS DATE) IS NULL
                   THEN 'date' END AS reason
  FROM t
)
"""

READ_TRAFFIC_LINES_SQL = "WITH" + FEED_CTES + r"""
SELECT "offset", p[1] AS identif, date, year4 AS year, mo AS month, d AS day, intensity, occupation,
       load, p[8] AS type, CAST(velocity AS DOUBLE) AS velocity, p[10] AS error, integration,
       CASE WHEN p[12] = '' OR p[12] = 'None' THEN NULL ELSE p[12] END AS station
FROM u WHERE reason IS NULL
"""

TRAFFIC_FEED_REJECTS_SQL = "WITH" + FEED_CTES + r"""
SELECT "offset", value, reason FROM u WHERE reason IS NOT NULL
"""


STREAM_DAILY_TRAFFIC_SQL = "WITH" + FEED_CTES + r"""
SELECT p[12] AS station, date, CAST(sum(intensity) AS BIGINT) AS intensity, count(*) AS readings
FROM u WHERE reason IS NULL AND p[10] = 'N' AND p[12] <> '' AND p[12] <> 'None'
GROUP BY p[12], date
"""

# Daily totals of the monthly files and of the topic, added up.
REFRESH_DAILY_TRAFFIC_SQL = TRAFFIC_CTES + "," + FEED_CTES + r""",
both_sources AS (
  SELECT station, date, intensity FROM prepared WHERE error = 'N' AND station IS NOT NULL
  UNION ALL
  SELECT p[12], date, intensity
  FROM u WHERE reason IS NULL AND p[10] = 'N' AND p[12] <> '' AND p[12] <> 'None'
)
SELECT station, date, CAST(sum(intensity) AS BIGINT) AS intensity, count(*) AS readings
FROM both_sources GROUP BY station, date
"""

ARCHIVE_TEXT_STREAM_SQL = r"""
SELECT "offset", "partition", ts, key, value, CAST(ts AS DATE) AS ingest_date FROM text_feed
"""
