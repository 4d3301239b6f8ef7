"""DuckDB statements of the air queries over the raw tables, used to test them."""

# Lines without trailing carriage returns and spaces, with their shape checks.
AIR_CTES = r"""
lines AS (
  SELECT row_number() OVER () AS lid, file, regexp_replace(line, '[\r ]+$', '') AS line
  FROM air_raw
),
good AS (
  SELECT lid, file, line,
         substr(line, 1, 8) AS station,
         CAST(substr(line, 9, 2) AS INTEGER) AS measurement,
         CAST(substr(line, 11, 2) AS INTEGER) AS type,
         CAST(substr(line, 13, 2) AS INTEGER) AS time_format,
         CAST(substr(line, 15, 2) AS INTEGER) AS yy,
         CAST(substr(line, 17, 2) AS INTEGER) AS month
  FROM lines
  WHERE length(line) = 204 AND regexp_full_match(substr(line, 1, 18), '[0-9]{18}')
),
cells AS (
  SELECT g.*, d AS pos,
         substr(line, 19 + 6 * (d - 1), 5) AS raw_value,
         substr(line, 24 + 6 * (d - 1), 1) AS flag
  FROM good g, range(1, 32) t(d)
),
days AS (
  SELECT station, measurement, type, time_format, 2000 + yy AS year, month, pos AS day,
         TRY_CAST(printf('%04d-%02d-%02d', 2000 + yy, month, pos) AS DATE) AS date,
         TRY_CAST(raw_value AS DECIMAL(9, 4)) AS value, flag, file
  FROM cells
),
roads AS (
  SELECT station, max(road) AS road FROM air_stations GROUP BY station
),
names AS (
  SELECT measurement, max(product) AS product FROM pollutants GROUP BY measurement
),
air_rows AS (
  SELECT coalesce(n.product, 'N/A') AS product, r.road, d.station, d.measurement, d.type,
         d.time_format, d.year, d.month, d.day, d.date, d.value, d.file
  FROM days d LEFT JOIN roads r USING (station) LEFT JOIN names n USING (measurement)
  WHERE d.date IS NOT NULL AND d.flag = 'V'
)
"""

READ_RAW_AIR_SQL = r"""
WITH lines AS (SELECT file, regexp_replace(line, '[\r ]+$', '') AS line FROM air_raw)
SELECT substr(line, 1, 8) AS station,
       CASE WHEN regexp_full_match(substr(line, 9, 2), '[0-9]{2}') THEN CAST(substr(line, 9, 2) AS INTEGER) END AS measurement,
       CASE WHEN regexp_full_match(substr(line, 11, 2), '[0-9]{2}') THEN CAST(substr(line, 11, 2) AS INTEGER) END AS type,
       CASE WHEN regexp_full_match(substr(line, 13, 2), '[0-9]{2}') THEN CAST(substr(line, 13, 2) AS INTEGER) END AS time_format,
       CASE WHEN regexp_full_match(substr(line, 15, 2), '[0-9]{2}') THEN CAST(substr(line, 15, 2) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(substr(line, 17, 2), '[0-9]{2}') THEN CAST(substr(line, 17, 2) AS INTEGER) END AS month,
       CASE WHEN length(line) = 204 THEN substr(line, 19, 186) END AS cells,
       file
FROM lines
"""

MALFORMED_AIR_LINES_SQL = r"""
WITH lines AS (SELECT file, line, regexp_replace(line, '[\r ]+$', '') AS clean FROM air_raw)
SELECT file, line,
       CASE WHEN length(clean) <> 204 THEN 'length' ELSE 'prefix' END AS reason
FROM lines
WHERE length(clean) <> 204 OR NOT regexp_full_match(substr(clean, 1, 18), '[0-9]{18}')
"""

UNPIVOT_AIR_DAYS_SQL = "WITH" + AIR_CTES + r"""
SELECT station, measurement, year, month, day, date, value, flag, file
FROM days WHERE date IS NOT NULL
"""

AIR_VALIDITY_BY_STATION_SQL = "WITH" + AIR_CTES + r"""
SELECT station, measurement, year, month, count(*) AS days,
       count(*) FILTER (WHERE flag = 'V') AS valid,
       (count(*) FILTER (WHERE flag = 'V'))::DOUBLE / count(*) AS share
FROM days WHERE date IS NOT NULL
GROUP BY station, measurement, year, month
"""

PREPARE_AIR_SQL = "WITH" + AIR_CTES + r"""
SELECT product, road, station, measurement, type, time_format, year, month, day, date, value
FROM air_rows
"""

_LEGACY = r"""
legacy AS (
  SELECT coalesce(n.product, 'N/A') AS product, r.road, c.station, c.measurement, c.type,
         c.time_format, c.yy AS year, c.month,
         row_number() OVER (PARTITION BY c.lid ORDER BY c.pos) AS day,
         right(replace(c.raw_value, '.', ''), 3) AS value_text, c.file
  FROM cells c
  LEFT JOIN roads r USING (station) LEFT JOIN names n USING (measurement)
  WHERE c.flag = 'V'
)
"""

PREPARE_AIR_LEGACY_SQL = "WITH" + AIR_CTES + "," + _LEGACY + r"""
SELECT product, road, station, measurement, type, time_format, year, month, day,
       TRY_CAST(value_text AS INTEGER) AS value
FROM legacy
"""

DAILY_AIR_SQL = "WITH" + AIR_CTES + r"""
SELECT station, date, sum(value) AS value_air, count(*) AS cells
FROM air_rows GROUP BY station, date
"""

DAILY_AIR_BY_POLLUTANT_SQL = "WITH" + AIR_CTES + r"""
SELECT station, measurement, max(product) AS product, date, sum(value) AS value_air
FROM air_rows GROUP BY station, measurement, date
"""

STATION_NAMES_SQL = r"""
SELECT station, arg_max(road, (road, city, note)) AS road, arg_max(city, (road, city, note)) AS city,
       arg_max(note, (road, city, note)) AS note
FROM air_stations GROUP BY station
"""

POLLUTANT_NAMES_SQL = r"""
SELECT measurement, arg_max(product, (product, unit)) AS product, arg_max(unit, (product, unit)) AS unit
FROM pollutants GROUP BY measurement
"""

STATIONS_ON_ROAD_SQL = "WITH" + AIR_CTES + r"""
SELECT DISTINCT station FROM air_rows
WHERE road = (SELECT max(road) FROM air_stations WHERE station = '28079004')
"""

_PLAIN_VALUE = r"""
CASE WHEN value IS NULL THEN ''
     ELSE regexp_replace(regexp_replace(CAST(value AS VARCHAR), '0+$', ''), '\.$', '') END
"""

WRITE_AIR_FILES_SQL = "WITH" + AIR_CTES + r"""
SELECT file,
       concat_ws('|', product, coalesce(road, ''), station, lpad(CAST(measurement AS VARCHAR), 2, '0'),
                 lpad(CAST(type AS VARCHAR), 2, '0'), lpad(CAST(time_format AS VARCHAR), 2, '0'),
                 CAST(year AS VARCHAR), lpad(CAST(month AS VARCHAR), 2, '0'),
                 lpad(CAST(day AS VARCHAR), 2, '0'), """ + _PLAIN_VALUE + r""") AS line
FROM air_rows
"""

WRITE_AIR_FILES_LEGACY_SQL = "WITH" + AIR_CTES + "," + _LEGACY + r"""
SELECT file,
       concat_ws('|', product, coalesce(road, ''), station, lpad(CAST(measurement AS VARCHAR), 2, '0'),
                 lpad(CAST(type AS VARCHAR), 2, '0'), lpad(CAST(time_format AS VARCHAR), 2, '0'),
                 lpad(CAST(year AS VARCHAR), 2, '0'), lpad(CAST(month AS VARCHAR), 2, '0'),
                 lpad(CAST(day AS VARCHAR), 2, '0'), value_text) AS line
FROM legacy
"""

FILL_AIR_GAPS_SQL = "WITH" + AIR_CTES + r""",
measured AS (
  SELECT station, measurement, date, avg(CAST(value AS DOUBLE)) AS value FROM air_rows GROUP BY station, measurement, date
),
all_days AS (
  SELECT station, measurement, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM measured GROUP BY station, measurement
)
SELECT d.station, d.measurement, d.date,
       CASE WHEN b.date = a.date THEN b.value
            ELSE b.value + (a.value - b.value) * (d.date - b.date) / (a.date - b.date) END AS value,
       CASE WHEN b.date = a.date THEN 0 ELSE a.date - b.date - 1 END AS gap
FROM all_days d
ASOF JOIN measured b ON b.station = d.station AND b.measurement = d.measurement AND b.date <= d.date
ASOF JOIN measured a ON a.station = d.station AND a.measurement = d.measurement AND a.date >= d.date
"""
