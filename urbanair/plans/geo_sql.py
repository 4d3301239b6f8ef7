"""DuckDB statements of the station and sensor queries, used to test them.

The nearest station is found by brute force here: every sensor against every
located station, which is fine for a test oracle.
"""

# Sensor records: trimmed text, decimal-comma metres, and WGS84 degrees by the
# inverse transverse Mercator series (UTM zone 30N, WGS84).
_POINTS = r"""
utm_k AS (
  SELECT 6378137.0 AS a, 1 / 298.257223563 AS f
),
utm_s AS (
  SELECT f / (2 - f) AS n, a FROM utm_k
),
utm_c AS (
  SELECT 0.9996 * a / (1 + n) * (1 + n * n / 4 + n * n * n * n / 64) AS ka,
         n / 2 - 2 * n * n / 3 + 37 * n * n * n / 96 AS b1,
         n * n / 48 + n * n * n / 15 AS b2,
         17 * n * n * n / 480 AS b3,
         2 * n - 2 * n * n / 3 - 2 * n * n * n AS d1,
         7 * n * n / 3 - 8 * n * n * n / 5 AS d2,
         56 * n * n * n / 15 AS d3
  FROM utm_s
),
metres AS (
  SELECT trim(id, ' ') AS id, trim(element_type, ' ') AS element_type,
         trim(central_code, ' ') AS central_code, trim(location, ' ') AS location,
         TRY_CAST(replace(trim(x, ' '), ',', '.') AS DOUBLE) AS x,
         TRY_CAST(replace(trim(y, ' '), ',', '.') AS DOUBLE) AS y
  FROM sensor_points
),
xe AS (
  SELECT m.*, utm_c.*, y / ka AS xi, (x - 500000) / ka AS eta FROM metres m, utm_c
),
xp AS (
  SELECT *, xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
              - b3 * sin(6 * xi) * cosh(6 * eta) AS xip,
            eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
              - b3 * cos(6 * xi) * sinh(6 * eta) AS etap
  FROM xe
),
ch AS (
  SELECT *, asin(sin(xip) / cosh(etap)) AS chi FROM xp
),
points AS (
  SELECT id, element_type, central_code, location, x, y,
         degrees(chi + d1 * sin(2 * chi) + d2 * sin(4 * chi) + d3 * sin(6 * chi)) AS lat,
         degrees(radians(-3) + atan2(sinh(etap), cos(xip))) AS lon
  FROM ch
)
"""

_LOCATED = r"""
located AS (
  SELECT s.station, s.road, s.city, g.lat, g.lon
  FROM air_stations s JOIN gazetteer g ON s.road || ' ' || s.city = g.address
  WHERE s.road <> 'RED'
)
"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.009 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


_POSITIONS = r"""
positions AS (
  SELECT DISTINCT id, lat, lon FROM points WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT p.id, p.lat, p.lon, l.station, """ + _km("p.lat", "p.lon", "l.lat", "l.lon") + r""" AS km
  FROM positions p, located l
),
nearest AS (
  SELECT id, lat, lon, station, km FROM (
    SELECT *, row_number() OVER (PARTITION BY id, lat, lon ORDER BY km, station) AS r FROM pairs)
  WHERE r = 1
)
"""

_CATALOG = r"""
records AS (
  SELECT DISTINCT * FROM points
),
record_best AS (
  SELECT r.*, l.station, """ + _km("r.lat", "r.lon", "l.lat", "l.lon") + r""" AS km
  FROM records r, located l WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
),
catalog AS (
  SELECT r.id, r.element_type, r.central_code, r.location, r.lat, r.lon, b.station, b.km
  FROM records r
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (
               PARTITION BY id, element_type, central_code, location, x, y ORDER BY km, station) AS rk
             FROM record_best) WHERE rk = 1) b
    USING (id, element_type, central_code, location, x, y)
)
"""

GEO_CTES = "WITH" + _POINTS + "," + _LOCATED + "," + _POSITIONS + "," + _CATALOG

LOCATE_STATIONS_SQL = "WITH" + _LOCATED + "SELECT station, road, city, lat, lon FROM located"

UNLOCATED_STATIONS_SQL = r"""
SELECT station, road, city FROM air_stations s
WHERE road <> 'RED' AND NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.address = s.road || ' ' || s.city)
"""

READ_SENSOR_POINTS_SQL = ("WITH" + _POINTS +
                          "SELECT id, element_type, central_code, location, x, y, lat, lon FROM points")

STATION_DISTANCES_SQL = GEO_CTES + "SELECT id, lat, lon, station, km FROM pairs"

NEAREST_STATION_SQL = GEO_CTES + "SELECT id, lat, lon, station, km FROM nearest"

SHORTEST_DISTANCE_SQL = GEO_CTES + "SELECT id, min(km) AS km FROM pairs GROUP BY id"

BUILD_SENSOR_CATALOG_SQL = GEO_CTES + (
    "SELECT id, element_type, central_code, location, lat, lon, station, km FROM catalog")

SENSORS_PER_STATION_SQL = GEO_CTES + r"""
SELECT l.station, count(DISTINCT c.id) AS sensors, max(c.km) AS max_km
FROM located l LEFT JOIN catalog c ON c.station = l.station
GROUP BY l.station
"""
