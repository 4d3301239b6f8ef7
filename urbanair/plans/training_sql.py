"""DuckDB statements of the daily join and model queries, used to test them."""

from urbanair.plans.air_sql import AIR_CTES
from urbanair.plans.feeds_sql import FEED_CTES
from urbanair.plans.traffic_sql import TRAFFIC_CTES

_DAILY = TRAFFIC_CTES + "," + AIR_CTES + r""",
air_days AS (
  SELECT station, date, sum(value) AS value_air FROM air_rows GROUP BY station, date
),
traffic_days AS (
  SELECT station, date, CAST(sum(intensity) AS BIGINT) AS intensity
  FROM prepared WHERE error = 'N' AND station IS NOT NULL GROUP BY station, date
),
both_days AS (
  SELECT a.station, a.date, a.value_air, t.intensity FROM air_days a JOIN traffic_days t USING (station, date)
),
features AS (
  SELECT station, date, CAST(value_air AS DOUBLE) AS label, isodow(date) - 1 AS weekday,
         CASE WHEN intensity < 10 THEN 1 WHEN intensity < 50 THEN 2 WHEN intensity < 100 THEN 3
              WHEN intensity < 500 THEN 4 WHEN intensity < 1000 THEN 5 WHEN intensity < 1500 THEN 6
              ELSE 7 END AS intensity_class
  FROM both_days
)
"""

DAILY_AIR_TRAFFIC_SQL = _DAILY + "SELECT station, date, value_air, intensity FROM both_days"

DAILY_AIR_TRAFFIC_BY_POLLUTANT_SQL = _DAILY + r"""
SELECT a.station, a.measurement, a.product, a.date, a.value_air, t.intensity
FROM (SELECT station, measurement, max(product) AS product, date, sum(value) AS value_air
      FROM air_rows GROUP BY station, measurement, date) a
JOIN traffic_days t USING (station, date)
"""

DAILY_POLLUTION_TRAFFIC_SQL = _DAILY + r"""
SELECT station, date, year(date) AS year, month(date) AS month, day(date) AS day, value_air, intensity
FROM both_days WHERE station IN ('28079004')
"""

TRAINING_FEATURES_SQL = _DAILY + "SELECT station, date, label, weekday, intensity_class FROM features"

POLLUTION_BY_TRAFFIC_CLASS_SQL = _DAILY + r"""
SELECT station, intensity_class, count(*) AS days, avg(label) AS mean_value_air,
       min(label) AS min_value_air, max(label) AS max_value_air
FROM features GROUP BY station, intensity_class
"""

# Least squares with intercept from centred moments; a constant feature gets 0 and
# perfectly collinear features get the minimum-norm solution.
_FIT = r"""
moments AS (
  SELECT {group} count(*) AS n, avg(weekday) AS m1, avg(intensity_class) AS m2, avg(label) AS my,
         var_pop(weekday) AS v1, var_pop(intensity_class) AS v2,
         covar_pop(weekday, intensity_class) AS c12, covar_pop(weekday, label) AS c1y,
         covar_pop(intensity_class, label) AS c2y
  FROM examples {group_by}
),
weights AS (
  SELECT *,
    CASE WHEN v1 <= 1e-12 * (1 + m1 * m1) THEN 0
         WHEN v2 <= 1e-12 * (1 + m2 * m2) THEN c1y / v1
         WHEN v1 * v2 - c12 * c12 <= 1e-12 * (v1 + v2) * (v1 + v2)
              THEN (v1 * c1y + c12 * c2y) / ((v1 + v2) * (v1 + v2))
         ELSE (v2 * c1y - c12 * c2y) / (v1 * v2 - c12 * c12) END AS w_weekday,
    CASE WHEN v2 <= 1e-12 * (1 + m2 * m2) THEN 0
         WHEN v1 <= 1e-12 * (1 + m1 * m1) THEN c2y / v2
         WHEN v1 * v2 - c12 * c12 <= 1e-12 * (v1 + v2) * (v1 + v2)
              THEN (c12 * c1y + v2 * c2y) / ((v1 + v2) * (v1 + v2))
         ELSE (v1 * c2y - c12 * c1y) / (v1 * v2 - c12 * c12) END AS w_class
  FROM moments
),
model AS (
  SELECT *, my - w_weekday * m1 - w_class * m2 AS intercept FROM weights
)
"""

TRAIN_POLLUTION_MODEL_SQL = _DAILY + r""",
examples AS (SELECT * FROM features WHERE station IN ('28079004')),
""" + _FIT.format(group="", group_by="") + r"""
SELECT intercept, w_weekday, w_class,
       (SELECT avg(pow(label - (intercept + w_weekday * weekday + w_class * intensity_class), 2))
        FROM examples) AS mse,
       n
FROM model
"""

SCORE_ALL_TRAINING_DAYS_SQL = _DAILY + r""",
examples AS (SELECT * FROM features WHERE station IN ('28079004')),
""" + _FIT.format(group="", group_by="") + r"""
SELECT e.station, e.date, e.label,
       m.intercept + m.w_weekday * e.weekday + m.w_class * e.intensity_class AS prediction,
       e.label - (m.intercept + m.w_weekday * e.weekday + m.w_class * e.intensity_class) AS residual
FROM examples e, model m
"""

PER_STATION_MODELS_SQL = _DAILY + r""",
examples AS (SELECT * FROM features),
""" + _FIT.format(group="station,", group_by="GROUP BY station") + r"""
SELECT m.station, m.intercept, m.w_weekday, m.w_class,
       avg(pow(e.label - (m.intercept + m.w_weekday * e.weekday + m.w_class * e.intensity_class), 2)) AS mse,
       m.n
FROM model m JOIN examples e USING (station)
WHERE m.n >= 5
GROUP BY m.station, m.intercept, m.w_weekday, m.w_class, m.n
"""

# The fit of each station's days before July 2024, judged on its later days.
HOLDOUT_MODEL_ERROR_SQL = _DAILY + r""",
examples AS (SELECT * FROM features WHERE date < DATE '2024-07-01'),
""" + _FIT.format(group="station,", group_by="GROUP BY station") + r"""
SELECT m.station, m.n AS train_days, count(*) AS test_days,
       avg(pow(e.label - (m.intercept + m.w_weekday * e.weekday + m.w_class * e.intensity_class), 2)) AS mse_test,
       avg(pow(e.label - m.my, 2)) AS mse_mean
FROM model m JOIN features e USING (station)
WHERE e.date >= DATE '2024-07-01'
GROUP BY m.station, m.n
"""

# Feed traffic per station and day, scored with the model fitted on station 28079004.
_SCORED = _DAILY + r""",
examples AS (SELECT * FROM features WHERE station IN ('28079004')),
""" + _FIT.format(group="", group_by="") + "," + FEED_CTES + r""",
feed_days AS (
  SELECT p[12] AS station, date, CAST(sum(intensity) AS BIGINT) AS intensity
  FROM u WHERE reason IS NULL AND p[10] = 'N' AND p[12] <> '' AND p[12] <> 'None'
  GROUP BY p[12], date
),
scored AS (
  SELECT f.station, f.date, f.intensity, isodow(f.date) - 1 AS weekday,
         CASE WHEN f.intensity < 10 THEN 1 WHEN f.intensity < 50 THEN 2 WHEN f.intensity < 100 THEN 3
              WHEN f.intensity < 500 THEN 4 WHEN f.intensity < 1000 THEN 5 WHEN f.intensity < 1500 THEN 6
              ELSE 7 END AS intensity_class
  FROM feed_days f
)
"""

SCORE_TRAFFIC_SQL = _SCORED + r"""
SELECT s.station, s.date, s.intensity, s.weekday, s.intensity_class,
       m.intercept + m.w_weekday * s.weekday + m.w_class * s.intensity_class AS value_air
FROM scored s, model m
"""

FIRST_SCORED_DAY_SQL = SCORE_TRAFFIC_SQL + " ORDER BY date, station LIMIT 1"

EXPORT_DAILY_DOCUMENTS_SQL = _DAILY + r"""
SELECT station, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day, CAST(value_air AS DOUBLE) AS value_air, intensity
FROM both_days WHERE station IN ('28079004')
"""

EXPORT_FACT_DOCUMENTS_SQL = _DAILY + r"""
SELECT 'traffic' AS collection, count(*) AS documents FROM prepared
UNION ALL SELECT 'air', count(*) FROM air_rows
"""

TRAFFIC_POLLUTION_LAGS_SQL = _DAILY + r""",
day_pairs AS (
  SELECT a.station, a.measurement, a.product, l.lag, t.intensity, CAST(a.value_air AS DOUBLE) AS value_air
  FROM (SELECT station, measurement, max(product) AS product, date, sum(value) AS value_air
        FROM air_rows GROUP BY station, measurement, date) a, range(8) l(lag), traffic_days t
  WHERE t.station = a.station AND a.date = t.date + CAST(l.lag AS INTEGER)
)
SELECT station, measurement, max(product) AS product, lag, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND min(intensity) < max(intensity) AND min(value_air) < max(value_air)
            THEN corr(intensity, value_air) END AS r
FROM day_pairs GROUP BY station, measurement, lag
"""

UPDATE_STATION_MODELS_SQL = _DAILY + r""",
months AS (SELECT DISTINCT station, date_trunc('month', date) AS month FROM features),
examples AS (
  SELECT m.station, m.month, f.label, f.weekday, f.intensity_class
  FROM months m JOIN features f ON f.station = m.station AND f.date < m.month
),
""" + _FIT.format(group="station, month,", group_by="GROUP BY station, month") + r"""
SELECT m.station, CAST(m.month AS DATE) AS month, m.n AS train_days, m.intercept, m.w_weekday, m.w_class, count(*) AS days,
       avg(pow(f.label - (m.intercept + m.w_weekday * f.weekday + m.w_class * f.intensity_class), 2)) AS mse
FROM model m JOIN features f ON f.station = m.station AND date_trunc('month', f.date) = m.month
GROUP BY ALL
"""
