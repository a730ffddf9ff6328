"""Reference SQL (DuckDB dialect) for the jobs on hourly series."""

from __future__ import annotations

from sensorlake.plans.reference_sql import DAILY_STATION_ROLLUP_CTE, IQAIR_SILVER_CTE, TWO_STATION_CTE
from sensorlake.presets import STATION_MEASURES

_SENSORS = """
spelled AS (
  SELECT *, trim(nfc_normalize(lower(sensor_location)), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS plain
  FROM iqair_silver),
names AS (
  SELECT plain, arg_min(sensor_location, {'n': -n, 's': sensor_location}) AS series
  FROM (SELECT plain, sensor_location, count(*) AS n FROM spelled GROUP BY ALL) GROUP BY plain),
sensors AS (SELECT series, created_at AS seen, s.* FROM spelled s JOIN names USING (plain))"""

HOURLY_SERIES_CTE = f"""{IQAIR_SILVER_CTE}, {TWO_STATION_CTE}, {_SENSORS},
readings AS (
  SELECT 'iqair' AS source, series, seen, pm25, temperature AS temp, humidity AS rh FROM sensors
  UNION ALL SELECT 'inmet', station, datetime, pm25, temp, rh FROM two_station),
measured AS (
  SELECT source, series, 'pm25' AS measure, seen, pm25 AS v FROM readings
  UNION ALL SELECT source, series, 'temp', seen, temp FROM readings
  UNION ALL SELECT source, series, 'rh', seen, rh FROM readings),
known AS (
  SELECT source, series, measure, date_trunc('hour', seen) AS h, avg(v) AS v, count(v) AS n
  FROM measured WHERE v IS NOT NULL GROUP BY ALL),
spans AS (
  SELECT *, lead(h) OVER w AS next_h, lead(v) OVER w AS next_v
  FROM known WINDOW w AS (PARTITION BY source, series, measure ORDER BY h)),
hourly AS (
  SELECT source, series, measure, h AS hour_start, v AS value, n AS n_values, false AS filled FROM known
  UNION ALL
  SELECT source, series, measure, h + i * INTERVAL 1 HOUR, v + (next_v - v) * i / date_diff('hour', h, next_h), 0, true
  FROM spans, range(1, 7) r(i) WHERE date_diff('hour', h, next_h) BETWEEN 2 AND 7 AND i < date_diff('hour', h, next_h))"""

HOURLY_SERIES_SQL = f"WITH {HOURLY_SERIES_CTE} SELECT * FROM hourly"

RIDE_WINDOWS_SQL = f"""WITH {HOURLY_SERIES_CTE},
pm AS (SELECT series AS station, hour_start AS h, value AS v FROM hourly WHERE source = 'inmet' AND measure = 'pm25'),
windows AS (
  SELECT a.station, a.h::DATE AS date, hour(a.h)::INT AS start, (a.v + b.v + c.v) / 3 AS mean
  FROM pm a JOIN pm b ON a.station IS NOT DISTINCT FROM b.station AND b.h = a.h + INTERVAL 1 HOUR
  JOIN pm c ON a.station IS NOT DISTINCT FROM c.station AND c.h = a.h + INTERVAL 2 HOUR
  WHERE hour(a.h) <= 21)
SELECT station, date, arg_min(start, {{'m': round(mean, 6), 's': start}}) AS best_start,
  arg_min(mean, {{'m': round(mean, 6), 's': start}}) AS best_pm25,
  arg_min(start, {{'m': -round(mean, 6), 's': start}}) AS worst_start,
  arg_min(mean, {{'m': -round(mean, 6), 's': start}}) AS worst_pm25, count(*) AS n_windows
FROM windows GROUP BY station, date"""

SENSOR_CALIBRATION_SQL = f"""WITH {HOURLY_SERIES_CTE},
y AS (SELECT hour_start, avg(value) AS y FROM hourly
      WHERE source = 'inmet' AND measure = 'pm25' AND NOT filled GROUP BY hour_start),
pairs AS (SELECT series AS sensor, value AS x, y FROM hourly JOIN y USING (hour_start)
          WHERE source = 'iqair' AND measure = 'pm25' AND NOT filled),
lines AS (
  SELECT sensor, count(*) AS n_hours,
    CASE WHEN min(round(x, 6)) < max(round(x, 6)) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(round(x, 6)) < max(round(x, 6)) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(round(x, 6)) < max(round(x, 6)) AND min(round(y, 6)) < max(round(y, 6)) THEN corr(y, x) END AS r
  FROM pairs GROUP BY sensor)
SELECT sensor, any_value(n_hours) AS n_hours, any_value(slope) AS slope, any_value(intercept) AS intercept,
  any_value(r) AS r, avg(abs(y - x)) AS mae_before, avg(abs(y - (intercept + slope * x))) AS mae_after
FROM pairs JOIN lines USING (sensor) GROUP BY sensor"""


def _inventory(source: str, rows: str, series: str, seen: str, measures: tuple[str, ...]) -> str:
    names = ", ".join(f"CASE WHEN count({m}) > 0 THEN '{m}' END" for m in sorted(measures))
    return f"""
SELECT '{source}' AS source, t.series, n_records, first_at, last_at, interval_seconds, parameters, pct_hours
FROM (SELECT {series} AS series, count(*) AS n_records, min({seen}) AS first_at, max({seen}) AS last_at,
        list_filter([{names}], lambda x: x IS NOT NULL) AS parameters,
        round_even(100.0 * count(DISTINCT date_trunc('hour', {seen}))
          / (date_diff('hour', min({seen}), max({seen})) + 1), 2)::DOUBLE AS pct_hours
      FROM {rows} GROUP BY {series}) t
LEFT JOIN (
  SELECT series, median(step) AS interval_seconds FROM (
    SELECT series, (epoch_us(seen) - lag(epoch_us(seen)) OVER (PARTITION BY series ORDER BY seen)) / 1e6 AS step
    FROM (SELECT DISTINCT {series} AS series, {seen} AS seen FROM {rows})) GROUP BY series) s
  ON t.series IS NOT DISTINCT FROM s.series"""


DATA_INVENTORY_SQL = f"""WITH {IQAIR_SILVER_CTE}, {TWO_STATION_CTE}, {_SENSORS}
{_inventory("iqair", "sensors", "series", "seen", ("aqi", "pm25", "temperature", "humidity", "wind_speed"))}
UNION ALL {_inventory("inmet", "two_station", "station", "datetime", STATION_MEASURES)}"""

SMOKE_EPISODES_SQL = f"""WITH {DAILY_STATION_ROLLUP_CTE},
bad AS (SELECT * FROM daily_station_rollup WHERE round(pm25_mean, 6) > 15),
starts AS (
  SELECT *, lag(date) OVER (PARTITION BY station ORDER BY date) IS DISTINCT FROM date - 1 AS is_start FROM bad),
runs AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY station ORDER BY date) AS run FROM starts)
SELECT station, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, avg(pm25_mean) AS pm25_mean,
  arg_min(date, {{'m': -pm25_mean, 'd': date}}) AS peak_date, max(pm25_mean) AS peak_pm25
FROM runs GROUP BY station, run"""
