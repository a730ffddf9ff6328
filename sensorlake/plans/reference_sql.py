"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant restates one job's result as plain SQL over the input tables,
registered as views under their table names (``aq_readings``,
``station_sheet``, ``landings``, ``ride_scenarios``, ``quality_rules``).
The tests run these in DuckDB and compare them with the Spark jobs.
The SQL spells out every rule row by row, with plain windows per series,
so it checks the partitioned plans independently.
"""

from __future__ import annotations

PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"|T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)([+-][0-9]{2}:[0-9]{2}|Z))$"
)


def num(c: str) -> str:
    """Plain-decimal text to DOUBLE, else NULL."""
    return f"CASE WHEN regexp_matches(trim({c}), '{PLAIN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def unit_num(c: str) -> str:
    stripped = f"replace(replace(replace({c}, '°C', ''), '%', ''), 'km/h', '')"
    return num(stripped)


def ts(c: str) -> str:
    text = (
        f"regexp_extract({c}, '{TIME}', 1) || ' ' || regexp_extract({c}, '{TIME}', 3) "
        f"|| regexp_extract({c}, '{TIME}', 5)"
    )
    return f"CASE WHEN regexp_matches({c}, '{TIME}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def between_or_null(c: str, lo, hi) -> str:
    return f"CASE WHEN {c} >= {lo} AND {c} <= {hi} THEN {c} END"


def clamp(c: str, lo, hi) -> str:
    parts = [f"WHEN {c} IS NULL THEN NULL"]
    if lo is not None:
        parts.append(f"WHEN {c} < {lo} THEN {float(lo)}")
    if hi is not None:
        parts.append(f"WHEN {c} > {hi} THEN {float(hi)}")
    return f"CASE {' '.join(parts)} ELSE {c} END"


def mean_he(c: str, d: int) -> str:
    """Exact mean of non-NULL values rounded half to even, via integer micro-units."""
    s = f"sum(CAST(round({c} * 1000000) AS HUGEINT))"
    n = f"count({c})"
    den = f"({n} * CAST({10 ** (6 - d)} AS HUGEINT))"
    q = f"(abs({s}) // {den})"
    r = f"(abs({s}) % {den})"
    bump = f"CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ({q} + {bump}) AS DOUBLE) / {10.0 ** d} END"


def pct_he(part: str, whole: str, d: int) -> str:
    num_ = f"(CAST({part} AS HUGEINT) * {10 ** (2 + d)})"
    den = f"CAST({whole} AS HUGEINT)"
    q = f"({num_} // {den})"
    r = f"({num_} % {den})"
    bump = f"CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({q} + {bump} AS DOUBLE) / {10.0 ** d} END"


def roll_he(c: str, window: str, d: int) -> str:
    """Exact mean over a window frame, rounded half to even (integer micro-units)."""
    s = f"sum(CAST(round({c} * 1000000) AS HUGEINT)) OVER {window}"
    n = f"count({c}) OVER {window}"
    den = f"({n} * CAST({10 ** (6 - d)} AS HUGEINT))"
    q = f"(abs({s}) // {den})"
    r = f"(abs({s}) % {den})"
    bump = f"CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ({q} + {bump}) AS DOUBLE) / {10.0 ** d} END"


def exact_mean(c: str) -> str:
    return (
        f"CASE WHEN count({c}) > 0 THEN (CAST(sum(CAST(round({c} * 1000000) AS HUGEINT)) AS DOUBLE)"
        f" / count({c})) / 1000000.0 END"
    )


def calendar(t: str, title: bool = False) -> str:
    names = ("Chuva", "Seca", "Transição") if title else ("chuva", "seca", "transição")
    return f"""
    CAST(year({t}) AS INTEGER) AS year, CAST(month({t}) AS INTEGER) AS month,
    CAST(day({t}) AS INTEGER) AS day, CAST(hour({t}) AS INTEGER) AS hour,
    CAST(isodow({t}) - 1 AS INTEGER) AS weekday,
    CAST(CASE WHEN isodow({t}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CASE WHEN month({t}) <= 6 THEN '{names[0]}' WHEN month({t}) <= 10 THEN '{names[1]}'
         ELSE '{names[2]}' END AS season,
    sin(2 * pi() * hour({t}) / 24) AS hour_sin, cos(2 * pi() * hour({t}) / 24) AS hour_cos,
    sin(2 * pi() * month({t}) / 12) AS month_sin, cos(2 * pi() * month({t}) / 12) AS month_cos,
    CAST(CASE WHEN month({t}) BETWEEN 7 AND 10 THEN 1 ELSE 0 END AS INTEGER) AS is_dry_season"""


# ------------------------------------------------------------- sensor feed

TYPED_READINGS = f"""
typed_readings AS (
  SELECT file_name, line_no, {ts('created_at')} AS created_at, created_at AS created_at_text,
         sensor_location, {num('aqi')} AS aqi, {num('pm25')} AS pm25, aqi_category,
         {unit_num('temperature')} AS temperature, {unit_num('humidity')} AS humidity,
         {unit_num('wind_speed')} AS wind_speed,
         aqi AS aqi_text, pm25 AS pm25_text, temperature AS temperature_text,
         humidity AS humidity_text, wind_speed AS wind_speed_text
  FROM aq_readings
)"""

CLEAN_READINGS = f"""{TYPED_READINGS},
clean_readings AS (
  SELECT file_name, line_no, created_at, sensor_location,
         {between_or_null('aqi', 0, 500)} AS aqi, {between_or_null('pm25', 0, 500)} AS pm25,
         aqi_category,
         {between_or_null('temperature', -10, 60)} AS temperature,
         {between_or_null('humidity', 0, 100)} AS humidity,
         {between_or_null('wind_speed', 0, 200)} AS wind_speed
  FROM typed_readings
  WHERE created_at IS NOT NULL AND sensor_location IS NOT NULL
    AND (aqi_category IS NULL OR aqi_category <> 'não encontrado')
)"""

IQAIR_SILVER_CTE = f"""{CLEAN_READINGS},
first_readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_location, created_at
                                 ORDER BY file_name, line_no) AS rn
    FROM clean_readings) WHERE rn = 1
),
iqair_silver AS (
  SELECT sensor_location, created_at, aqi, pm25, aqi_category, temperature, humidity, wind_speed,
    CAST(CASE WHEN count(aqi) OVER w6 = 6 AND min(aqi) OVER w6 = max(aqi) OVER w6 THEN 1 ELSE 0 END
         AS INTEGER) AS sensor_frozen,
    {calendar('created_at')},
    {roll_he('aqi', 'w3', 3)} AS aqi_roll3h,
    {roll_he('aqi', 'w6', 3)} AS aqi_roll6h,
    lag(aqi, 1) OVER w AS aqi_lag1h,
    lag(aqi, 3) OVER w AS aqi_lag3h,
    round_even(aqi - lag(aqi, 1) OVER w, 3) AS aqi_delta1h
  FROM first_readings
  WINDOW w AS (PARTITION BY sensor_location ORDER BY created_at),
         w3 AS (PARTITION BY sensor_location ORDER BY created_at ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY sensor_location ORDER BY created_at ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)"""

IQAIR_SILVER_SQL = f"WITH {IQAIR_SILVER_CTE} SELECT * FROM iqair_silver"

LIGHT_LOAD_IQAIR_SQL = f"""WITH {TYPED_READINGS}
SELECT file_name, line_no, sensor_location, created_at, aqi, pm25, aqi_category, temperature,
       humidity, wind_speed, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(created_at AS DATE) AS date
FROM typed_readings"""

TIME_DIMENSION_SQL = f"""
SELECT ts, {calendar('ts')}
FROM (SELECT DISTINCT {ts('created_at')} AS ts FROM aq_readings) WHERE ts IS NOT NULL"""

FEED_SUMMARY_SQL = f"""WITH {IQAIR_SILVER_CTE}
SELECT count(*) AS total, {exact_mean('aqi')} AS aqi_mean, max(aqi) AS aqi_max,
       quantile_cont(aqi, 0.5) AS aqi_median, {exact_mean('pm25')} AS pm25_mean,
       {exact_mean('temperature')} AS temp_mean, {exact_mean('humidity')} AS rh_mean
FROM iqair_silver"""

FAVOURABLE_CONDITIONS_SQL = f"""WITH {IQAIR_SILVER_CTE},
s AS (SELECT {exact_mean('aqi')} AS aqi_mean, {exact_mean('temperature')} AS temp_mean FROM iqair_silver)
SELECT aqi_mean, temp_mean,
       coalesce(aqi_mean < 20 AND temp_mean < 30, false) AS favourable,
       CAST(CASE WHEN coalesce(aqi_mean < 20 AND temp_mean < 30, false) THEN 82 ELSE 45 END AS INTEGER) AS "index",
       CASE WHEN coalesce(aqi_mean < 20 AND temp_mean < 30, false) THEN 'FAVORÁVEL' ELSE 'ATENÇÃO' END AS label,
       CASE WHEN temp_mean > 22 THEN 'light' ELSE 'heavy' END AS jacket
FROM s"""

SENSOR_LIST_SQL = f"""WITH {IQAIR_SILVER_CTE},
names AS (SELECT DISTINCT sensor_location FROM iqair_silver)
SELECT sensor_location,
       CAST(row_number() OVER (ORDER BY sensor_location) AS INTEGER) AS position,
       count(*) OVER () AS n_sensors
FROM names"""

SENSOR_STATS_SQL = f"""WITH {IQAIR_SILVER_CTE}
SELECT sensor_location, count(aqi) AS records, {mean_he('aqi', 2)} AS aqi_mean,
       round_even(max(aqi), 2) AS aqi_max, round_even(stddev_samp(aqi), 2) AS aqi_std,
       {mean_he('pm25', 2)} AS pm25_mean, {mean_he('temperature', 2)} AS temp_mean,
       {mean_he('humidity', 2)} AS rh_mean
FROM iqair_silver GROUP BY sensor_location"""

HOURLY_BY_SENSOR_SQL = f"""WITH {IQAIR_SILVER_CTE},
agg AS (SELECT sensor_location, hour, {mean_he('aqi', 2)} AS aqi_mean, count(*) AS n_rows
        FROM iqair_silver GROUP BY sensor_location, hour),
spine AS (SELECT s.sensor_location, CAST(h.hour AS INTEGER) AS hour
          FROM (SELECT DISTINCT sensor_location FROM iqair_silver) s,
               (SELECT unnest(range(0, 24)) AS hour) h)
SELECT spine.sensor_location, spine.hour,
       CASE WHEN agg.n_rows IS NULL THEN 0.0 ELSE agg.aqi_mean END AS aqi_mean,
       coalesce(agg.n_rows, 0) AS n_rows
FROM spine LEFT JOIN agg USING (sensor_location, hour)"""

DAILY_BY_SENSOR_SQL = f"""WITH {IQAIR_SILVER_CTE}
SELECT sensor_location, CAST(created_at AS DATE) AS date, {mean_he('aqi', 2)} AS aqi_mean,
       count(*) AS n_rows
FROM iqair_silver GROUP BY ALL"""

SENSOR_BOX_STATS_SQL = f"""WITH {IQAIR_SILVER_CTE}
SELECT sensor_location, min(aqi) AS min, quantile_cont(aqi, 0.25) AS q1,
       quantile_cont(aqi, 0.5) AS median, quantile_cont(aqi, 0.75) AS q3, max(aqi) AS max,
       {exact_mean('aqi')} AS mean
FROM iqair_silver GROUP BY sensor_location"""

SENSOR_BOX_OUTLIERS_SQL = f"""WITH {IQAIR_SILVER_CTE},
q AS (SELECT sensor_location, quantile_cont(aqi, 0.25) AS q1, quantile_cont(aqi, 0.75) AS q3
      FROM iqair_silver GROUP BY sensor_location),
f AS (SELECT sensor_location, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM q WHERE q1 IS NOT NULL)
SELECT f.sensor_location, lower_fence, upper_fence,
       min(CASE WHEN aqi >= lower_fence THEN aqi END) AS whisker_low,
       max(CASE WHEN aqi <= upper_fence THEN aqi END) AS whisker_high,
       count(*) FILTER (WHERE aqi < lower_fence OR aqi > upper_fence) AS n_outliers,
       count(aqi) AS n_values
FROM iqair_silver s JOIN f USING (sensor_location)
WHERE aqi IS NOT NULL
GROUP BY f.sensor_location, lower_fence, upper_fence"""

DAILY_SENSOR_ROLLUP_CTE = f"""{IQAIR_SILVER_CTE},
daily_sensor_rollup AS (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS n_rows, {exact_mean('aqi')} AS aqi_mean,
         {exact_mean('temperature')} AS temp_mean, {exact_mean('humidity')} AS rh_mean,
         {exact_mean('pm25')} AS pm25_mean
  FROM iqair_silver GROUP BY 1
)"""

DAILY_SENSOR_ROLLUP_SQL = f"WITH {DAILY_SENSOR_ROLLUP_CTE} SELECT * FROM daily_sensor_rollup"

# ------------------------------------------------------------ station feed


def _block(prefix: str, station: str, mask: bool) -> str:
    from sensorlake.presets import BLOCK_MEASURES, BLOCK_STATUS, STATION_MEASURES

    cols = []
    for m in STATION_MEASURES:
        if m not in BLOCK_MEASURES[prefix]:
            cols.append(f"CAST(NULL AS DOUBLE) AS {m}")
            continue
        v = num(f"{prefix}_{m}")
        if mask and m in BLOCK_STATUS[prefix]:
            v = (f"CASE WHEN coalesce({prefix}_{m}_status IN ('InVld', 'Inv', 'INVÁLIDO'), false)"
                 f" THEN NULL ELSE {v} END")
        cols.append(f"{v} AS {m}")
    return (f"SELECT file_name, row_no, {station} AS station, {ts('data_hora')} AS datetime, "
            f"{prefix}_pm25_status AS pm25_status, {', '.join(cols)} FROM station_sheet")


_SILVER_CLAMPS = {
    "pm25": (0, 500), "pm10": (0, 600), "temp": (5, 45), "rh": (0, 100), "rain": (0, 150),
    "no2": (0, 300), "co": (0, 20), "o3": (0, 500), "so2": (0, 1000), "wind_speed": (0, 30),
}
_TWO_CLAMPS = {**_SILVER_CLAMPS, "pts": (0, 1000), "press": (850, 950), "no": (0, 500),
               "nox": (0, 600), "rad": (0, 1500)}


def _clamped(names, limits) -> str:
    return ", ".join(clamp(n, *limits[n]) + f" AS {n}" if n in limits else n for n in names)


_ALL_MEASURES = ("pm25", "pm10", "pts", "wind_dir", "wind_speed", "temp", "rh", "press", "rad",
                 "rain", "so2", "no", "no2", "nox", "o3", "co")

_STATION_FEATURES = f"""
    {roll_he('pm25', 'w3', 3)} AS pm25_roll3h,
    {roll_he('pm25', 'w6', 3)} AS pm25_roll6h,
    {roll_he('pm25', 'w24', 3)} AS pm25_roll24h,
    lag(pm25, 1) OVER w AS pm25_lag1h,
    lag(pm25, 3) OVER w AS pm25_lag3h,
    round_even(pm25 - lag(pm25, 1) OVER w, 3) AS pm25_delta1h,
    sum(rain) OVER w6 AS rain_acc6h"""

_STATION_WINDOWS = """
  WINDOW w AS (PARTITION BY station ORDER BY datetime),
         w3 AS (PARTITION BY station ORDER BY datetime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY station ORDER BY datetime ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w24 AS (PARTITION BY station ORDER BY datetime ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

INMET_SILVER_CTE = f"""
s1 AS ({_block('s1', 'station_1', False)}),
s1_kept AS (
  SELECT file_name, row_no, station, datetime, {_clamped(_ALL_MEASURES, _SILVER_CLAMPS)}
  FROM s1 WHERE datetime IS NOT NULL AND pm25_status = 'Ok'
),
s1_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, datetime ORDER BY file_name, row_no) AS rn
                 FROM s1_kept) WHERE rn = 1
),
inmet_silver AS (
  SELECT datetime, station, pm25, pm10, temp, rh, rain, no2, co, o3, so2, wind_speed, wind_dir,
    CAST(CASE WHEN count(pm25) OVER w6 = 6 AND min(pm25) OVER w6 = max(pm25) OVER w6 THEN 1 ELSE 0 END
         AS INTEGER) AS sensor_frozen,
    {calendar('datetime')},
    {_STATION_FEATURES}
  FROM s1_first
  {_STATION_WINDOWS}
)"""

INMET_SILVER_SQL = f"WITH {INMET_SILVER_CTE} SELECT * FROM inmet_silver"

TWO_STATION_CTE = f"""
parsed AS (SELECT * FROM station_sheet WHERE {ts('data_hora')} IS NOT NULL),
b1 AS ({_block('s1', 'station_1', True).replace('FROM station_sheet', 'FROM parsed')}),
b2 AS ({_block('s2', 'station_2', True).replace('FROM station_sheet', 'FROM parsed')}),
blocks AS (
  SELECT *, 1 AS block FROM b1 WHERE pm25_status = 'Ok'
  UNION ALL SELECT *, 2 AS block FROM b2
),
clamped AS (SELECT file_name, row_no, station, datetime, block, {_clamped(_ALL_MEASURES, _TWO_CLAMPS)} FROM blocks),
flagged AS (
  SELECT *, CAST(CASE WHEN count(pm25) OVER f6 = 6 AND min(pm25) OVER f6 = max(pm25) OVER f6
                      THEN 1 ELSE 0 END AS INTEGER) AS sensor_frozen_pm25
  FROM clamped
  WINDOW f6 AS (PARTITION BY station ORDER BY datetime, file_name, row_no
                ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, datetime ORDER BY file_name, row_no) AS rn
                 FROM flagged) WHERE rn = 1
),
two_station AS (
  SELECT station, datetime, pm25, pm10, pts, wind_dir, wind_speed, temp, rh, press, rad, rain, so2, no,
    no2, nox, o3, co, sensor_frozen_pm25, {calendar('datetime')},
    {_STATION_FEATURES},
    temp - lag(temp, 1) OVER w AS temp_delta1h, block
  FROM firsts
  {_STATION_WINDOWS}
)"""

INMET_TWO_STATION_CLEAN_SQL = f"WITH {TWO_STATION_CTE} SELECT * EXCLUDE (block) FROM two_station"

LIGHT_INMET_CTE = f"""
l1 AS ({_block('s1', 'station_1', False)}),
light_inmet AS (
  SELECT file_name, row_no, station, datetime, pm25, pm10,
         {clamp('no2', 0, 300)} AS no2, {clamp('co', 0, 20)} AS co, {clamp('o3', 0, 500)} AS o3,
         {clamp('so2', 0, 500)} AS so2, {clamp('rain', 0, None)} AS rain,
         CAST(hour(datetime) AS INTEGER) AS hour, CAST(month(datetime) AS INTEGER) AS month,
         CAST(datetime AS DATE) AS date,
         CASE WHEN month(datetime) <= 6 THEN 'Chuva' WHEN month(datetime) <= 10 THEN 'Seca'
              ELSE 'Transição' END AS season
  FROM l1 WHERE datetime IS NOT NULL AND pm25_status = 'Ok' AND pm25 >= 0 AND pm25 < 500
)"""

LIGHT_LOAD_INMET_SQL = f"WITH {LIGHT_INMET_CTE} SELECT * FROM light_inmet"

STATION_SUMMARY_SQL = f"""WITH {INMET_SILVER_CTE}
SELECT station, count(*) AS n_rows, {exact_mean('pm25')} AS pm25_mean, max(pm25) AS pm25_max,
       quantile_cont(pm25, 0.5) AS pm25_median, stddev_samp(pm25) AS pm25_std
FROM inmet_silver GROUP BY station"""

MONTHLY_PM25_STATS_SQL = f"""WITH {INMET_SILVER_CTE}
SELECT station, month,
       (['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'])[month] AS month_name,
       {exact_mean('pm25')} AS mean, quantile_cont(pm25, 0.5) AS median,
       quantile_cont(pm25, 0.75) AS p75, max(pm25) AS max
FROM inmet_silver GROUP BY station, month"""

MONTHLY_EXCEEDANCE_SQL = f"""WITH {INMET_SILVER_CTE},
agg AS (SELECT station, month, {pct_he('count(*) FILTER (WHERE pm25 > 15)', 'count(*)', 2)} AS pct_above,
               count(*) AS n_rows FROM inmet_silver GROUP BY station, month),
spine AS (SELECT s.station, CAST(m.month AS INTEGER) AS month
          FROM (SELECT DISTINCT station FROM inmet_silver) s, (SELECT unnest(range(1, 13)) AS month) m)
SELECT spine.station, spine.month, coalesce(agg.pct_above, 0.0) AS pct_above,
       coalesce(agg.n_rows, 0) AS n_rows
FROM spine LEFT JOIN agg USING (station, month)"""

HOURLY_BY_SEASON_SQL = f"""WITH {INMET_SILVER_CTE},
t AS (SELECT *, CASE WHEN month <= 6 THEN 'Chuva' WHEN month <= 10 THEN 'Seca' ELSE 'Transição' END AS s
      FROM inmet_silver),
agg AS (SELECT station, s, hour, {mean_he('pm25', 2)} AS pm25_mean, count(*) AS n_rows
        FROM t GROUP BY station, s, hour),
spine AS (SELECT g.station, g.s, CAST(h.hour AS INTEGER) AS hour
          FROM (SELECT DISTINCT station, s FROM t) g, (SELECT unnest(range(0, 24)) AS hour) h)
SELECT spine.station, spine.s AS season, spine.hour,
       CASE WHEN agg.n_rows IS NULL THEN 0.0 ELSE agg.pm25_mean END AS pm25_mean,
       coalesce(agg.n_rows, 0) AS n_rows
FROM spine LEFT JOIN agg USING (station, s, hour)"""

HOURLY_PROFILE_SQL = f"""WITH {INMET_SILVER_CTE},
agg AS (SELECT station, hour, {mean_he('pm25', 2)} AS pm25_mean, count(*) AS n_rows
        FROM inmet_silver GROUP BY station, hour),
spine AS (SELECT s.station, CAST(h.hour AS INTEGER) AS hour
          FROM (SELECT DISTINCT station FROM inmet_silver) s, (SELECT unnest(range(0, 24)) AS hour) h)
SELECT spine.station, spine.hour,
       CASE WHEN agg.n_rows IS NULL THEN 0.0 ELSE agg.pm25_mean END AS pm25_mean,
       coalesce(agg.n_rows, 0) AS n_rows
FROM spine LEFT JOIN agg USING (station, hour)"""

HOUR_MONTH_HEATMAP_SQL = f"""WITH {INMET_SILVER_CTE},
agg AS (SELECT station, hour, month, {mean_he('pm25', 2)} AS pm25_mean, count(*) AS n_rows
        FROM inmet_silver GROUP BY station, hour, month),
spine AS (SELECT s.station, CAST(h.hour AS INTEGER) AS hour, CAST(m.month AS INTEGER) AS month
          FROM (SELECT DISTINCT station FROM inmet_silver) s, (SELECT unnest(range(0, 24)) AS hour) h,
               (SELECT unnest(range(1, 13)) AS month) m)
SELECT spine.station, spine.hour, spine.month, coalesce(agg.pm25_mean, 0.0) AS pm25_mean,
       coalesce(agg.n_rows, 0) AS n_rows
FROM spine LEFT JOIN agg USING (station, hour, month)"""

DAILY_STATION_ROLLUP_CTE = f"""{INMET_SILVER_CTE},
daily_station_rollup AS (
  SELECT station, CAST(datetime AS DATE) AS date, {exact_mean('pm25')} AS pm25_mean,
         coalesce(CAST(sum(CAST(round(rain * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0, 0.0) AS rain_total,
         count(*) AS n_rows
  FROM inmet_silver GROUP BY station, CAST(datetime AS DATE)
)"""

DAILY_STATION_ROLLUP_SQL = f"WITH {DAILY_STATION_ROLLUP_CTE} SELECT * FROM daily_station_rollup"

RAIN_EFFECT_SQL = f"""WITH {DAILY_STATION_ROLLUP_CTE},
c AS (SELECT station, pm25_mean,
        CASE WHEN rain_total > -1 AND rain_total <= 0 THEN '0mm (seco)'
             WHEN rain_total > 0 AND rain_total <= 5 THEN '1–5mm (leve)'
             WHEN rain_total > 5 AND rain_total <= 20 THEN '5–20mm (mod.)'
             WHEN rain_total > 20 AND rain_total <= 10000 THEN '≥20mm (forte)' END AS rain_class,
        CASE WHEN rain_total > -1 AND rain_total <= 0 THEN 1 WHEN rain_total > 0 AND rain_total <= 5 THEN 2
             WHEN rain_total > 5 AND rain_total <= 20 THEN 3 WHEN rain_total > 20 AND rain_total <= 10000 THEN 4
        END AS class_order
      FROM daily_station_rollup)
SELECT station, rain_class, CAST(class_order AS INTEGER) AS class_order, {mean_he('pm25_mean', 2)} AS pm25,
       count(*) AS n_days
FROM c WHERE rain_class IS NOT NULL GROUP BY station, rain_class, class_order"""

PEAK_HOURS_SQL = f"""WITH {INMET_SILVER_CTE},
h AS (SELECT station, hour, {exact_mean('pm25')} AS m FROM inmet_silver GROUP BY station, hour),
v AS (SELECT * FROM h WHERE m IS NOT NULL)
SELECT station,
       CAST(arg_min(hour, (-m, hour)) AS INTEGER) AS peak_hour, max(m) AS peak_mean,
       CAST(arg_min(hour, (m, hour)) AS INTEGER) AS low_hour, min(m) AS low_mean
FROM v GROUP BY station"""

DESCRIBE_MEASURES_SQL = f"""WITH {LIGHT_INMET_CTE},
long AS (
  SELECT station, 'pm25' AS measure, 'PM2.5 µg/m³' AS label, pm25 AS value FROM light_inmet
  UNION ALL SELECT station, 'no2', 'NO2 µg/m³', no2 FROM light_inmet
  UNION ALL SELECT station, 'co', 'CO ppm', co FROM light_inmet
  UNION ALL SELECT station, 'o3', 'O3 µg/m³', o3 FROM light_inmet
  UNION ALL SELECT station, 'so2', 'SO2 µg/m³', so2 FROM light_inmet
  UNION ALL SELECT station, 'rain', 'Chuva mm', rain FROM light_inmet
)
SELECT station, measure, label, count(value) AS count, {mean_he('value', 2)} AS mean,
       round_even(stddev_samp(value), 2) AS std, round_even(min(value), 2) AS min,
       round_even(quantile_cont(value, 0.25), 2) AS p25, round_even(quantile_cont(value, 0.5), 2) AS p50,
       round_even(quantile_cont(value, 0.75), 2) AS p75, round_even(max(value), 2) AS max
FROM long GROUP BY station, measure, label"""

SEASON_HISTOGRAM_SQL = f"""WITH {LIGHT_INMET_CTE},
r AS (SELECT station, season, CAST(floor(pm25 / 2.5) + 1 AS INTEGER) AS bin FROM light_inmet WHERE pm25 < 100),
agg AS (SELECT station, season, bin, count(*) AS count FROM r GROUP BY ALL),
spine AS (SELECT g.station, g.season, CAST(b.bin AS INTEGER) AS bin
          FROM (SELECT DISTINCT station, season FROM r) g, (SELECT unnest(range(1, 41)) AS bin) b)
SELECT spine.station, spine.season, spine.bin, round_even(2.5 * spine.bin - 1.25, 1) AS bin_center,
       coalesce(agg.count, 0) AS count
FROM spine LEFT JOIN agg USING (station, season, bin)"""

NO2_PM25_TREND_BY_SEASON_SQL = f"""WITH {LIGHT_INMET_CTE},
r AS (SELECT season, no2, pm25 FROM light_inmet WHERE pm25 < 100 AND no2 IS NOT NULL)
SELECT season,
       CASE WHEN var_samp(no2) > 0 THEN covar_samp(no2, pm25) / var_samp(no2) END AS slope,
       CASE WHEN var_samp(no2) > 0 THEN avg(pm25) - covar_samp(no2, pm25) / var_samp(no2) * avg(no2) END AS intercept,
       CASE WHEN var_samp(no2) > 0 AND var_samp(pm25) > 0
            THEN power(covar_samp(no2, pm25) / (stddev_samp(no2) * stddev_samp(pm25)), 2) END AS r2,
       count(*) AS n
FROM r GROUP BY season"""

COMPARE_HOURLY_FEEDS_SQL = f"""WITH {LIGHT_INMET_CTE}, {TYPED_READINGS},
st AS (SELECT hour, {mean_he('pm25', 2)} AS inmet_pm25 FROM light_inmet GROUP BY hour),
iq AS (SELECT CAST(hour(created_at) AS INTEGER) AS hour, {mean_he('aqi', 2)} AS iqair_aqi
       FROM typed_readings WHERE created_at IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour)
SELECT spine.hour,
       CASE WHEN st.hour IS NULL THEN 0.0 ELSE st.inmet_pm25 END AS inmet_pm25,
       CASE WHEN iq.hour IS NULL THEN 0.0 ELSE iq.iqair_aqi END AS iqair_aqi
FROM spine LEFT JOIN st ON st.hour = spine.hour LEFT JOIN iq ON iq.hour = spine.hour"""

TOTAL_RECORDS_SQL = f"""WITH {IQAIR_SILVER_CTE}, {INMET_SILVER_CTE}
SELECT (SELECT count(*) FROM iqair_silver) AS iqair_rows, (SELECT count(*) FROM inmet_silver) AS inmet_rows,
       (SELECT count(*) FROM iqair_silver) + (SELECT count(*) FROM inmet_silver) AS total_rows"""

RIDE_OUTLOOK_BY_HOUR_SQL = f"""WITH {INMET_SILVER_CTE},
p AS (SELECT station, datetime, greatest(pm25, 0.0) AS p, is_dry_season, no2, rain_acc6h, month
      FROM inmet_silver WHERE pm25 IS NOT NULL),
s AS (SELECT *, CAST(least(greatest(round_even(100.0 - p / 50.0 * 80.0 - 10.0 * is_dry_season, 0), 0.0), 100.0)
                     AS INTEGER) AS score FROM p)
SELECT station, datetime, score,
  CASE WHEN score >= 75 THEN 'Ótimo para sair' WHEN score >= 55 THEN 'Favorável'
       WHEN score >= 35 THEN 'Use filtro de ar' ELSE 'Evite ou use EPI completo' END AS band4,
  CASE WHEN score >= 75 THEN 'Ótimo para sair' WHEN score >= 65 THEN 'Bom para sair'
       WHEN score >= 55 THEN 'Favorável' WHEN score >= 45 THEN 'Use máscara N95'
       WHEN score >= 35 THEN 'Use filtro de ar' ELSE 'Evite ou use EPI completo' END AS band6,
  CASE WHEN len(g) = 0 THEN ['standard_gear'] ELSE g END AS gear
FROM (SELECT *, list_filter([
        CASE WHEN p > 12 THEN 'filtered_helmet' END, CASE WHEN p > 25 THEN 'n95_mask' END,
        CASE WHEN no2 > 40 THEN 'closed_visor' END, CASE WHEN rain_acc6h > 5 THEN 'raincoat' END,
        CASE WHEN month BETWEEN 6 AND 8 THEN 'lined_jacket' END], lambda x: x IS NOT NULL) AS g FROM s)"""

WEATHER_GEAR_BY_READING_SQL = f"""WITH {TWO_STATION_CTE},
g AS (SELECT station, datetime, list_filter([
        CASE WHEN pm25 > 12 THEN 'filtered_helmet' END, CASE WHEN pm25 > 25 THEN 'n95_mask' END,
        CASE WHEN rain > 2 THEN 'raincoat' END, CASE WHEN temp < 18 THEN 'heavy_jacket' END,
        CASE WHEN temp > 30 THEN 'vented_jacket' END,
        CASE WHEN temp > 30 AND rh < 40 THEN 'extra_water' END,
        CASE WHEN wind_speed * 3.6 > 30 OR pm25 > 25 THEN 'closed_visor' END,
        CASE WHEN temp < 15 THEN 'winter_gloves' END,
        CASE WHEN pm25 IS NULL THEN 'personal_monitor' END], lambda x: x IS NOT NULL) AS gear
      FROM two_station)
SELECT station, datetime, gear,
  CASE WHEN list_has_any(gear, ['filtered_helmet', 'n95_mask', 'raincoat']) THEN 'high'
       WHEN list_has_any(gear, ['heavy_jacket', 'vented_jacket', 'extra_water', 'closed_visor']) THEN 'medium'
       WHEN list_has_any(gear, ['winter_gloves', 'personal_monitor']) THEN 'low' END AS top_priority
FROM g"""

SEASON_ADVICE_SQL = """
SELECT scenario_id, month,
  CASE WHEN month BETWEEN 1 AND 6 THEN 'Chuva' WHEN month BETWEEN 7 AND 10 THEN 'Seca'
       WHEN month BETWEEN 11 AND 12 THEN 'Transição' END AS season,
  CASE WHEN month BETWEEN 1 AND 6 THEN 'Ótimo' WHEN month BETWEEN 7 AND 10 THEN 'Crítico'
       WHEN month BETWEEN 11 AND 12 THEN 'Moderado' END AS level
FROM ride_scenarios"""

SCENARIO_FEATURES_SQL = """
SELECT scenario_id, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       CAST(CASE WHEN month BETWEEN 7 AND 10 THEN 1 ELSE 0 END AS INTEGER) AS is_dry,
       pm25_last AS pm25_lag1, pm25_last AS pm25_lag3, pm25_last AS pm25_roll3, rain_6h AS rain_acc6,
       no2, co
FROM ride_scenarios
WHERE hour IS NOT NULL AND month IS NOT NULL AND pm25_last IS NOT NULL AND rain_6h IS NOT NULL
  AND no2 IS NOT NULL AND co IS NOT NULL AND hour BETWEEN 0 AND 23 AND month BETWEEN 1 AND 12"""

MODEL_FEATURES_SQL = f"""WITH {INMET_SILVER_CTE},
m AS (SELECT station, {exact_mean('pm25')} AS mean FROM inmet_silver GROUP BY station),
f AS (
  SELECT station, datetime, hour_sin, hour_cos, month_sin, month_cos, is_dry_season AS is_dry,
         lag(pm25, 1) OVER w AS l1, lag(pm25, 3) OVER w AS l3,
         avg(pm25) OVER (PARTITION BY station ORDER BY datetime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pm25_roll3,
         sum(rain) OVER (PARTITION BY station ORDER BY datetime ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rain_acc6,
         no2, co, pm25
  FROM inmet_silver WINDOW w AS (PARTITION BY station ORDER BY datetime)
)
SELECT station, datetime, hour_sin, hour_cos, month_sin, month_cos, is_dry,
       coalesce(l1, m.mean) AS pm25_lag1, coalesce(l3, m.mean) AS pm25_lag3, pm25_roll3, rain_acc6,
       no2, co, pm25
FROM f LEFT JOIN m USING (station)
WHERE coalesce(l1, m.mean) IS NOT NULL AND coalesce(l3, m.mean) IS NOT NULL AND pm25_roll3 IS NOT NULL
  AND rain_acc6 IS NOT NULL AND no2 IS NOT NULL AND co IS NOT NULL AND pm25 IS NOT NULL"""

# ----------------------------------------------------------------- landing

LANDED_CTE = """
files AS (SELECT DISTINCT 'iqair' AS source, file_name FROM aq_readings
          UNION SELECT DISTINCT 'inmet', file_name FROM station_sheet),
landed AS (
  SELECT source, ingest_date, file_name, w.delivery_id AS delivery_id, w.origin_path AS origin_path,
         w.delivered_at AS delivered_at, w.modified_at AS modified_at,
         round_even(w.size_bytes / 1024.0, 1) AS size_kb, 'bronze' AS layer
  FROM (
    SELECT source, CAST(delivered_at AS DATE) AS ingest_date, file_name,
           arg_max({'delivery_id': delivery_id, 'origin_path': origin_path, 'delivered_at': delivered_at,
                    'modified_at': modified_at, 'size_bytes': size_bytes}, (delivered_at, delivery_id)) AS w
    FROM landings l WHERE EXISTS (SELECT 1 FROM files f WHERE f.source = l.source AND f.file_name = l.file_name)
    GROUP BY ALL)
)"""

LAND_RAW_FILES_SQL = f"WITH {LANDED_CTE} SELECT * FROM landed"

LATEST_LANDED_FILE_SQL = f"""WITH {LANDED_CTE}
SELECT source, w.file_name AS file_name, w.ingest_date AS ingest_date, w.modified_at AS modified_at,
       w.delivered_at AS delivered_at
FROM (SELECT source, arg_max({{'file_name': file_name, 'ingest_date': ingest_date, 'modified_at': modified_at,
                               'delivered_at': delivered_at}},
                             (modified_at, delivered_at, ingest_date, file_name)) AS w
      FROM landed GROUP BY source)"""

# --------------------------------------------------------------- rejection

REJECTED_READINGS_SQL = f"""WITH {TYPED_READINGS},
v AS (SELECT *, row_number() OVER (PARTITION BY sensor_location, created_at ORDER BY file_name, line_no) AS rn
      FROM typed_readings
      WHERE created_at IS NOT NULL AND sensor_location IS NOT NULL
        AND (aqi_category IS NULL OR aqi_category <> 'não encontrado'))
SELECT file_name, line_no, sensor_location, created_at_text AS created_at,
  CASE WHEN created_at IS NULL THEN 'bad_time' WHEN sensor_location IS NULL THEN 'no_sensor'
       ELSE 'status_not_found' END AS reason
FROM typed_readings
WHERE created_at IS NULL OR sensor_location IS NULL OR aqi_category = 'não encontrado'
UNION ALL
SELECT file_name, line_no, sensor_location, created_at_text, 'duplicate' FROM v WHERE rn > 1"""

DUPLICATE_READING_KEYS_SQL = f"""WITH {TYPED_READINGS},
v AS (SELECT * FROM typed_readings
      WHERE created_at IS NOT NULL AND sensor_location IS NOT NULL
        AND (aqi_category IS NULL OR aqi_category <> 'não encontrado'))
SELECT sensor_location, created_at, count(*) AS n_rows,
       count(DISTINCT (file_name, line_no)) AS n_lines,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line,
       count(DISTINCT (aqi_text, pm25_text, aqi_category, temperature_text, humidity_text,
                       wind_speed_text)) > 1 AS values_differ
FROM v GROUP BY sensor_location, created_at HAVING count(*) >= 2"""
