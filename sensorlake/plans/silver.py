"""Silver jobs: raw feed rows to typed, cleaned, de-duplicated series with features.

Sensor feed (``aq_readings``): one text row per landed CSV line.
Station feed (``station_sheet``): one text row per workbook row, two station
blocks side by side (``s1_`` and ``s2_``).

Plan shape: parsing and row filters are narrow and fuse into the scan stage.
De-duplication and the series features share one hash partitioning by
``(series, day)`` or ``(series, month)``, so the hot series is spread over
many tasks; see :func:`sensorlake.operators.series.series_window`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.calendar import calendar_columns, season
from sensorlake.functions.numeric import round_half_even
from sensorlake.functions.parsing import plain_decimal, reading_time, unit_value
from sensorlake.operators.clean import (
    clamp_columns,
    not_status,
    nullify_columns,
    require_columns,
    select_existing,
)
from sensorlake.operators.series import (
    BUCKET,
    first_row,
    frozen_flag,
    keep_first,
    lag,
    over_buckets,
    rolling_mean_half_even,
    rolling_sum,
    series_window,
    with_halo,
)
from sensorlake.presets import (
    BLOCK_MEASURES,
    BLOCK_STATUS,
    INVALID_FLAGS,
    LIGHT_CLAMPS,
    LIGHT_PM25_RANGE,
    SENSOR_RANGES,
    STATION_CLAMPS,
    STATUS_NOT_FOUND,
    STATUS_OK,
    TWO_STATION_CLAMPS,
)

SENSOR_KEY = "sensor_location"
SENSOR_TIME = "created_at"
SENSOR_REQUIRED = ("aqi", "pm25", "sensor_location", "created_at")
READING_VALUES = ("aqi", "pm25", "aqi_category", "temperature", "humidity", "wind_speed")

# Time buckets of the series windows: a day of minute readings, a month of hourly rows.
SENSOR_BUCKET = "day"
STATION_BUCKET = "month"

IQAIR_SILVER_COLUMNS = (
    "sensor_location", "created_at", "aqi", "pm25", "aqi_category", "temperature",
    "humidity", "wind_speed", "sensor_frozen", "year", "month", "day", "hour", "weekday",
    "is_weekend", "season", "hour_sin", "hour_cos", "month_sin", "month_cos",
    "is_dry_season", "aqi_roll3h", "aqi_roll6h", "aqi_lag1h", "aqi_lag3h", "aqi_delta1h",
)

INMET_SILVER_COLUMNS = (
    "datetime", "station", "pm25", "pm10", "temp", "rh", "rain", "no2", "co", "o3", "so2",
    "wind_speed", "wind_dir", "sensor_frozen", "year", "month", "day", "hour", "weekday",
    "is_weekend", "season", "hour_sin", "hour_cos", "month_sin", "month_cos",
    "is_dry_season", "pm25_roll3h", "pm25_roll6h", "pm25_roll24h", "pm25_lag1h",
    "pm25_lag3h", "pm25_delta1h", "rain_acc6h",
)

TWO_STATION_COLUMNS = (
    "station", "datetime", "pm25", "pm10", "pts", "wind_dir", "wind_speed", "temp", "rh",
    "press", "rad", "rain", "so2", "no", "no2", "nox", "o3", "co", "sensor_frozen_pm25",
    "year", "month", "day", "hour", "weekday", "is_weekend", "season", "hour_sin",
    "hour_cos", "month_sin", "month_cos", "is_dry_season", "pm25_roll3h", "pm25_roll6h",
    "pm25_roll24h", "pm25_lag1h", "pm25_lag3h", "pm25_delta1h", "rain_acc6h", "temp_delta1h",
)


# ---------------------------------------------------------------- sensor feed


def typed_readings(raw: DataFrame) -> DataFrame:
    """Sensor lines with typed values; nothing is dropped.

    ``created_at`` is NULL when the text is not a reading time; numeric text
    that is not a plain decimal (after removing units) is NULL.
    """
    require_columns(raw, SENSOR_REQUIRED)
    cols = {
        "created_at": reading_time("created_at"),
        "aqi": plain_decimal("aqi"),
        "pm25": plain_decimal("pm25"),
    }
    for c in ("temperature", "humidity", "wind_speed"):
        if c in raw.columns:
            cols[c] = unit_value(c)
    return raw.withColumns(cols)


def light_load_iqair(raw: DataFrame) -> DataFrame:
    """Dashboard load of the sensor feed: typed units and calendar keys, no filtering."""
    t = typed_readings(raw)
    return t.select(
        "file_name", "line_no", "sensor_location", "created_at", "aqi", "pm25",
        "aqi_category", "temperature", "humidity", "wind_speed",
        F.hour("created_at").alias("hour"),
        F.to_date("created_at").alias("date"),
    )


def reading_is_valid(df: DataFrame) -> Column:
    """Row filter of the silver cleaning: parsed time, a sensor, status not 'not found'."""
    ok = F.col("created_at").isNotNull() & F.col("sensor_location").isNotNull()
    if "aqi_category" in df.columns:
        ok = ok & not_status("aqi_category", [STATUS_NOT_FOUND])
    return ok


def clean_readings(raw: DataFrame) -> DataFrame:
    """Row-wise part of the sensor cleaning: parse, filter, range checks (no state)."""
    t = typed_readings(raw)
    return nullify_columns(t.filter(reading_is_valid(t)), SENSOR_RANGES)


def sensor_features(w) -> list[Column]:
    """Stuck flag and rolling AQI features of the sensor silver table."""
    lag1 = lag("aqi", 1, w)
    return [
        frozen_flag("aqi", 6, w).alias("sensor_frozen"),
        rolling_mean_half_even("aqi", 3, w, 3).alias("aqi_roll3h"),
        rolling_mean_half_even("aqi", 6, w, 3).alias("aqi_roll6h"),
        lag1.alias("aqi_lag1h"),
        lag("aqi", 3, w).alias("aqi_lag3h"),
        round_half_even(F.col("aqi") - lag1, 3).alias("aqi_delta1h"),
    ]


SENSOR_LOOKBACK = 5


def dedupe_and_series(clean: DataFrame, features: Callable[[WindowSpec], list[Column]], bucketed: bool = True,
                      lookback: int = SENSOR_LOOKBACK, extra_inputs: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first line per (sensor, time) in file order, then add the window columns ``features(w)``.

    Both steps run on one hash partitioning by ``(sensor, day)``: the
    de-duplication key ``(sensor, time)`` falls inside a day, and the series
    window gets the preceding rows of each day as its halo. The window columns
    read ``aqi`` and ``extra_inputs``.
    """
    order = ["file_name", "line_no"]
    if bucketed:
        day = F.date_trunc(SENSOR_BUCKET, F.col(SENSOR_TIME))
        rows = with_halo(clean, [SENSOR_KEY], SENSOR_TIME, day, lookback, [*order, "aqi", *extra_inputs], first_row)
        first = keep_first(rows, [SENSOR_KEY, BUCKET, SENSOR_TIME], order)
        return over_buckets(first, [SENSOR_KEY], SENSOR_TIME, features)
    first = keep_first(clean, [SENSOR_KEY, SENSOR_TIME], order)
    return series_window(first, [SENSOR_KEY], [SENSOR_TIME], lookback, features)


def dedupe_and_features(clean: DataFrame, bucketed: bool = True, extra=None, lookback: int = SENSOR_LOOKBACK,
                        extra_inputs: tuple[str, ...] = ()) -> DataFrame:
    """:func:`dedupe_and_series` with the silver table's features.

    ``extra(w)`` may add window columns that read ``extra_inputs``.
    """
    def features(w):
        return sensor_features(w) + (extra(w) if extra is not None else [])

    return dedupe_and_series(clean, features, bucketed, lookback, extra_inputs)


def iqair_silver(raw: DataFrame, bucketed: bool = True) -> DataFrame:
    """Sensor silver table: typed, filtered, de-duplicated, stuck flag, calendar, rolling AQI."""
    return silver_columns(dedupe_and_features(clean_readings(raw), bucketed))


def silver_columns(rows: DataFrame) -> DataFrame:
    """The sensor silver table's columns from rows with series features."""
    return rows.select(
        "sensor_location", "created_at", "aqi", "pm25", "aqi_category", "temperature",
        "humidity", "wind_speed", "sensor_frozen", *calendar_columns("created_at"),
        "aqi_roll3h", "aqi_roll6h", "aqi_lag1h", "aqi_lag3h", "aqi_delta1h",
    )


def time_dimension(raw: DataFrame) -> DataFrame:
    """Calendar features for each distinct parsed reading time."""
    ts = raw.select(reading_time("created_at").alias("ts")).filter(F.col("ts").isNotNull())
    return ts.distinct().select("ts", *calendar_columns("ts"))


# --------------------------------------------------------------- station feed


def station_time(sheet: DataFrame) -> Column:
    return reading_time("data_hora")


def station_block(sheet: DataFrame, block: str, mask_invalid: bool) -> DataFrame:
    """One station block of the workbook rows as a long-format frame.

    Columns: file_name, row_no, station, datetime, pm25_status and every
    measure of :data:`BLOCK_MEASURES` (measures the block lacks are NULL).
    With ``mask_invalid`` a value whose status column holds an invalid flag
    becomes NULL.
    """
    station_col = "station_1" if block == "s1" else "station_2"
    present = set(sheet.columns)
    cols = [
        "file_name", "row_no",
        F.col(station_col).alias("station"),
        station_time(sheet).alias("datetime"),
        F.col(f"{block}_pm25_status").alias("pm25_status"),
    ]
    for m in BLOCK_MEASURES["s1"]:
        name = f"{block}_{m}"
        if name not in present:
            cols.append(F.lit(None).cast("double").alias(m))
            continue
        value = plain_decimal(name)
        status = f"{name}_status"
        if mask_invalid and m in BLOCK_STATUS[block] and status in present:
            value = F.when(~F.coalesce(F.col(status).isin(*INVALID_FLAGS), F.lit(False)), value)
        cols.append(value.alias(m))
    return sheet.select(*cols)


def station_features(w) -> list[Column]:
    lag1 = lag("pm25", 1, w)
    return [
        frozen_flag("pm25", 6, w).alias("sensor_frozen"),
        rolling_mean_half_even("pm25", 3, w, 3).alias("pm25_roll3h"),
        rolling_mean_half_even("pm25", 6, w, 3).alias("pm25_roll6h"),
        rolling_mean_half_even("pm25", 24, w, 3).alias("pm25_roll24h"),
        lag1.alias("pm25_lag1h"),
        lag("pm25", 3, w).alias("pm25_lag3h"),
        round_half_even(F.col("pm25") - lag1, 3).alias("pm25_delta1h"),
        rolling_sum("rain", 6, w).alias("rain_acc6h"),
    ]


STATION_LOOKBACK = 23


def _month(c: str) -> Column:
    return F.date_trunc(STATION_BUCKET, F.col(c))


def inmet_silver(sheet: DataFrame, bucketed: bool = True) -> DataFrame:
    """Station silver table: first station of each workbook, typed, clamped, de-duplicated."""
    s1 = station_block(sheet, "s1", mask_invalid=False)
    s1 = s1.filter(F.col("datetime").isNotNull() & (F.col("pm25_status") == F.lit(STATUS_OK)))
    s1 = clamp_columns(s1, STATION_CLAMPS)
    order = ["file_name", "row_no"]
    if bucketed:
        rows = with_halo(s1, ["station"], "datetime", _month("datetime"), STATION_LOOKBACK, [*order, "pm25", "rain"], first_row)
        out = over_buckets(keep_first(rows, ["station", BUCKET, "datetime"], order), ["station"], "datetime", station_features)
    else:
        first = keep_first(s1, ["station", "datetime"], order)
        out = series_window(first, ["station"], ["datetime"], STATION_LOOKBACK, station_features)
    return select_existing(out.select("*", *calendar_columns("datetime")), INMET_SILVER_COLUMNS)


def two_station_rows(sheet: DataFrame) -> DataFrame:
    """Both blocks as long rows with status masks and clamps, before de-duplication.

    Block 1 keeps rows whose PM2.5 status is exactly 'Ok'; block 2 keeps all.
    A ``block`` column tells which block a row came from, and ``clipped`` names
    the measures that were clamped.
    """
    parsed = sheet.filter(station_time(sheet).isNotNull())
    s1 = station_block(parsed, "s1", mask_invalid=True)
    s1 = s1.filter(F.col("pm25_status") == F.lit(STATUS_OK)).withColumn("block", F.lit(1))
    s2 = station_block(parsed, "s2", mask_invalid=True).withColumn("block", F.lit(2))
    outside = [F.when((F.col(m) < lo) | (F.col(m) > hi), F.lit(m)) for m, (lo, hi) in sorted(TWO_STATION_CLAMPS.items())]
    rows = s1.unionByName(s2).withColumn("clipped", F.array_compact(F.array(*outside)))
    return clamp_columns(rows, TWO_STATION_CLAMPS)


def two_station_features(w) -> list[Column]:
    """Rolling features of the kept rows, and the PM2.5 values of the five groups before each."""
    return [
        F.flatten(F.collect_list("group_values").over(w.rowsBetween(-5, -1))).alias("__prior"),
        *station_features(w)[1:],
        (F.col("temp") - lag("temp", 1, w)).alias("temp_delta1h"),
    ]


def _stuck_rows(prior: Column, values: Column) -> Column:
    """For each of a group's rows, whether six present and equal values end there.

    Rows are taken in time and file order before de-duplication. Five earlier
    groups always suffice, since each holds at least one row.
    """
    before = F.least(F.size(prior), F.lit(5))
    frame = F.concat(F.slice(prior, F.size(prior) - before + 1, before), values)

    def stuck(i: Column) -> Column:
        last = F.transform(F.slice(frame, before + i - 5, F.lit(6)), lambda x: x["v"])
        return F.forall(last, lambda v: v.isNotNull()) & (F.size(F.array_distinct(last)) == 1)

    return F.transform(F.sequence(F.lit(1), F.size(values)), lambda i: F.when(before + i >= 6, stuck(i)).otherwise(F.lit(False)))


def _with_group_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """First row per (station, time) in file order, carrying what its whole group held."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("file_name", "row_no")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumns({
            "__rn": F.row_number().over(w),
            "group_values": F.collect_list(F.struct(F.col("pm25").alias("v"))).over(whole),
            "group_clipped": F.flatten(F.collect_list("clipped").over(whole)),
            "group_block1": F.count_if(F.col("block") == 1).over(whole),
        })
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )


GROUP_COLUMNS = ("block", "group_rows", "group_block1", "group_stuck", "group_clipped")


def two_station_with_groups(sheet: DataFrame, bucketed: bool = True) -> DataFrame:
    """:func:`inmet_two_station_clean` plus :data:`GROUP_COLUMNS`, from which the cleaning is audited.

    ``block`` (1 or 2) is where the kept row came from. The others describe all
    rows of its (station, time): their number, how many are from block 1, how
    many are stuck and which measures were clamped. One series pass gives the
    stuck flags over all rows and the rolling features over the kept ones.
    """
    rows = two_station_rows(sheet)
    if bucketed:
        inputs = ["file_name", "row_no", "pm25", "rain", "temp"]
        rows = with_halo(rows, ["station"], "datetime", _month("datetime"), STATION_LOOKBACK, inputs)
        first = _with_group_values(rows, ["station", BUCKET, "datetime"])
        out = over_buckets(first, ["station"], "datetime", two_station_features)
    else:
        first = _with_group_values(rows, ["station", "datetime"])
        out = series_window(
            first, ["station"], ["datetime"], STATION_LOOKBACK, two_station_features
        )
    out = out.withColumn("__stuck", _stuck_rows(F.col("__prior"), F.col("group_values")))
    return out.select(
        "station", "datetime", "pm25", "pm10", "pts", "wind_dir", "wind_speed", "temp", "rh",
        "press", "rad", "rain", "so2", "no", "no2", "nox", "o3", "co",
        F.col("__stuck")[0].cast("int").alias("sensor_frozen_pm25"), *calendar_columns("datetime"),
        "pm25_roll3h", "pm25_roll6h", "pm25_roll24h", "pm25_lag1h", "pm25_lag3h",
        "pm25_delta1h", "rain_acc6h", "temp_delta1h",
        "block", F.size("group_values").alias("group_rows"), "group_block1",
        F.size(F.filter("__stuck", lambda s: s)).alias("group_stuck"), "group_clipped",
    )


def inmet_two_station_clean(sheet: DataFrame, bucketed: bool = True) -> DataFrame:
    """Standalone long table for both stations of every workbook.

    The stuck flag is computed on all rows of a station in (time, file order)
    before de-duplication; rolling features after it.
    """
    return two_station_with_groups(sheet, bucketed).drop(*GROUP_COLUMNS)


def light_load_inmet(sheet: DataFrame) -> DataFrame:
    """Dashboard load of the first station: status filter, clamps, PM2.5 range, season.

    Repeated hours are kept; no series state is needed, so the plan has no shuffle.
    """
    s1 = station_block(sheet, "s1", mask_invalid=False)
    s1 = s1.filter(F.col("datetime").isNotNull() & (F.col("pm25_status") == F.lit(STATUS_OK)))
    s1 = clamp_columns(s1.select(
        "file_name", "row_no", "station", "datetime", "pm25", "pm10", "no2", "co", "o3",
        "so2", "rain",
    ), LIGHT_CLAMPS)
    lo, hi = LIGHT_PM25_RANGE
    s1 = s1.filter((F.col("pm25") >= lo) & (F.col("pm25") < hi))
    month = F.month("datetime")
    return s1.select(
        "*", F.hour("datetime").alias("hour"), month.alias("month"),
        F.to_date("datetime").alias("date"), season(month, title=True).alias("season"),
    )
