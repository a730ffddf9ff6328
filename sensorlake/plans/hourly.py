"""Both feeds as regular hourly series, and what is read off them: riding windows, sensor calibration, inventory, smoke."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.calendar import clock_micros, hour_number, hour_start
from sensorlake.functions.numeric import exact_mean, percent_half_even
from sensorlake.operators.series import series_window
from sensorlake.operators.stats import with_quantiles
from sensorlake.presets import STATION_MEASURES, WHO_PM25_DAILY

SENSOR_MEASURES = ("aqi", "humidity", "pm25", "temperature", "wind_speed")
# Measures of the hourly series and their columns in either feed.
HOURLY_MEASURES = {"pm25": ("pm25", "pm25"), "temp": ("temperature", "temp"), "rh": ("humidity", "rh")}
LONGEST_FILL = 6
WINDOW_HOURS = 3


def sensor_rows(iq: DataFrame, spellings: DataFrame) -> DataFrame:
    """``series`` (one name for all spellings of a sensor), ``at`` and the measures of the sensor table.

    The spellings, a row each, go to every task, so the readings are not shuffled by sensor.
    """
    names = spellings.select("sensor_location", F.col("canonical_name").alias("series"))
    return iq.join(F.broadcast(names), "sensor_location").select("series", F.col("created_at").alias("at"), *SENSOR_MEASURES)


def station_rows(two_station: DataFrame) -> DataFrame:
    """``series`` (the station), ``at`` and the measures of the two-station table."""
    return two_station.select(F.col("station").alias("series"), F.col("datetime").alias("at"), *STATION_MEASURES)


def _hourly(rows: DataFrame, source: str, columns: dict[str, str]) -> DataFrame:
    """Mean and count per series, measure and clock hour; hours without a value are left out."""
    cells = [F.struct(F.lit(m).alias("measure"), exact_mean(c).alias("value"), F.count(c).alias("n_values")) for m, c in columns.items()]
    hours = rows.groupBy("series", hour_number(F.col("at")).alias("hour")).agg(F.array(*cells).alias("cells"))
    return hours.select(F.lit(source).alias("source"), "series", hour_start(F.col("hour")).alias("hour_start"), F.inline("cells")).where("n_values > 0")


def sensor_series(sensors: DataFrame) -> DataFrame:
    """The sensors' part of :func:`hourly_series`, from :func:`sensor_rows`."""
    return _filled(_hourly(sensors, "iqair", {m: c for m, (c, _) in HOURLY_MEASURES.items()}))


def station_series(stations: DataFrame) -> DataFrame:
    """The stations' part of :func:`hourly_series`, from :func:`station_rows`."""
    return _filled(_hourly(stations, "inmet", {m: c for m, (_, c) in HOURLY_MEASURES.items()}))


def hourly_series(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly means of both feeds, with gaps of up to six hours filled on a straight line and marked.

    Takes :func:`sensor_rows` and :func:`station_rows`. Longer gaps and the time
    outside a series' first and last value stay empty.
    """
    return sensor_series(sensors).unionByName(station_series(stations))


def _filled(known: DataFrame) -> DataFrame:
    """Hourly values with the short gaps between them filled."""
    hour = F.col("hour_start")
    rows = series_window(
        known, ["source", "series", "measure"], ["hour_start"], 1,
        lambda w: [F.lag("hour_start").over(w).alias("since"), F.lag("value").over(w).alias("before")],
        bucket=F.trunc(hour.cast("date"), "month"), inputs=["value"])
    steps = hour_number(hour) - hour_number(F.col("since"))
    own = F.struct(hour.alias("hour_start"), F.col("value").alias("value"), F.col("n_values").alias("n_values"), F.lit(False).alias("filled"))

    def between(i: Column) -> Column:
        value = F.col("before") + (F.col("value") - F.col("before")) * i / steps
        return F.struct((F.col("since") + F.make_dt_interval(hours=i)).alias("hour_start"), value.alias("value"),
                        F.lit(0).cast("long").alias("n_values"), F.lit(True).alias("filled"))

    gap = F.when(steps.between(2, LONGEST_FILL + 1), F.transform(F.sequence(F.lit(1), (steps - 1).cast("int")), between))
    return rows.select("source", "series", "measure", F.inline(F.concat(F.array(own), F.coalesce(gap, F.array()))))


def ride_windows(hourly: DataFrame) -> DataFrame:
    """Each station's best and worst three consecutive hours of every day, by mean PM2.5.

    Filled hours count, windows don't cross midnight, and ties go to the earliest.
    """
    rows = hourly.where("source = 'inmet' and measure = 'pm25'").select(
        F.col("series").alias("station"), F.to_date("hour_start").alias("date"), F.hour("hour_start").alias("start"), "value")
    day = Window.partitionBy("station", "date").orderBy("start")
    later = range(1, WINDOW_HOURS)
    mean = reduce(Column.__add__, [F.lead("value", i).over(day) for i in later], F.col("value")) / WINDOW_HOURS
    windows = rows.select("station", "date", "start", mean.alias("mean"), F.lead("start", WINDOW_HOURS - 1).over(day).alias("last"))
    windows = windows.where(F.col("last") == F.col("start") + WINDOW_HOURS - 1)
    level, window = F.round("mean", 6), F.struct("start", "mean")
    return windows.groupBy("station", "date").agg(
        F.min_by(window, F.struct(level, "start")).alias("best"), F.min_by(window, F.struct(-level, "start")).alias("worst"),
        F.count("*").alias("n_windows"),
    ).select("station", "date", F.col("best.start").alias("best_start"), F.col("best.mean").alias("best_pm25"),
             F.col("worst.start").alias("worst_start"), F.col("worst.mean").alias("worst_pm25"), "n_windows")


def paired_hours(hourly: DataFrame) -> DataFrame:
    """``sensor``, ``hour_start``, its PM2.5 ``x`` and the stations' mean ``y`` of that hour (NULL without one)."""
    known = hourly.where("measure = 'pm25' and not filled")
    stations = known.where("source = 'inmet'").groupBy("hour_start").agg(F.avg("value").alias("y"))
    sensors = known.where("source = 'iqair'").select(F.col("series").alias("sensor"), "hour_start", F.col("value").alias("x"))
    return sensors.join(stations, "hour_start", "left").select("sensor", "hour_start", "x", "y")


def calibration_lines(pairs: DataFrame) -> DataFrame:
    """Per sensor the least-squares line of the stations' PM2.5 on its own, and their correlation.

    Values that agree to 6 decimals count as equal; a sensor without two different ones has no line.
    """

    def varies(c: str) -> Column:
        return F.min(F.round(c, 6)) < F.max(F.round(c, 6))

    slope = F.when(varies("x"), F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")))
    r = F.when(varies("x") & varies("y"), F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")))
    return pairs.where("y is not null").groupBy("sensor").agg(
        F.count("*").alias("n_hours"), slope.alias("slope"), (F.avg("y") - slope * F.avg("x")).alias("intercept"), r.alias("r"))


def corrected_hours(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``pairs`` with each sensor's PM2.5 moved onto its line (NULL where it has none)."""
    rows = pairs.join(lines.select("sensor", "slope", "intercept"), "sensor", "left")
    return rows.select(*pairs.columns, (F.col("intercept") + F.col("slope") * F.col("x")).alias("corrected"))


def sensor_calibration(corrected: DataFrame, lines: DataFrame) -> DataFrame:
    """The calibration lines with each sensor's mean distance from the stations before and after correction."""
    errors = corrected.where("y is not null").groupBy("sensor").agg(
        F.avg(F.abs(F.col("y") - F.col("x"))).alias("mae_before"), F.avg(F.abs(F.col("y") - F.col("corrected"))).alias("mae_after"))
    return lines.join(errors, "sensor").select("sensor", "n_hours", "slope", "intercept", "r", "mae_before", "mae_after")


def _inventory(rows: DataFrame, source: str, measures: Sequence[str]) -> DataFrame:
    at = F.col("at")
    hours = rows.groupBy("series", hour_number(at).alias("hour")).agg(
        F.count("*").alias("n"), F.min(at).alias("first"), F.max(at).alias("last"), *[F.count(m).alias(m) for m in measures])
    measured = F.array_compact(F.array(*[F.when(F.sum(m) > 0, F.lit(m)) for m in sorted(measures)]))
    totals = hours.groupBy("series").agg(
        F.sum("n").alias("n_records"), F.min("first").alias("first_at"), F.max("last").alias("last_at"), measured.alias("parameters"),
        percent_half_even(F.count("hour"), F.max("hour") - F.min("hour") + 1, 2).alias("pct_hours"))
    steps = series_window(
        rows.select("series", "at").distinct(), ["series"], ["at"], 1,
        lambda w: [((clock_micros(at) - F.lag(clock_micros(at)).over(w)) / 1e6).alias("seconds")],
        bucket=F.to_date("at"), inputs=[])
    return with_quantiles(totals, steps, ["series"], "seconds", [0.5]).select(
        F.lit(source).alias("source"), "series", "n_records", "first_at", "last_at",
        F.col("__q")[0].alias("interval_seconds"), "parameters", "pct_hours")


def data_inventory(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Records, time span, usual interval, measured parameters and covered hours of every series of both feeds."""
    return _inventory(sensors, "iqair", SENSOR_MEASURES).unionByName(_inventory(stations, "inmet", STATION_MEASURES))


def smoke_episodes(daily: DataFrame) -> DataFrame:
    """Runs of consecutive days whose mean PM2.5 is above the WHO daily guideline, per station.

    ``daily`` holds one row per station and date. Within a run, the date minus
    the number of bad days so far stays the same.
    """
    bad = daily.where(F.round("pm25_mean", 6) > WHO_PM25_DAILY)
    so_far = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    peak = F.min_by(F.struct("date", "pm25_mean"), F.struct(-F.col("pm25_mean"), "date"))
    return bad.withColumn("run", F.unix_date("date") - so_far).groupBy("station", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"),
        F.avg("pm25_mean").alias("pm25_mean"), peak.alias("peak"),
    ).select("station", "start_date", "end_date", "n_days", "pm25_mean", F.col("peak.date").alias("peak_date"),
             F.col("peak.pm25_mean").alias("peak_pm25"))
