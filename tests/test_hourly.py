"""Hourly series and what is read off them, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import hourly, jobs
from sensorlake.presets import STATION_MEASURES
from sensorlake.sources.workspace import WORKSPACE_CONF
from test_two_station_audit import _sheet as two_station_sheet

DAY = dt.datetime(2025, 3, 9)
SENSOR_SCHEMA = "series string, at timestamp_ntz, aqi double, humidity double, pm25 double, temperature double, wind_speed double"
HOURLY_SCHEMA = "source string, series string, measure string, hour_start timestamp_ntz, value double, filled boolean"


def _sensors(spark, readings):
    rows = [("S", DAY + dt.timedelta(hours=h), None, None, v, None, None) for h, v in readings]
    return spark.createDataFrame(rows, SENSOR_SCHEMA)


@pytest.fixture()
def no_stations(spark):
    return spark.createDataFrame([], "series string, at timestamp_ntz, " + ", ".join(f"{m} double" for m in STATION_MEASURES))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])  # New York skips an hour on this day
def test_short_gaps_lie_on_a_line_and_long_ones_stay(spark, no_stations, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = _sensors(spark, [(0.2, 1.0), (0.7, 3.0), (1, None), (7, 16.0), (15, 1.0), (15.5, None)])
        got = [(r["hour_start"], r["value"], r["n_values"], r["filled"])
               for r in hourly.hourly_series(rows, no_stations).orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [(0, 2.0, 2, False), *[(h, 2.0 + 2 * h, 0, True) for h in range(1, 7)], (7, 16.0, 1, False), (15, 1.0, 1, False)]
    assert got == [(DAY + dt.timedelta(hours=h), pytest.approx(v), n, filled) for h, v, n, filled in want]


def test_gaps_across_months_are_filled(spark, no_stations):
    start = dt.datetime(2025, 1, 31, 22)
    rows = spark.createDataFrame([("S", start + dt.timedelta(hours=h), None, 50.0, None, None, None) for h in (0, 4)], SENSOR_SCHEMA)
    got = hourly.hourly_series(rows, no_stations)
    assert got.where("filled and measure = 'rh' and value = 50").count() == 3 and got.count() == 5


def _hours(spark, values, source="inmet", series="N"):
    rows = [(source, series, "pm25", DAY + dt.timedelta(hours=h), v, False) for h, v in values]
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def test_ride_windows_stay_within_a_day_and_ties_go_to_the_earliest(spark):
    values = [(h, 5.0) for h in range(4)] + [(h, 9.0) for h in (10, 11)] + [(h, 7.0) for h in (22, 23, 24, 25)]
    got = [tuple(r) for r in hourly.ride_windows(_hours(spark, values)).collect()]
    assert got == [("N", DAY.date(), 0, 5.0, 0, 5.0, 2)]


def test_calibration_moves_the_mean_onto_the_stations(spark):
    x = [(h, v) for h, v in enumerate([1.0, 2.0, 4.0, 9.0])]
    rows = _hours(spark, [(h, 3 * v + (-1) ** h) for h, v in x] + [(9, 1.0)]).unionByName(_hours(spark, x + [(20, 5.0)], "iqair", "S"))
    rows = rows.unionByName(_hours(spark, [(0, 2.0), (1, 2.0)], "iqair", "flat")).unionByName(_hours(spark, [(20, 2.0)], "iqair", "alone"))
    pairs = hourly.paired_hours(rows)
    lines = hourly.calibration_lines(pairs)
    corrected = hourly.corrected_hours(pairs, lines)
    got = {r["sensor"]: r for r in hourly.sensor_calibration(corrected, lines).collect()}
    assert set(got) == {"S", "flat"} and got["S"]["n_hours"] == 4
    assert got["S"]["mae_after"] < got["S"]["mae_before"]
    assert [got["flat"][c] for c in ("slope", "intercept", "r", "mae_after")] == [None] * 4 and got["flat"]["mae_before"] == 2.5
    means = corrected.where("sensor = 'S' and y is not null").agg(F.avg("corrected"), F.avg("y")).first()
    assert means[0] == pytest.approx(means[1])
    assert corrected.where("sensor = 'S'").count() == 5  # hours without a station are corrected too


def test_inventory_of_one_series(spark, no_stations):
    rows = _sensors(spark, [(0, 1.0), (0, 2.0), (0.5, None), (24, None), (25, None)])
    (got,) = hourly.data_inventory(rows, no_stations).collect()
    assert tuple(got) == ("iqair", "S", 5, DAY, DAY + dt.timedelta(hours=25), 3600.0, ["pm25"], 11.54)
    (one,) = hourly.data_inventory(_sensors(spark, [(3, None)]), no_stations).collect()
    assert (one["interval_seconds"], one["parameters"], one["pct_hours"]) == (None, [], 100.0)


def test_smoke_episodes_end_at_missing_days(spark):
    days = {0: 16.0, 1: 20.0, 2: 20.0, 3: 15.0, 4: 15.0000001, 6: 30.0, 7: None, 8: 15.1}
    rows = [("N", DAY.date() + dt.timedelta(days=d), v) for d, v in days.items()]
    got = hourly.smoke_episodes(spark.createDataFrame(rows, "station string, date date, pm25_mean double")).orderBy("start_date").collect()
    assert [((r["start_date"] - DAY.date()).days, r["n_days"], (r["peak_date"] - DAY.date()).days, r["peak_pm25"]) for r in got] == [
        (0, 3, 1, 20.0), (6, 1, 6, 30.0), (8, 1, 8, 15.1)]


def test_readings_are_not_shuffled_to_find_their_sensor(spark):
    iq = spark.createDataFrame([("s ", DAY, 1.0, 1.0, 1.0, 1.0, 1.0)], "sensor_location string, created_at timestamp_ntz, " + ", ".join(
        f"{m} double" for m in hourly.SENSOR_MEASURES))
    names = spark.createDataFrame([("s ", "S")], "sensor_location string, canonical_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the size of the names were not known
    try:
        rows = hourly.sensor_rows(iq, names)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [r["series"] for r in rows.collect()] == ["S"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_calibration_reads_the_fitted_lines(spark, data_dir):
    result = jobs.sensor_calibration(spark, f"{data_dir}/sf0.001")
    assert "covar_samp" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_ride_windows_read_only_the_workbooks(spark, scratch):
    spark.conf.set(WORKSPACE_CONF, f"{scratch}/work")
    try:
        two_station_sheet(spark).write.parquet(f"{scratch}/in/station_sheet.parquet")  # and no sensor lines
        assert {r["station"] for r in jobs.ride_windows(spark, f"{scratch}/in").collect()} == {"North", "South"}
    finally:
        spark.conf.unset(WORKSPACE_CONF)
