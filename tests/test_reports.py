"""Clock-time windows, sensor spellings, findings, selections and forecasts on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.clock import rolling_hours
from sensorlake.plans import forecast

START = dt.datetime(2025, 1, 1)


def test_rolling_hours_leave_out_rows_exactly_that_old(spark):
    minutes = [0, 1, 179, 180, 181, 1439, 1440, 1441, 2000, 6000]
    rows = [("S", START + dt.timedelta(minutes=m), float(m) if m != 180 else None) for m in minutes]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, v double")
    for r in rolling_hours(df, "s", "t", ["v"], (3, 24)).collect():
        for h in (3, 24):
            window = [v for _, t, v in rows if r["t"] - dt.timedelta(hours=h) < t <= r["t"]]
            known = [v for v in window if v is not None]
            assert r[f"n_rows_{h}h"] == len(window)
            assert r[f"v_mean_{h}h"] == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.fixture()
def feeds(spark):
    iq = spark.createDataFrame([("a", 10.0), ("A", 20.0), ("b", 30.0), ("c", None)], "sensor_location string, aqi double")
    st = spark.createDataFrame([(7, 20, 30.0, 1.0), (7, 12, 10.0, 1.0), (1, 3, 10.0, 1.0), (2, 3, 10.0, None)],
                               "month int, hour int, pm25 double, no2 double")
    daily = spark.createDataFrame([(0.0, 20.0), (6.0, 5.0), (3.0, 99.0)], "rain_total double, pm25_mean double")
    return iq, st, daily


def test_forecasts_use_only_the_past(spark, scratch):
    hours = [("N", START + dt.timedelta(hours=h), float(h % 24)) for h in range(480)]
    st = spark.createDataFrame(hours, "station string, datetime timestamp_ntz, pm25 double").withColumns(
        {c: F.col("pm25") for c in ("pm25_lag1h", "pm25_roll6h", "pm25_roll24h")})
    rows = forecast.forecast_rows(st)
    cut = rows.first()["cut_time"]
    assert rows.where("learn").agg(F.max("target_time")).first()[0] <= cut < rows.where("test").agg(F.min("datetime")).first()[0]
    out = forecast.forecasts(spark, st, f"{scratch}/runs", f"{scratch}/models")
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()  # joined once, then read back
    assert out.agg(F.max(F.abs(F.col("predicted") - F.col("actual")))).first()[0] < 1.5
    assert forecast.fit(rows.limit(0)).transform(rows).where("prediction = pm25").count() == rows.count()


def test_riders_are_notified_when_the_advice_changes(spark):
    hours = [("N", START + dt.timedelta(hours=h), START + dt.timedelta(hours=h + 6), pm25, None, 0.0)
             for h, pm25 in [(0, -3.0), (1, 1.0), (800, 16.0), (801, 16.2), (802, 26.0)]]
    rows = spark.createDataFrame(hours, "station string, datetime timestamp_ntz, target_time timestamp_ntz, predicted double, "
                                        "no2 double, rain_acc6h double")
    got = forecast.with_notices(forecast.ride_advice(rows)).orderBy("datetime").collect()
    assert [r["notify"] for r in got] == [True, False, True, False, True]
    assert got[0]["pm25_pred"] == 0.0 and got[0]["gear"] == ["standard_gear"]
    assert got[-1]["gear"] == ["filtered_helmet", "who_warning", "n95_mask"]


def test_forecasters_are_compared_on_later_quarters(spark, scratch):
    hours = [("N", START + dt.timedelta(hours=2 * h), 10.0 * (h // 500 % 2) + h % 3) for h in range(3000)]
    st = spark.createDataFrame(hours, "station string, datetime timestamp_ntz, pm25 double").withColumns(
        {c: F.col("pm25") for c in ("pm25_lag1h", "pm25_roll6h", "pm25_roll24h")})
    forecast.usable_rows(st).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    got = forecast.choose_forecaster(spark, rows, f"{scratch}/runs", f"{scratch}/models").collect()
    assert sorted({r["quarter_start"].month for r in got}) == [4, 7] and len(got) == 8
    errors = {k: sum(r["mae"] * r["n_test"] for r in got if r["model"] == k) for k in forecast.KINDS}
    assert {r["model"] for r in got if r["chosen"]} == {min(errors, key=errors.get)}
    runs = spark.read.parquet(f"{scratch}/runs")
    assert runs.count() == 4 and runs.where("model_path is not null").count() == 1
    assert forecast.choose_forecaster(spark, rows.limit(0), f"{scratch}/none", f"{scratch}/none").count() == 0
