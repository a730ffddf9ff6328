"""Delivered CSV files cleaned into the silver table, whole or by choice."""

import datetime as dt

import pytest

from sensorlake.plans import jobs, silver
from sensorlake.sources.tables import table_path
from sensorlake.sources.workspace import WORKSPACE_CONF, output_path
from sensorlake.streaming.readings import READINGS_SCHEMA

HEAD = b"created_at,sensor_location,aqi,pm25,aqi_category,temperature,humidity,wind_speed\n"
DAY = dt.datetime(2025, 3, 1)


def _csv(*readings):
    return HEAD + b"".join(f"2025-01-01 00:0{minute}:00,S,{aqi},1.5,Bom,20°C,50%,3 km/h\n".encode() for minute, aqi in readings)


# Made-up deliveries: id, name, day delivered, day modified, content.
DELIVERIES = [
    (1, "a.csv", 0, 9, _csv((0, 10), (1, 11))),
    (2, "a.csv", 1, 9, _csv((0, 20), (1, 21), (2, 22))),  # replaces the first
    (3, "a.csv", 2, None, None),  # missing, replaces nothing
    (4, "b.csv", 0, 1, _csv((2, 99), (3, 33))),  # its 00:02 comes after that of a.csv
    (5, "c.csv", 0, 2, _csv((4, 44))),
    (6, "c.csv", 1, 2, b"created_at,aqi\n2025-01-01 00:04:00,1\n"),  # refused, and no earlier one counts
]


@pytest.fixture()
def folder(spark, scratch):
    rows = [(i, "iqair", name, "/in", DAY + dt.timedelta(days=at), None if mod is None else DAY + dt.timedelta(days=mod), content)
            for i, name, at, mod, content in DELIVERIES]
    spark.createDataFrame(rows, "file_id long, source string, file_name string, origin_path string, delivered_at timestamp, "
                                "modified_at timestamp, content binary").write.parquet(table_path(scratch, "raw_files"))
    spark.conf.set(WORKSPACE_CONF, f"{scratch}/work")
    yield scratch
    spark.conf.unset(WORKSPACE_CONF)


def test_all_chosen_and_latest_files(spark, folder):
    table = jobs.sensor_files_to_silver(spark, folder)
    assert tuple(table.columns) == silver.IQAIR_SILVER_COLUMNS
    assert sorted((r["minute"], r["aqi"]) for r in table.selectExpr("minute(created_at) minute", "aqi").collect()) == [
        (0, 20.0), (1, 21.0), (2, 22.0), (3, 33.0)]
    outcomes = spark.read.json(output_path(spark, folder, "reports", "sensor_files_to_silver_files")).collect()
    assert {(r["file_id"], r["status"]) for r in outcomes} == {(3, "missing"), (6, "refused")}
    kept = spark.read.json(output_path(spark, folder, "reports", "sensor_files_to_silver")).first()
    assert (kept["n_raw"], kept["n_clean"], kept["pct_kept"]) == (5, 4, 80.0)
    as_csv = jobs.sensor_files_to_silver(spark, folder, choice=["b.csv"], fmt="csv")
    assert as_csv.schema == table.schema and sorted(r["aqi"] for r in as_csv.collect()) == [33.0, 99.0]
    assert sorted(r["aqi"] for r in jobs.sensor_files_to_silver(spark, folder, choice="latest").collect()) == [20.0, 21.0, 22.0]
    lines = spark.createDataFrame([], READINGS_SCHEMA)
    assert jobs.sensor_files_to_silver(spark, folder, choice=[]).count() == silver.iqair_silver(lines).count() == 0


def test_workbooks_to_silver(spark, data_dir, scratch):
    spark.conf.set(WORKSPACE_CONF, scratch)
    try:
        folder = f"{data_dir}/sf0.001"
        table = jobs.workbooks_to_silver(spark, folder)
        assert tuple(table.columns) == silver.INMET_SILVER_COLUMNS
        assert 0 < table.count() == table.select("station", "datetime").distinct().count()
    finally:
        spark.conf.unset(WORKSPACE_CONF)
