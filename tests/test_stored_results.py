"""Stored layers, run state and models follow their input; reports are written next to them."""

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.calendar import clock_hour
from sensorlake.functions.numeric import mean_half_even, mean_of_means
from sensorlake.operators.stats import least_squares, pearson
from sensorlake.plans import jobs, runs
from sensorlake.sources import layers, tables
from sensorlake.sources.workspace import WORKSPACE_CONF, output_path


@pytest.fixture()
def workspace(spark, scratch):
    spark.conf.set(WORKSPACE_CONF, scratch)
    yield scratch
    spark.conf.unset(WORKSPACE_CONF)


def test_half_written_layer_is_built_again(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/layer/rows")
    assert layers.stored_layer(spark, f"{scratch}/layer", lambda: spark.range(10)).count() == 10
    assert layers.stored_layer(spark, f"{scratch}/layer", lambda: spark.range(99)).count() == 10


def test_changed_input_gets_new_folders(spark, scratch, workspace):
    names = (tables.READINGS, tables.STATION_SHEET, tables.LANDINGS, tables.QUALITY_RULES)
    folder = f"{scratch}/input"
    for name in names:
        spark.range(2).write.parquet(tables.table_path(folder, name))
    before = runs.run_folder(spark, folder), jobs.model_folders(spark, folder)
    assert (runs.run_folder(spark, folder), jobs.model_folders(spark, folder)) == before
    spark.range(5).write.mode("append").parquet(tables.table_path(folder, tables.STATION_SHEET))
    assert runs.run_folder(spark, folder) != before[0]
    assert jobs.model_folders(spark, folder) != before[1]


def test_cleaning_jobs_store_tables_and_reports(spark, data_dir, workspace):
    folder = f"{data_dir}/sf0.001"
    table = jobs.iqair_silver(spark, folder)
    report = spark.read.json(output_path(spark, folder, "reports", "iqair_silver")).first()
    assert report["n_clean"] == table.count() < report["n_raw"]
    verdicts = jobs.quality_suite(spark, folder)
    assert spark.read.json(output_path(spark, folder, "reports", "quality")).count() == verdicts.count() == 16
    assert jobs.iqair_silver(spark, folder).exceptAll(table).count() == 0


def test_constant_side_has_no_correlation_or_trend(spark):
    rows = spark.range(700).repartition(7).select(F.lit(0.7).alias("x"), F.col("id").cast("double").alias("y"))
    slope, _, r2, n = least_squares("x", "y")
    got = rows.agg(pearson("x", "y"), pearson("y", "x"), slope, r2, n).first()
    assert tuple(got) == (None, None, None, None, 700)


def test_means_of_means_and_huge_values(spark):
    thirds = spark.createDataFrame([(0.515 - 1 / 3,), (0.515 + 1 / 3,), (0.515,)], "x double")
    assert thirds.agg(mean_of_means("x", 2)).first()[0] == 0.52
    huge = spark.createDataFrame([(3e12,), (1e12,)], "x double")
    assert huge.agg(mean_half_even("x", 2)).first()[0] == 2e12


def test_clock_hour_ignores_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' t").select(clock_hour(F.col("t")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2025-03-09 02:00:00"
