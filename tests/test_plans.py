"""Plan shape: filters reach the scan, gold reads only needed columns, no Python in the hot path."""

import re

from sensorlake.plans import audit, jobs, silver
from sensorlake.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_silver_plans_push_filters_and_stay_in_the_jvm(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    plan = _plan(silver.iqair_silver(tables.readings(spark, folder)), capsys)
    assert "PushedFilters: [IsNotNull(sensor_location)" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # the full rows are shuffled once, by (sensor, day), and pass one window for the first line and one for
    # all features; the other exchanges and windows carry the few columns of the halo
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert (nodes.count("Window"), nodes.count("Exchange")) == (4, 5), nodes
    full = [out for out in re.findall(r"\) Window\nInput \[\d+\]: \[([^\]]*)", plan) if "humidity" in out]
    assert len(full) == 2 and plan.count("REPARTITION_BY_COL") == 1
    station = _plan(silver.inmet_silver(tables.station_sheet(spark, folder)), capsys)
    assert not any(node in station for node in PYTHON_NODES)


def test_gold_reads_only_the_columns_it_needs(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    plan = _plan(jobs.feed_summary(spark, folder), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"aqi", "pm25", "temperature", "humidity"}
    assert not any(node in plan for node in PYTHON_NODES)


def test_audited_cleaning_shuffles_the_full_rows_once(spark, data_dir, capsys):
    lines = spark.read.parquet(tables.table_path(f"{data_dir}/sf0.001", tables.READINGS))
    plan = _plan(audit.iqair_clean_for_audit(lines), capsys)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)", plan)
    assert sum("humidity" in columns for columns in shuffled) == 1, shuffled
