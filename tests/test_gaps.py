"""Gaps between readings, and line numbers of files that share a name."""

import datetime as dt
import os

from sensorlake.plans import jobs
from sensorlake.plans.audit import sensor_gaps


def test_gaps_across_days_and_exact_hours(spark):
    t = dt.datetime(2025, 3, 8, 23, 30)
    steps = [0, 3600, 3600.5, 7201, 3 * 86400]
    rows = [("a", t + dt.timedelta(seconds=s)) for s in steps] + [("b", t), (None, t), (None, t + dt.timedelta(hours=2))]
    got = sensor_gaps(spark.createDataFrame(rows, "sensor_location string, created_at timestamp_ntz")).collect()
    assert sorted((r["sensor_location"] or "", r["gap_seconds"]) for r in got) == [
        ("", 7200.0), ("a", 3600.5), ("a", 3 * 86400 - 7201.0)]


def test_gaps_equal_a_plain_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.iqair_silver(spark, folder).select("sensor_location", "created_at").toPandas()
    rows = rows.sort_values(["sensor_location", "created_at"])
    seconds = rows.groupby("sensor_location", dropna=False)["created_at"].diff().dt.total_seconds()
    got = jobs.sensor_gap_report(spark, folder).toPandas()["gap_seconds"]
    assert sorted(got) == sorted(seconds[seconds > 3600])
