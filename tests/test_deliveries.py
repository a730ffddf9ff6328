"""Delivered files: text lines of sensor CSV files, and landing bytes unchanged."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sensorlake.sources.deliveries import csv_deliveries, land_deliveries, reading_lines

# Made-up sensor exports: other column orders, quoting, line ends, a byte order mark, blank lines and missing columns.
CONTENTS = [
    b"created_at,sensor_location,aqi,pm25\n2025-01-01 00:00:00,\"Rota, km 0\",41,\"1,5\"\n\n2025-01-01 00:01:00,\"A \"\"B\"\"\",,\n",
    "﻿aqi,extra,pm25,created_at,sensor_location,humidity\r\n7,x,1.0, t ,\"two\r\nlines\",60%\r\n8,y\r\n".encode(),
    b"created_at,sensor_location,AQI\n2025-01-01 00:00:00,S,1\n", b"", None,
]


@pytest.fixture()
def files(spark):
    at = dt.datetime(2025, 3, 1, 12)
    rows = [(i, "iqair", "a é.csv", "/in", at + dt.timedelta(hours=i), c) for i, c in enumerate(CONTENTS)]
    return spark.createDataFrame(rows, "file_id long, source string, file_name string, origin_path string, "
                                       "delivered_at timestamp_ntz, content binary")


def test_reading_lines(files):
    got = [tuple(r)[:1] + tuple(r)[2:] for r in reading_lines(files).orderBy("file_id", "line_no").collect()]
    assert got == [
        (0, 1, "2025-01-01 00:00:00", "Rota, km 0", "41", "1,5", None, None, None, None),
        (0, 2, "2025-01-01 00:01:00", 'A "B"', None, None, None, None, None, None),
        (1, 1, " t ", "two\r\nlines", "7", "1.0", None, None, "60%", None),
        (1, 2, None, None, "8", None, None, None, None, None),
    ]
    status = {r["file_id"]: (r["status"], r["lacks"]) for r in csv_deliveries(files).collect()}
    assert status[0] == ("loaded", []) and status[2] == ("refused", ["aqi", "pm25"]) and status[4] == ("missing", None)


def test_last_delivery_lands_unchanged(files, scratch):
    for _ in range(2):
        row, = land_deliveries(files, scratch).collect()
        assert (row["file_id"], row["size_kb"], row["md5"]) == (3, 0.0, hashlib.md5(b"").hexdigest())
    row, = land_deliveries(files.where("file_id < 2"), f"{scratch}/two").collect()
    assert row["landed_path"] == "fonte=iqair/data=2025-03-01/a é.csv"
    with open(f"{scratch}/two/files/{row['landed_path']}", "rb") as f:
        assert f.read() == CONTENTS[1]


def test_names_cannot_leave_the_landing_area(files, scratch):
    bad = files.where("file_id = 0")
    for name in ("../out.csv", "a/b.csv", "..", "c\\d.csv", ""):
        assert land_deliveries(bad.withColumn("file_name", F.lit(name)), f"{scratch}/area").count() == 0
    assert land_deliveries(bad.withColumn("file_name", F.lit("..a.csv")), f"{scratch}/area").count() == 1
