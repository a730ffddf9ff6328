"""Streaming jobs end to end on small landed files, with a restart in the middle."""

import datetime as dt
import os
import random

import pytest

from sensorlake.plans import silver
from sensorlake.streaming import readings as streams
from sensorlake.streaming.landing import landing_stream

SCHEMA = streams.READINGS_SCHEMA


def _line(f, n, ts, sensor, aqi, pm25="10.0", cat="Bom"):
    return (f, n, ts, sensor, aqi, pm25, cat, "25.0°C", "60%", "10 km/h")


# made-up sensor lines for the test: a re-sent reading, a line landed twice,
# a reading whose earlier line arrives in a later file, and dirty rows
FILES = [
    [
        _line("b.csv", 1, "2025-01-01 00:00:00", "S1", "10"),
        _line("b.csv", 2, "2025-01-01 00:01:00", "S1", "10"),
        _line("b.csv", 3, "2025-01-01 00:02:00", "S1", "12"),
        _line("b.csv", 3, "2025-01-01 00:02:00", "S1", "12"),
        _line("b.csv", 4, "bad time", "S1", "12"),
        _line("b.csv", 5, "2025-01-01 00:03:00", None, "12"),
    ],
    [
        _line("c.csv", 1, "2025-01-01 00:02:00", "S1", "99"),
        _line("c.csv", 2, "2025-01-01 01:10:00", "S2", "5", cat="não encontrado"),
        _line("c.csv", 3, "2025-01-01 01:11:00", "S2", "7"),
    ],
    [
        _line("a.csv", 9, "2025-01-01 00:01:00", "S1", "30"),
        _line("a.csv", 10, "2025-01-01T01:12:00-03:00", "S2", "7"),
    ],
]


def _land(spark, folder, files, start=0):
    for i, rows in enumerate(files, start=start):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:03d}")


def _all(spark):
    return spark.createDataFrame([r for f in FILES for r in f], SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_equals_batch(spark, scratch):
    _land(spark, f"{scratch}/in", FILES)
    out = streams.clean_stream(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/ck", 1)
    batch = silver.clean_readings(_all(spark)).select(*streams.LINE_COLUMNS)
    assert _same(out, batch)
    assert out.count() == 8  # the line landed twice stays twice


def test_dedup_survives_restart_and_late_smaller_lines(spark, scratch):
    glob = f"{scratch}/in/*/*.parquet"
    _land(spark, f"{scratch}/in", FILES[:2])
    streams.dedup_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck", 1)
    # restart with one more file landed: the earlier a.csv line replaces b.csv line 2
    _land(spark, f"{scratch}/in", FILES[2:], start=2)
    out = streams.dedup_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck", 1)
    want = silver.iqair_silver(_all(spark)).select(*[c for c in streams.LINE_COLUMNS if c not in (
        "file_name", "line_no")])
    assert _same(out.select(*want.columns), want)
    got = {(r["created_at"], r["file_name"]) for r in out.collect()}
    assert (dt.datetime(2025, 1, 1, 0, 1), "a.csv") in got


def test_hourly_means_and_silver_upsert_equal_batch(spark, scratch):
    _land(spark, f"{scratch}/in", FILES)
    glob = f"{scratch}/in/*/*.parquet"
    hourly = streams.hourly_means_stream(spark, glob, f"{scratch}/h", f"{scratch}/hck", 1)
    batch_silver = silver.iqair_silver(_all(spark))
    assert _same(hourly, streams._hourly(batch_silver))
    upsert = streams.silver_upsert_stream(spark, glob, f"{scratch}/u", f"{scratch}/uck", 1)
    assert _same(upsert, batch_silver)
    assert os.path.isdir(f"{scratch}/u/files")


def test_stuck_alerts_follow_late_and_resent_lines(spark, scratch):
    rows = [_line("f.csv", i, f"2025-01-01 00:{i:02d}:00", "S9", "40" if i < 12 else "41") for i in range(14)]
    late = [_line("g.csv", 1, "2025-01-01 00:02:30", "S9", "7"), _line("g.csv", 2, "2025-01-01 00:09:00", "S9", "8")]
    _land(spark, f"{scratch}/in", [rows[:4] + rows[5:], [rows[4], *late]])
    alerts = streams.frozen_alerts_stream(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out",
                                          f"{scratch}/ck", max_files=1)
    # the late 7 breaks the first run; the re-sent 8 loses to the line before it
    assert sorted(r["created_at"].minute for r in alerts.collect()) == [8, 9, 10, 11]


def _random_files(seed):
    """Made-up lines of a dense and a sparse sensor, out of order, some sent again in another file."""
    draw = random.Random(seed)
    files = [[] for _ in range(4)]
    for sensor, step in (("dense", 7), ("sparse", 2900)):
        time = dt.datetime(2025, 1, 1)
        for i in range(90):
            time += dt.timedelta(minutes=draw.randint(1, 2 * step))
            for k in {min(3, i // 25), draw.randrange(4) if draw.random() < 0.2 else min(3, i // 25)}:
                files[k].append(_line(f"{'dbca'[k]}.csv", len(files[k]) + 1, str(time), sensor, str(draw.choice([4, 4, 4, 5]))))
    return files


@pytest.mark.parametrize("first, per_batch", [(1, 1), (3, 2)])
def test_upsert_rewrites_only_around_changes(spark, scratch, first, per_batch):
    files = _random_files(first)
    glob = f"{scratch}/in/*/*.parquet"
    _land(spark, f"{scratch}/in", files[:first])
    streams.silver_upsert_stream(spark, glob, f"{scratch}/u", f"{scratch}/ck", per_batch)
    _land(spark, f"{scratch}/in", files[first:], start=first)  # restart with more files landed
    got = streams.silver_upsert_stream(spark, glob, f"{scratch}/u", f"{scratch}/ck", per_batch)
    assert _same(got, silver.iqair_silver(spark.createDataFrame([line for f in files for line in f], SCHEMA)))
    changed = spark.read.parquet(f"{scratch}/u/log").groupBy("batch_id").count().collect()
    written = {r["batch_id"]: r["count"] for r in spark.read.parquet(f"{scratch}/u/silver").groupBy("batch_id").count().collect()}
    assert all(written[r["batch_id"]] <= 6 * r["count"] for r in changed)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_current_conditions_keep_the_newest_line(spark, scratch, order):
    glob = f"{scratch}/in/*/*.parquet"
    extra = [_line("z.csv", 1, "2025-01-01 00:02:00", "s1 ", "1"), _line("c.csv", 1, "2025-01-01 00:02:00", "S1", "99")]
    files = [*FILES[:2], FILES[2] + extra]  # a tie written in another spelling, and a line landed twice
    _land(spark, f"{scratch}/in", [files[order[0]]])
    streams.current_conditions_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck", 1)
    _land(spark, f"{scratch}/in", [files[i] for i in order[1:]], start=1)  # restart with more files landed
    got = streams.current_conditions_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck", 1)
    assert sorted((r["sensor"], r["created_at"].minute, r["aqi"], r["favourable"]) for r in got.collect()) == [
        ("s1", 2, 12.0, True), ("s2", 12, 7.0, True)]


def _batches(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("batch_id="))


def _land_many(spark, folder):
    """Nine small files of made-up lines, spread over two days."""
    _land(spark, folder, [[_line(f"{i}.csv", 1, f"2025-01-0{1 + i % 2} 00:0{i}:00", "S1", str(i))] for i in range(9)])
    return f"{folder}/*/*.parquet"


def test_current_conditions_take_many_small_files_at_once(spark, scratch):
    glob = _land_many(spark, f"{scratch}/in")
    got = streams.current_conditions_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck").collect()
    assert [(r["sensor"], r["created_at"].day, r["aqi"]) for r in got] == [("s1", 2, 7.0)]
    assert _batches(f"{scratch}/out/current") == ["batch_id=0"]


def test_dedup_writes_one_file_per_day_of_a_batch(spark, scratch):
    glob = _land_many(spark, f"{scratch}/in")
    assert streams.dedup_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck").count() == 9
    assert _batches(f"{scratch}/out/log") == ["batch_id=0"]
    days = [f"{scratch}/out/log/batch_id=0/day=2025-01-0{d}" for d in (1, 2)]
    assert [len([f for f in os.listdir(day) if f.endswith(".parquet")]) for day in days] == [1, 1]


def test_silver_upsert_takes_many_small_files_at_once(spark, scratch):
    glob = _land_many(spark, f"{scratch}/in")
    assert streams.silver_upsert_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck").count() == 9
    assert _batches(f"{scratch}/out/silver") == ["batch_id=0"]


def test_stuck_alerts_take_many_small_files_at_once(spark, scratch):
    _land(spark, f"{scratch}/in", [[_line(f"{i}.csv", 1, f"2025-01-01 00:0{i}:00", "S1", "4")] for i in range(8)])
    alerts = streams.frozen_alerts_stream(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r["created_at"].minute for r in alerts.collect()) == [5, 6, 7]
    assert _batches(f"{scratch}/out/silver") == ["batch_id=0"]


def test_hourly_means_rewrite_only_touched_windows(spark, scratch):
    _land(spark, f"{scratch}/in", [
        [_line("a.csv", i, f"2025-01-01 0{i}:00:00", "S1", str(i)) for i in range(5)], [_line("b.csv", 1, "2025-01-01 03:30:00", "S1", "9")]])
    glob = f"{scratch}/in/*/*.parquet"
    streams.hourly_means_stream(spark, glob, f"{scratch}/out", f"{scratch}/ck", 1)
    written = spark.read.parquet(f"{scratch}/out/hourly").where("batch_id = 1").collect()
    assert [(r["window_start"].hour, r["n_rows"], r["aqi_mean"]) for r in written] == [(3, 2, 6.0)]
    streams.hourly_means_stream(spark, glob, f"{scratch}/whole", f"{scratch}/ck2")
    assert _batches(f"{scratch}/whole/hourly") == ["batch_id=0"]


def test_landing_writes_one_file_per_landed_file(spark, scratch):
    time = dt.datetime(2025, 1, 1, 8)
    schema = "delivery_id long, source string, file_name string, origin_path string, delivered_at timestamp_ntz, modified_at timestamp_ntz, size_bytes long"
    rows = [(i, "iqair", f"{i % 2}.csv", "/in", time + dt.timedelta(hours=i), time, 2048) for i in range(6)]
    for row in rows:  # one file per delivery; later ones replace earlier ones of the same day
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    lines = spark.createDataFrame([(f"{i % 2}.csv", i) for i in range(400)], "file_name string, line_no long").repartition(8)
    got = landing_stream(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema, {"iqair": lines}, f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r["file_name"], r["delivery_id"], r["size_kb"]) for r in got.collect()) == [("0.csv", 4, 2.0), ("1.csv", 5, 2.0)]
    landed = f"{scratch}/out/bronze/iqair"
    assert spark.read.parquet(landed).count() == 400
    assert len([f for _, _, files in os.walk(landed) for f in files if f.endswith(".parquet")]) == 2
