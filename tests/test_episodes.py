"""Stuck-sensor episodes against a brute-force walk over built series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sensorlake.plans import audit
from sensorlake.plans.silver import sensor_features
from sensorlake.operators.series import series_window

T0 = dt.datetime(2025, 3, 1)


def _brute(rows):
    out = []
    by = {}
    for s, t, a, f in sorted(rows, key=lambda r: (r[0], r[1])):
        by.setdefault(s, []).append((t, a, f))
    for s, seq in by.items():
        i = 0
        while i < len(seq):
            if seq[i][2] == 1:
                j = i
                while j + 1 < len(seq) and seq[j + 1][2] == 1:
                    j += 1
                out.append((s, seq[i][0], seq[j][0], j - i + 1, seq[i][1], seq[i - 5][0]))
                i = j + 1
            else:
                i += 1
    return sorted(out)


def test_episodes_cross_days_and_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for sensor in ("S1", "S2", "S3"):
        t = T0
        value = 10.0
        for _ in range(400):
            # hours-long gaps make runs span several days; long constant stretches make runs
            t += dt.timedelta(minutes=rnd.choice([5, 60, 300, 900]))
            if rnd.random() < 0.15:
                value = float(rnd.randint(1, 4))
            rows.append((sensor, t, None if rnd.random() < 0.03 else value))
    df = spark.createDataFrame(rows, "sensor_location string, created_at timestamp_ntz, aqi double")
    flagged = series_window(df, ["sensor_location"], ["created_at"], 6,
                            lambda w: sensor_features(w)[:1] + audit.episode_marks(w))
    got = sorted(tuple(r) for r in audit.stuck_sensor_episodes(flagged).collect())
    plain = series_window(df, ["sensor_location"], ["created_at"], 5, lambda w: sensor_features(w)[:1])
    want = _brute([(r[0], r[1], r[2], r[3]) for r in plain.select(
        "sensor_location", "created_at", "aqi", "sensor_frozen").collect()])
    assert got == want and len(want) > 5
    # also from a table without marks
    again = sorted(tuple(r) for r in audit.stuck_sensor_episodes(plain.withColumn("x", F.lit(1))).collect())
    assert again == want
