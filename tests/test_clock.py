"""Windows over clock time on small made-up series."""

import datetime as dt
import random

from sensorlake.operators.clock import rolling_hours


def test_rolling_hours_equal_plain_means_and_keep_running_sums(spark):
    draw, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = [(s, start + dt.timedelta(minutes=30 * m), draw.choice([None, 0.1, 7.25, 450.123456789]))
            for s in ("a", "b") for m in sorted(draw.sample(range(200), 80))]
    got = rolling_hours(spark.createDataFrame(rows, "sensor string, at timestamp_ntz, aqi double"), "sensor", "at", ["aqi"], [3, 24])
    found = {(r["sensor"], r["at"]): r for r in got.collect()}
    assert len(found) == len(rows)
    for sensor, at, _ in rows:
        for h in (3, 24):
            span = [v for s, t, v in rows if s == sensor and at - dt.timedelta(hours=h) < t <= at]
            values = [v for v in span if v is not None]
            r = found[sensor, at]
            assert r[f"n_rows_{h}h"] == len(span)
            assert (r[f"aqi_mean_{h}h"] is None) == (not values)
            assert not values or abs(r[f"aqi_mean_{h}h"] - sum(values) / len(values)) < 1e-9
    # frames that start at a moving row are summed anew for every row
    frames = [f.split(",")[1] for f in got._jdf.queryExecution().executedPlan().toString().split("specifiedwindowframe(")[1:]]
    assert frames and {f.strip() for f in frames} == {"unboundedpreceding$()"}
