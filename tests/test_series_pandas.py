"""Series features against plain pandas rolling operations on seeded data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.plans.silver import sensor_features
from sensorlake.operators.series import series_window


def _pandas_features(pdf):
    out = []
    for _, g in pdf.sort_values(["k", "created_at"]).groupby("k", sort=False):
        g = g.copy()
        a = g["aqi"]
        g["sensor_frozen"] = (
            (a.rolling(6, min_periods=6).count() == 6)
            & (a.rolling(6, min_periods=6).max() == a.rolling(6, min_periods=6).min())
        ).astype(int)
        g["aqi_roll3h"] = a.rolling(3, min_periods=1).mean()
        g["aqi_roll6h"] = a.rolling(6, min_periods=1).mean()
        g["aqi_lag1h"] = a.shift(1)
        g["aqi_lag3h"] = a.shift(3)
        g["aqi_delta1h"] = a - a.shift(1)
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("partitions", [1, 7])
def test_features_match_pandas(spark, partitions):
    rng = np.random.default_rng(11)
    rows = []
    for k in ("A", "B", "C"):
        t = dt.datetime(2025, 1, 1)
        for _ in range(300):
            t += dt.timedelta(minutes=int(rng.choice([1, 30, 700, 3000])))
            v = None if rng.random() < 0.1 else float(rng.choice([20, 20, 21, 35]))
            rows.append((k, t, v))
    df = spark.createDataFrame(rows, "k string, created_at timestamp_ntz, aqi double").repartition(partitions)
    got = series_window(
        df, ["k"], ["created_at"], 5, sensor_features, bucket=F.date_trunc("day", "created_at")
    ).toPandas().sort_values(["k", "created_at"]).reset_index(drop=True)
    want = _pandas_features(pd.DataFrame(rows, columns=["k", "created_at", "aqi"])).reset_index(drop=True)
    assert (got["sensor_frozen"].to_numpy() == want["sensor_frozen"].to_numpy()).all()
    for c in ("aqi_roll3h", "aqi_roll6h", "aqi_delta1h"):
        np.testing.assert_allclose(got[c].astype(float), want[c].round(3).astype(float), atol=1e-9)
    for c in ("aqi_lag1h", "aqi_lag3h"):
        np.testing.assert_array_equal(got[c].astype(float).to_numpy(), want[c].astype(float).to_numpy())
