import datetime as dt
import random

from pyspark.sql import functions as F

from sensorlake.operators.series import (
    frozen_flag,
    keep_first,
    lag,
    rolling_mean,
    rolling_mean_half_even,
    rolling_sum,
    series_window,
)

T0 = dt.datetime(2025, 1, 1)


def _series(spark, values, key="A"):
    rows = [(key, T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")


def _feature(spark, values, fn, bucket=None):
    df = _series(spark, values)
    out = series_window(df, ["k"], ["ts"], 23, lambda w: [fn(w).alias("f")], bucket=bucket)
    return [r["f"] for r in out.orderBy("ts").collect()]


def test_rolling_mean_counts_rows(spark):
    assert _feature(spark, [10.0, 20.0, 30.0, 40.0], lambda w: rolling_mean("v", 3, w))[-1] == 30.0
    assert _feature(spark, [None] * 4, lambda w: rolling_mean("v", 3, w)) == [None] * 4
    assert _feature(spark, [10.0, None, 20.0], lambda w: rolling_mean_half_even("v", 3, w, 3)) == [
        10.0, 10.0, 15.0]


def test_lags_and_delta(spark):
    assert _feature(spark, [5.0, 10.0, 15.0], lambda w: lag("v", 1, w))[-2:] == [5.0, 10.0]
    assert _feature(spark, [1.0, 2.0, 3.0, 4.0, 5.0], lambda w: lag("v", 3, w))[-2:] == [1.0, 2.0]
    got = _feature(spark, [10.0, 15.0, 12.0], lambda w: F.col("v") - lag("v", 1, w))
    assert got[-2:] == [5.0, -3.0]


def test_rolling_sum_is_null_only_when_all_null(spark):
    got = _feature(spark, [None, None, 1.0, None, None, None, None, None, None],
                   lambda w: rolling_sum("v", 6, w))
    assert got == [None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None]


def test_frozen_flag(spark):
    frozen = _feature(spark, [10.0] * 7 + [12.0], lambda w: frozen_flag("v", 6, w))
    assert frozen == [0, 0, 0, 0, 0, 1, 1, 0]
    normal = _feature(spark, [2.0, 2.0, 2.0, 3.0, 2.0, 2.0, 2.0, 2.0, 2.0, 4.0, 4.0], lambda w: frozen_flag("v", 6, w))
    assert normal == [0] * 11
    assert _feature(spark, [5.0, 5.0, 5.0, 5.0, 10.0], lambda w: frozen_flag("v", 4, w))[-2:] == [1, 0]
    assert _feature(spark, [None] * 6, lambda w: frozen_flag("v", 6, w)) == [0] * 6
    assert _feature(spark, [3.0], lambda w: frozen_flag("v", 6, w)) == [0]


def test_keep_first_in_file_order(spark):
    rows = [("A", T0, 3, 10.0), ("A", T0 + dt.timedelta(hours=1), 2, 12.0), ("A", T0, 1, 11.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, line int, v double")
    got = sorted((r["ts"], r["v"]) for r in keep_first(df, ["k", "ts"], ["line"]).collect())
    assert got == [(T0, 11.0), (T0 + dt.timedelta(hours=1), 12.0)]


def test_bucketed_window_equals_plain_window(spark):
    """Random sparse series, a hot key and NULL keys: the halo plan must equal the plain window."""
    rnd = random.Random(7)
    rows = []
    for key, n in (("hot", 3000), ("a", 40), ("b", 5), (None, 30)):
        t = T0
        for _ in range(n):
            # gaps from minutes to weeks leave many days empty or with a single row
            t += dt.timedelta(minutes=rnd.choice([1, 3, 60, 600, 3000, 20000]))
            v = rnd.choice([None, 1.0, 1.0, 2.0, rnd.random() * 10])
            rows.append((key, t, v))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")

    def feats(w):
        return [
            rolling_mean_half_even("v", 24, w, 3).alias("m24"),
            rolling_sum("v", 6, w).alias("s6"),
            lag("v", 3, w).alias("l3"),
            frozen_flag("v", 6, w).alias("fz"),
        ]

    plain = series_window(df, ["k"], ["ts"], 23, feats)
    for unit in ("hour", "day", "month"):
        bucketed = series_window(df, ["k"], ["ts"], 23, feats, bucket=F.date_trunc(unit, "ts"))
        assert bucketed.count() == plain.count()
        assert bucketed.exceptAll(plain).count() == 0
        assert plain.exceptAll(bucketed).count() == 0
