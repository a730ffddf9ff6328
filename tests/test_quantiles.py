"""Exact quantiles from value counts against the percentile aggregate."""

from pyspark.sql import functions as F

from sensorlake.operators.stats import with_quantiles
from sensorlake.plans import gold


def test_equal_to_percentile_with_many_distinct_values(spark):
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    many = spark.range(300_000).select(F.lit("many").alias("k"), (F.rand(3) * 1000).alias("v"))
    few = spark.createDataFrame(
        [("few", v) for v in (3.0, 1.0, 2.0, 10.0, 10.0, None)] + [(None, 5.0), (None, 6.0), ("none", None), ("one", 7.0)], "k string, v double")
    rows = many.unionByName(few).checkpoint()
    stats = rows.groupBy("k").agg(F.percentile("v", fractions).alias("want"))
    got = with_quantiles(stats, rows, ["k"], "v", fractions).collect()
    assert len(got) == 5
    for r in got:
        want = r["want"]
        assert (r["__q"] is None) == (want is None)
        assert want is None or all(abs(a - b) < 1e-9 for a, b in zip(r["__q"], want))


def test_all_rows_as_one_group(spark):
    rows = spark.createDataFrame([(v,) for v in (4.0, 1.0, None, 2.0, 2.0)], "v double")
    for part, want in ((rows, 2.0), (rows.where("v != 2"), 2.5), (rows.where("v > 9"), None)):
        (got,) = with_quantiles(part.agg(F.count("v").alias("n")), part, [], "v", [0.5]).collect()
        assert got["__q"] == [want]


def test_summaries_hold_no_values_in_memory(spark):
    iq = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (2.0, None, 3.0, 4.0)], "aqi double, pm25 double, temperature double, humidity double")
    st = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 7.0)], "station string, pm25 double")
    for summary, median in ((gold.feed_summary(iq), "aqi_median"), (gold.station_summary(st), "pm25_median")):
        assert "ObjectHashAggregate" not in summary._jdf.queryExecution().executedPlan().toString()
        assert 1.5 in [r[median] for r in summary.collect()]
