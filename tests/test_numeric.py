from pyspark.sql import functions as F

from sensorlake.functions.numeric import exact_mean, mean_half_even, mean_of_means, micro_sum, percent_half_even, round_half_even


def test_round_half_even_on_decimal_text(spark):
    df = spark.createDataFrame([(1.25,), (1.35,), (2.5,), (0.125,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 1)).collect()]
    assert got == [1.2, 1.4, 2.5, 0.1]


def test_mean_half_even_decides_ties_on_the_exact_mean(spark):
    # exact mean 10.255 is a tie at 2 decimals; half to even gives 10.26
    df = spark.createDataFrame([(10.25,), (10.26,), (None,)], "v double")
    assert df.agg(mean_half_even("v", 2)).collect()[0][0] == 10.26
    # exact mean 0.0125 -> 0.012 at 3 decimals
    df = spark.createDataFrame([(0.01,), (0.015,)], "v double")
    assert df.agg(mean_half_even("v", 3)).collect()[0][0] == 0.012


def test_mean_half_even_negative_and_empty(spark):
    df = spark.createDataFrame([(-1.005,), (-1.005,)], "v double")
    assert df.agg(mean_half_even("v", 2)).collect()[0][0] == -1.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(mean_half_even("v", 2)).collect()[0][0] is None


def test_percent_half_even(spark):
    df = spark.createDataFrame([(10.0,), (15.0,), (20.0,), (None,)], "v double")
    got = df.agg(percent_half_even(F.count_if(F.col("v") > 15), F.count(F.lit(1)), 2)).collect()[0][0]
    assert got == 25.0
    df = spark.createDataFrame([(1,), (0,), (0,)], "v int")
    got = df.agg(percent_half_even(F.count_if(F.col("v") > 0), F.count(F.lit(1)), 2)).collect()[0][0]
    assert got == 33.33


def test_means_of_values_of_any_size(spark):
    for values, want in (([1e19, 3e19], 2e19), ([1e300], 1e300), ([1e300, None, -1e300], 0.0), ([1e17], 1e17)):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        got = df.agg(mean_half_even("x", 2), mean_of_means("x", 2), exact_mean("x")).first()
        assert tuple(got) == (want,) * 3


def test_sums_are_exact_and_hold_no_decimal_per_row(spark):
    values = [0.1, -0.3, 7e15, -2.5e9, 12345.678901, 5e16, -1e-6] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert int(df.agg(micro_sum("v")).first()[0]) == sum(int(float(round(v * 1e6))) for v in values)
    small = df.where("abs(v) < 1e6").agg(exact_mean("v"))
    assert small.first()[0] == sum(round(v * 1e6) for v in values if abs(v) < 1e6) / 200 / 1e6
    partial = small._jdf.queryExecution().optimizedPlan().toString()
    assert "decimal(24,0)" not in partial
