from pyspark.sql import functions as F

from sensorlake.functions.parsing import plain_decimal, reading_time, unit_value


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_units_are_stripped(spark):
    got = _one(spark, unit_value, ["25.0°C", "18°C", "60%", "10km/h", "10.5", "10.5 km/h"])
    assert got == [25.0, 18.0, 60.0, 10.0, 10.5, 10.5]


def test_junk_units_become_null(spark):
    got = _one(spark, unit_value, ["N/A°C", "ausente°C", "", None, "N/Akm/h", "N/A km/h", "N/A%"])
    assert got == [None] * 7


def test_plain_decimal_rejects_nan_commas_and_text(spark):
    got = _one(spark, plain_decimal, ["NaN", "19,2", "abc", "-3.5", "1e2", " 7 ", "inf", "1d"])
    assert got == [None, None, None, -3.5, 100.0, 7.0, None, None]


def test_reading_time_shapes(spark):
    import datetime as dt

    got = _one(spark, reading_time, [
        "2025-03-14 08:31:05",
        "2025-03-14 08:31:05.250",
        "2025-03-14T08:31:05-03:00",
        "14/03/2025 08:31",
        "",
        None,
        "ERRO: leitura interrompida",
        "2025-02-30 10:00:00",
    ])
    assert got[0] == dt.datetime(2025, 3, 14, 8, 31, 5)
    assert got[1] == dt.datetime(2025, 3, 14, 8, 31, 5, 250000)
    # the offset is ignored: the wall clock stays 08:31
    assert got[2] == dt.datetime(2025, 3, 14, 8, 31, 5)
    assert got[3:] == [None] * 5
