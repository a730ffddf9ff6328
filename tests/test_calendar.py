import datetime as dt
import math

from sensorlake.functions.calendar import calendar_columns, season


def test_seasons_and_dry_flag(spark):
    df = spark.createDataFrame([(7,), (1,), (11,), (13,)], "m int")
    got = [tuple(r) for r in df.select(season("m"), season("m", title=True)).collect()]
    assert got == [("seca", "Seca"), ("chuva", "Chuva"), ("transição", "Transição"), (None, None)]


def test_calendar_block(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 4, 0, 0),), (dt.datetime(2025, 1, 6, 6, 0),), (dt.datetime(2025, 7, 1, 12),)],
        "ts timestamp_ntz",
    )
    rows = df.select(*calendar_columns("ts")).collect()
    assert rows[0]["weekday"] == 5 and rows[0]["is_weekend"] == 1
    assert rows[1]["weekday"] == 0 and rows[1]["is_weekend"] == 0
    assert rows[0]["hour_sin"] == 0.0 and rows[0]["hour_cos"] == 1.0
    assert math.isclose(rows[1]["hour_sin"], 1.0)
    assert rows[2]["season"] == "seca" and rows[2]["is_dry_season"] == 1
    assert rows[0]["season"] == "chuva" and rows[0]["is_dry_season"] == 0
